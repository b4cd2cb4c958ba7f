"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Within a source, the cumulative sum of expected copy counts, shifted by one random offset, assigns each document
an interval. The document is emitted once per integer in that interval, which is its expected count rounded
up or down. Documents are sorted by size, which keeps each source within one document of its target word count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.prefix_sums import with_prefix_sum
from fuelcast.llm.rows import (
    hash_columns,
    deterministic_uniform,
    select_one_per_key,
    make_unique_column_name,
    sanitize_text,
)
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_KEY_COLUMNS = ("doc_id", "source", "text")
# Decimal sums are exact, so copy counts do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(24, 12)"
# Documents with more copies than this are replicated across multiple tasks.
_COPIES_PER_BATCH = 4096


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``total_share`` times the corpus word count; each source is capped at ``max_repeats`` epochs."""

    total_share: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_repeats <= 0:
            raise ConfigurationError(
                "total_share must not be negative, and max_repeats must be positive."
            )


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        return lookup_join(
            sources,
            sources.sparkSession.createDataFrame(rows, "source string, weight double"),
            ["source"],
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources, [], [F.isnull("source"), "source"], F.lit(1), "rank"
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies``, and a ``key`` for joining back to the input.

    Duplicate rows count as separate documents. Null ids and sources are treated as ordinary values. Null or
    blank texts have size 0 and are never sampled, nor are sources without a positive weight. Ties in size are
    broken by hash, so the result is deterministic. Empty input produces an empty plan.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        hash_columns(*_ROW_KEY_COLUMNS).alias("key"),
        "doc_id",
        "source",
        word_count.alias("size"),
    )
    doc_stats = materialize(doc_sizes.withColumn("split", F.spark_partition_id()))
    sources = materialize(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    docs_with_targets = lookup_join(
        doc_stats,
        _with_target_sizes(materialize(weighting(sources)), settings),
        ["source"],
    )

    expected_copies = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_DECIMAL_TYPE)
    )
    # The input partition id only breaks ties between identical rows, so heavy duplicates can be spread across tasks.
    order_by = ["size", deterministic_uniform(settings.seed, "key"), "key", "split"]
    docs_with_offsets = with_prefix_sum(
        docs_with_targets, ["source"], order_by, expected_copies, "before"
    ).drop("split")
    start = F.col("before") + deterministic_uniform(settings.seed, "source").cast(
        _DECIMAL_TYPE
    )
    return docs_with_offsets.withColumn(
        "copies", (F.floor(start + expected_copies) - F.floor(start)).cast("long")
    ).drop("before")


def build_mix(
    docs: DataFrame,
    weighting: Weighting,
    settings: MixSettings = MixSettings(),
    output: str = "copy",
) -> DataFrame:
    """Replicate each document according to ``plan_mix``, adding a zero-based copy index as ``output``.

    Rows with the same id, source and text are deduplicated: one row gets all their copies, numbered consecutively.
    """
    plan_by_key = plan_mix(docs, weighting, settings).groupBy("key")
    copy_counts = materialize(
        plan_by_key.agg(
            F.count("*").alias("repeats"), F.sum("copies").alias("fact")
        ).filter("fact > 0")
    )
    copies_column = make_unique_column_name(docs, "planned_copies")
    start_column = make_unique_column_name(docs, "first_copy")
    exceeds_batch_size = F.col("fact") > _COPIES_PER_BATCH
    copy_batches = select_one_per_key(
        docs,
        hash_columns(*_ROW_KEY_COLUMNS),
        copy_counts.filter(~exceeds_batch_size),
        copies_column,
    ).withColumn(start_column, F.lit(0))
    if not copy_counts.filter(exceeds_batch_size).isEmpty():
        batch_starts = F.explode(
            F.sequence(F.lit(0), F.col(copies_column) - 1, F.lit(_COPIES_PER_BATCH))
        )
        skewed_batches = select_one_per_key(
            docs,
            hash_columns(*_ROW_KEY_COLUMNS),
            copy_counts.filter(exceeds_batch_size),
            copies_column,
        ).withColumn(start_column, batch_starts)
        copy_batches = copy_batches.union(
            skewed_batches.repartition(
                task_count(docs.sparkSession), start_column, "doc_id"
            )
        )
    copy_indices = F.explode(
        F.sequence(
            start_column,
            F.least(F.col(start_column) + _COPIES_PER_BATCH, copies_column) - 1,
        )
    )
    return copy_batches.withColumn(output, copy_indices).drop(
        copies_column, start_column
    )


def _with_target_sizes(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until no more hit their cap."""
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    max_words = F.col("source_size") * float(settings.max_repeats)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        prev_capped_count = capped_count
        words_per_weight = max(
            words_per_weight,
            (total_words * settings.total_share - (capped_words or 0))
            / uncapped_weight,
        )
