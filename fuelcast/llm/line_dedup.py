"""Line-level deduplication that removes boilerplate shared by many sites.

A line repeated within one site may be real content; a line shared by many sites is a banner, footer or licence.
Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches support partial aggregation, so a
line on every page costs no more shuffle than any other. Only lines whose estimate is near the threshold
are counted exactly. Only built-in Spark functions are used, and only hashes are aggregated.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.rows import join_lookup, hash_columns, make_unique_column_name
from fuelcast.operators.joins import lookup_join
from fuelcast.workspace import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"
_ROW_KEY_COLUMNS = ("doc_id", "text")
# An estimate is trusted only if it is more than this many standard errors from the threshold.
_SKETCH_ERROR_SIGMAS = 6


@dataclass(frozen=True)
class BoilerplateSettings:
    """A line is boilerplate if it occurs with at least ``min_sites`` distinct values of ``site_column``.

    Each sketch has at most ``2 ** sketch_bits`` registers; with fewer registers, more lines need an exact count.
    """

    min_sites: int = 5
    site_column: str = "source"
    sketch_bits: int = 10

    def __post_init__(self) -> None:
        if self.min_sites < 2:
            raise ConfigurationError(
                "min_sites must be at least 2, or every line is boilerplate."
            )

    @property
    def margin(self) -> int:
        """Lines whose estimate is within this many sites of the threshold are counted exactly."""
        return math.ceil(
            self.min_sites
            * _SKETCH_ERROR_SIGMAS
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )


def remove_boilerplate(
    docs: DataFrame,
    settings: BoilerplateSettings = BoilerplateSettings(),
    output: str = "removed_lines",
) -> DataFrame:
    """Remove all boilerplate lines from ``text`` and add the number removed per row as ``output``.

    Lines are split on line feeds, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines are
    kept, and the remaining lines keep their order and content. No rows are added or dropped: null text stays
    null, and text that is entirely boilerplate becomes empty. Null counts as one site, and duplicate rows do
    not increase the site count. The ``min_sites`` threshold is inclusive.
    """
    hashed_docs = docs.select(
        hash_columns(*_ROW_KEY_COLUMNS).alias("key"),
        F.xxhash64(settings.site_column).alias("site"),
        F.transform(_split_lines(), _hash_line).alias("hashes"),
    )
    lines = materialize(hashed_docs).select(
        "key", "site", F.posexplode("hashes").alias("number", "line")
    )
    lines = lines.filter("line IS NOT NULL")
    lines_to_remove = lookup_join(
        lines, _find_boilerplate_hashes(lines, settings), ["line"], "inner"
    )
    lines_to_remove = materialize(
        lines_to_remove.groupBy("key").agg(F.collect_set("number").alias("fact"))
    )

    indices_column = make_unique_column_name(docs, "cut_numbers")
    line_indices = F.col(indices_column)
    cleaned_text = F.when(line_indices.isNull(), F.col("text")).otherwise(
        _remove_lines(line_indices)
    )
    joined_docs = join_lookup(
        docs, hash_columns(*_ROW_KEY_COLUMNS), lines_to_remove, indices_column
    )
    return joined_docs.withColumns(
        {"text": cleaned_text, output: F.coalesce(F.array_size(line_indices), F.lit(0))}
    ).drop(indices_column)


def _find_boilerplate_hashes(
    lines: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return the ``line`` hashes that occur on at least ``min_sites`` distinct sites."""
    estimated_sites = F.hll_sketch_estimate(
        F.hll_sketch_agg("site", settings.sketch_bits)
    )
    excess_by_line = lines.groupBy("line").agg(
        (estimated_sites - settings.min_sites).alias("excess")
    )
    candidates = materialize(excess_by_line.filter(F.col("excess") >= -settings.margin))
    exceeds_margin = F.col("excess") > settings.margin
    verified_lines = (
        lookup_join(
            lines, candidates.filter(~exceeds_margin).select("line"), ["line"], "inner"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= settings.min_sites)
    )
    return materialize(
        candidates.filter(exceeds_margin)
        .select("line")
        .union(verified_lines.select("line"))
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _remove_lines(line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per remaining line.
    return F.transform(F.array(_split_lines()), join_remaining_lines)[0]
