"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in random shards. In each pass, a join looks up the shards of each document's neighbours,
and the document proposes a move to the shard that holds most of them. A shard accepts the highest-gain moves up
to its free capacity, plus any that can be paired with an opposite move. Unlinked documents fill the remaining
capacity, so shard row counts differ by at most one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.prefix_sums import with_prefix_sum
from fuelcast.llm.rows import join_lookup, hash_columns, deterministic_uniform
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

# Capped because a move quota for every pair of shards is computed on the driver and broadcast.
MAX_SHARDS = 2048


@dataclass(frozen=True)
class ShardSettings:
    """Sharding settings. Label propagation stops after ``max_passes``, or once no improving move is possible."""

    shards: int = 24
    max_passes: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ConfigurationError(
                f"There must be between 1 and {MAX_SHARDS} shards."
            )


def link_equal_texts(docs: DataFrame) -> DataFrame:
    """Link each ``doc_id`` to the minimum ``other_id`` with identical text. Null texts are never linked."""
    text_hashes = materialize(
        docs.filter("text IS NOT NULL").select(
            "doc_id", hash_columns("text").alias("key")
        )
    )
    groups = text_hashes.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    canonical_ids = materialize(groups.filter("members > 1").drop("members"))
    return (
        lookup_join(text_hashes, canonical_ids, ["key"], "inner")
        .filter("doc_id != other_id")
        .drop("key")
    )


def assign_shards(
    df: DataFrame, links: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Add a zero-based ``shard`` to each row, and a contiguous zero-based ``slot`` within that shard.

    ``links`` holds undirected edges between ``doc_id`` and ``other_id``. Duplicate edges count once, and edges to
    unknown ids are ignored. Rows with a null or duplicate id are treated as unlinked but still get a slot.
    A group too large for one shard fills it and overflows into others. Ties are broken deterministically by hash,
    and empty input gives empty output. All columns of ``df`` are shuffled twice, so drop unneeded ones first.
    """
    df = materialize(df)
    capacity = _compute_even_shard_sizes(df.count(), settings.shards)
    assignments, load = _propagate_labels(df, links, capacity, settings)
    cumulative_free_slots = np.cumsum(capacity - load)

    @F.arrow_udf("shard int, slot long")
    def assign_slots(shards: pa.Array, ranks: pa.Array) -> pa.Array:
        """Assign linked rows to the first slots of their shard, and unlinked rows to the free slots in rank order."""
        ranks = ranks.to_numpy()
        is_unlinked = shards.is_null().to_numpy(zero_copy_only=False)
        shards = np.where(
            is_unlinked,
            np.searchsorted(cumulative_free_slots, ranks, "right"),
            shards.fill_null(0).to_numpy(),
        )
        slots = np.where(
            is_unlinked, ranks - cumulative_free_slots[shards] + capacity[shards], ranks
        )
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    shard_lookup = assignments.selectExpr("node AS key", "shard AS fact")
    joined = join_lookup(
        df.drop("shard", "slot"), F.col("doc_id"), shard_lookup, "shard"
    )
    ranked = with_prefix_sum(
        joined,
        ["shard"],
        [deterministic_uniform(settings.seed, "doc_id"), "doc_id"],
        F.lit(1),
        "slot",
    )
    position = assign_slots("shard", "slot")
    return ranked.withColumns({"shard": position["shard"], "slot": position["slot"]})


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table, partitioned by shard with files in slot order."""
    partitioned = df.repartitionByRange(task_count(df.sparkSession), "shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _propagate_labels(
    df: DataFrame, links: DataFrame, capacity: np.ndarray, settings: ShardSettings
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``shard`` of each linked ``node`` and the node count per shard, which never exceeds capacity."""
    edges_expr = "inline(array(struct(doc_id AS node, other_id AS neighbour), struct(other_id AS node, doc_id AS neighbour)))"
    edges = materialize(
        links.filter("doc_id != other_id").selectExpr(edges_expr).distinct()
    )
    nodes = materialize(
        df.selectExpr("doc_id AS node", "false AS is_link")
        .union(edges.selectExpr("node", "true"))
        .groupBy("node")
        .agg(
            F.count_if("is_link").alias("degree"),
            F.count_if(~F.col("is_link")).alias("rows"),
        )
        .filter("degree > 0 AND rows = 1")
        .select(
            "node",
            (F.col("degree") + deterministic_uniform(settings.seed, "node")).alias(
                "seniority"
            ),
        )
    )
    ranked = with_prefix_sum(
        nodes,
        [],
        [deterministic_uniform(settings.seed, "node"), "node"],
        F.lit(1),
        "turn",
    )
    assignments = materialize(
        ranked.selectExpr(
            "node", "seniority", f"int(turn % {settings.shards}) AS shard"
        )
    )
    load = _compute_even_shard_sizes(nodes.count(), settings.shards)

    for iteration in range(settings.max_passes):
        proposals = materialize(
            _propose_moves(edges, assignments, settings.seed + iteration)
        )
        # Neighbours moving towards each other at once would just swap shards. So moves towards a higher ``seniority``
        # (degree plus a tiebreaker) alternate with all other moves. After the first pass, gain > 1 is always eligible.
        is_eligible = F.expr(
            f"int(follows = {iteration % 2 == 0} OR {iteration > 0} AND gain > 1)"
        )
        move_counts = (
            proposals.filter("gain > 0")
            .groupBy(is_eligible, "shard", "target")
            .count()
            .toArrow()
        )
        demand = np.zeros((2, settings.shards, settings.shards), np.int64)
        *indices, counts = (
            column.to_numpy().astype(np.int64) for column in move_counts.columns
        )
        demand[*indices] = counts
        for move_group in (1, 0):
            if (
                quotas := _compute_move_quotas(demand[move_group], capacity - load)
            ).any():
                break
        else:
            break
        target = F.when(
            (F.col("gain") > 0) & (is_eligible == move_group), F.col("target")
        )
        assignments = _apply_moves(
            proposals.withColumn("target", target), demand[move_group], quotas
        )
        load += quotas.sum(axis=0) - quotas.sum(axis=1)
    return assignments, load


def _propose_moves(edges: DataFrame, assignments: DataFrame, seed: int) -> DataFrame:
    """Add each node's best ``target`` shard and its ``gain``, the reduction in cut edges from moving there.

    ``follows`` is true if the target holds a neighbour with higher ``seniority`` (degree plus a tiebreaker).
    """
    neighbour_shards = assignments.selectExpr(
        "node AS neighbour", "shard AS target", "seniority AS most_senior"
    )
    neighbour_votes = lookup_join(edges, neighbour_shards, ["neighbour"], "inner")
    current_shards = assignments.selectExpr("*", "shard AS target")
    node_aggs = [F.max(name).alias(name) for name in ("seniority", "shard")]
    return (
        neighbour_votes.unionByName(current_shards, allowMissingColumns=True)
        .groupBy("node", "target")
        .agg(
            *node_aggs,
            F.count("neighbour").alias("votes"),
            F.max("most_senior").alias("most_senior"),
        )
        .groupBy("node")
        .agg(
            *node_aggs,
            F.max(
                F.struct(
                    "votes",
                    deterministic_uniform(seed, "target"),
                    "target",
                    "most_senior",
                )
            ).alias("best"),
            F.expr("max(votes) - sum(votes) FILTER (WHERE target = shard)").alias(
                "gain"
            ),
        )
        .filter("shard IS NOT NULL")
        .selectExpr(
            "node",
            "seniority",
            "shard",
            "best.target",
            "gain",
            "best.most_senior > seniority AS follows",
        )
    )


def _compute_move_quotas(demand: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return move quotas per shard pair: one-for-one swaps, plus free capacity in proportion to remaining demand."""
    swaps = np.minimum(demand, demand.T)
    cumulative_demand = (demand - swaps).cumsum(axis=0).astype(object)
    cumulative_quotas = (
        cumulative_demand
        * np.minimum(free_capacity, cumulative_demand[-1])
        // np.maximum(cumulative_demand[-1], 1)
    )
    return swaps + np.diff(cumulative_quotas.astype(np.int64), axis=0, prepend=0)


def _apply_moves(
    proposals: DataFrame, demand: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Move nodes to their ``target`` shard, if set. Where demand exceeds a quota, the highest gains take priority."""
    if (quotas == demand).all():
        return proposals.selectExpr(
            "node", "seniority", "coalesce(target, shard) AS shard"
        )
    sources, targets = np.array(quotas.nonzero(), np.int32)
    quota_table = pa.table(
        {"shard": sources, "target": targets, "quota": quotas[sources, targets]}
    )
    sort_keys = [-F.col("gain"), F.xxhash64("node"), "node"]
    return materialize(
        with_prefix_sum(
            proposals.filter("target IS NOT NULL"),
            ["shard", "target"],
            sort_keys,
            F.lit(1),
            "turn",
        )
        .join(
            F.broadcast(proposals.sparkSession.createDataFrame(quota_table)),
            ["shard", "target"],
            "left",
        )
        .selectExpr("node", "seniority", "if(turn < quota, target, shard) AS shard")
        .union(proposals.filter("target IS NULL").select("node", "seniority", "shard"))
    )


def _compute_even_shard_sizes(num_rows: int, num_shards: int) -> np.ndarray:
    return num_rows // num_shards + (np.arange(num_shards) < num_rows % num_shards)
