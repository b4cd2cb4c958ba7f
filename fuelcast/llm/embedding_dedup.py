"""Embedding deduplication using a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree splits a label's vectors with random hyperplanes through the origin; a vector close to a hyperplane is
assigned to both children. Vectors that share a leaf are compared exactly. Hyperplanes are derived from a hash of the
path, so no tree is stored or broadcast. With the defaults, one split separates a pair at the threshold with
probability 3%; all eight trees miss that pair with probability 0.003% at depth 10 and 0.3% at depth 20.

Each vector belongs to about ten leaves, so it is first shuffled as a 4-bit quantized code. The full vector is
shuffled only to leaves where the codes cannot rule out a match, which loses no links.

Pairs are never shuffled. Exact duplicates collapse into one weighted point. In a dense cluster that hyperplanes
cannot separate, the vectors within half the threshold angle of a pivot form a core: they are guaranteed to match each
other, so their links are counted without comparison. The rest of the cluster is compared in tiles across many tasks.
A pair is counted only in its first shared leaf, and each tile emits just one count and one link per point.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.direction_codes import encode_directions, may_have_neighbour
from fuelcast.llm.groups import find_local_roots, with_component_id
from fuelcast.llm.rows import hash_columns
from fuelcast.llm.vectors import (
    as_matrix,
    group_by_dimension,
    is_valid_vector,
    l2_normalize,
)
from fuelcast.operators.joins import broadcast_if_small, lookup_join
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

_NUM_HYPERPLANES = 1024
# Increment and multiplier of the 64-bit hash mixer that derives a branch's two child ids.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Well above cosine rounding error, so any pair accepted by a bound would also pass a direct comparison.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestSettings:
    """Spill forest settings. Vectors are linked when their cosine similarity is at least ``min_cosine``.

    Branches with more than ``leaf_size`` vectors are split. ``spill`` is the overlap on each side of a hyperplane,
    in standard deviations of the projected difference of a pair at the threshold. Each tile compares two blocks
    of about ``tile_size`` vectors.
    """

    min_cosine: float = 0.98
    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.25
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_cosine <= 1
            or min(self.trees, self.leaf_size, self.tile_size) < 1
            or self.spill < 0
        ):
            raise ConfigurationError(
                "min_cosine must lie in (0, 1], sizes must be positive and spill not negative."
            )

    @property
    def max_distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.min_cosine)


def group_similar_vectors(
    vectors_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Group near-duplicates, returning each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component, and the row with that id is marked as kept. Only
    vectors with the same ``label`` and dimension are compared, in double precision. A vector has no links if its label
    is null, or if it is null, zero or has a null or non-finite element. Duplicate rows are preserved and link to each
    other. Null ids are ignored for the minimum, and are marked as kept only if the component has no non-null id.
    """
    is_valid = is_valid_vector() & F.col("label").isNotNull()
    valid_df = vectors_df.filter(is_valid).select(
        "vec_id",
        hash_columns("label", "embedding").alias("node"),
        F.xxhash64("label", F.size("embedding")).alias("branch"),
        "embedding",
    )
    points_df = materialize(
        _with_direction_codes(
            valid_df.groupBy("node", "branch", "embedding").agg(
                F.count("*").alias("copies")
            )
        )
    )
    leaves_df = _prefilter_leaves(_build_forest(points_df, settings), settings)
    candidates_df = _with_core_pivots(_with_leaf_ids(points_df, leaves_df), settings)
    matches_df = materialize(
        _compare_leaves(candidates_df, settings).union(_count_core_links(candidates_df))
    )
    duplicate_links_df = points_df.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS links"
    )
    link_counts_df = (
        matches_df.select("node", "links")
        .union(duplicate_links_df)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )

    components_df = with_component_id(
        valid_df.select("vec_id", "node"), matches_df.select("node", "other"), "vec_id"
    )
    joined_df = lookup_join(components_df, materialize(link_counts_df), ["node"])
    return (
        joined_df.selectExpr("vec_id", "coalesce(links, 0) AS n_links", "component_id")
        .union(vectors_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _with_direction_codes(points_df: DataFrame) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in group_by_dimension(batches):
            yield batch.append_column("code", encode_directions(matrix))

    return points_df.mapInArrow(
        encode_batches, f"{points_df.schema.toDDL()}, code binary"
    )


def _build_forest(points_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the ``leaf`` assignments of each ``node`` and ``code``. Each pass splits large branches several levels.

    Only large leaves need an accurate ``size``. The rest default to 1, which keeps the size lookup table small.
    """
    members_df = points_df.select(
        "node",
        "code",
        "branch",
        "embedding",
        F.lit(None).cast("long").alias("parent_size"),
    )
    # A branch with most of its parent's points is a near-duplicate cluster that more splits would not separate.
    should_split = (F.col("size") > settings.leaf_size) & F.expr(
        "parent_size IS NULL OR 2 * size <= parent_size"
    )
    leaf_dfs: list[DataFrame] = []
    while True:
        sizes_df = members_df.groupBy("branch", "parent_size").agg(
            F.count("*").alias("size")
        )
        large_branches_df = materialize(
            sizes_df.filter(F.col("size") > min(settings.leaf_size, settings.tile_size))
        )
        sized_df = lookup_join(
            members_df, large_branches_df.drop("parent_size"), ["branch"]
        ).na.fill({"size": 1})
        leaf_dfs.append(
            sized_df.filter(~should_split).selectExpr(
                "node", "code", "branch AS leaf", "size"
            )
        )
        if large_branches_df.filter(should_split).isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        if len(leaf_dfs) == 1:
            root_ids = [
                F.xxhash64("branch", F.lit(tree)) for tree in range(settings.trees)
            ]
            to_split_df = sized_df.filter(should_split).withColumn(
                "branch", F.explode(F.array(*root_ids))
            )
        else:
            oversized_df = materialize(
                sized_df.filter(should_split).select("node", "branch", "size")
            )
            to_split_df = points_df.select("node", "code", "embedding").join(
                broadcast_if_small(oversized_df), "node"
            )
        schema = "node binary, code binary, branch long, parent_size long"
        members_df = materialize(
            to_split_df.mapInArrow(
                lambda batches: _split_branches(batches, settings), schema
            )
        )


def _split_branches(
    batches: Iterator[pa.RecordBatch], settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    overlap = settings.spill * settings.max_distance
    for batch, matrix in group_by_dimension(batches):
        hyperplanes = np.random.default_rng(settings.seed).standard_normal(
            (_NUM_HYPERPLANES, matrix.shape[1])
        )
        unit_vectors = l2_normalize(matrix)
        sizes = batch["size"].to_numpy()
        target_depths = np.ceil(np.log2(sizes / settings.leaf_size)).astype(int) + 1
        rows, branches = np.arange(len(batch)), batch["branch"].to_numpy().view(
            np.uint64
        )
        for depth in range(1, target_depths.max() + 1):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                hyperplanes[branches % np.uint64(_NUM_HYPERPLANES)],
            )
            in_left = projections <= overlap
            in_right = projections > -overlap
            rows = np.concatenate([rows[in_left], rows[in_right]])
            branches = _mix_hash_bits(
                np.concatenate([branches[in_left] - _STEP, branches[in_right] + _STEP])
            )
            done = target_depths[rows] == depth
            columns = {name: batch[name].take(rows[done]) for name in ("node", "code")}
            yield pa.record_batch(
                columns
                | {
                    "branch": branches[done].view(np.int64),
                    "parent_size": sizes[rows[done]],
                }
            )
            rows, branches = rows[~done], branches[~done]


def _prefilter_leaves(leaves_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Filter each leaf that fits in one tile to the points that may have a match in it. Larger leaves are unchanged."""
    columns = ["node", "leaf", "size"]
    fits_in_tile = F.col("size") <= settings.tile_size

    def filter_leaf(leaf: pa.Table) -> pa.Table:
        return leaf.select(columns).filter(
            may_have_neighbour(leaf["code"], settings.max_distance)
        )

    small_leaves_df = leaves_df.filter(fits_in_tile).repartition(
        task_count(leaves_df.sparkSession), "leaf"
    )
    filtered_df = small_leaves_df.groupBy("leaf").applyInArrow(
        filter_leaf, "node binary, leaf long, size long"
    )
    return filtered_df.union(leaves_df.filter(~fits_in_tile).select(*columns))


def _with_leaf_ids(points_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Add ``homes``, the sorted array of each point's leaves, dropping points that belong to no leaf."""
    node_leaves_df = leaves_df.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("leaf", "size"))).alias("homes")
    )
    return materialize(
        lookup_join(
            points_df.select("node", "embedding", "copies"),
            materialize(node_leaves_df),
            ["node"],
            "inner",
        )
    )


def _with_core_pivots(candidates_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add ``core``: the minimum id among the pivots of a point's oversized leaves within half the threshold angle."""
    oversized_df = candidates_df.select("node", "embedding", F.inline("homes")).filter(
        F.col("size") > settings.tile_size
    )
    pivot_aggs = [
        F.min("node").alias("core"),
        F.min_by("embedding", "node").alias("pivot"),
    ]
    pivots_df = materialize(oversized_df.groupBy("leaf").agg(*pivot_aggs))
    if pivots_df.isEmpty():
        return candidates_df.withColumn("core", F.lit(None).cast("binary"))
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2) + _TOLERANCE

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, matrix in group_by_dimension(batches):
            cosines = np.einsum(
                "ij,ij->i",
                l2_normalize(matrix),
                l2_normalize(as_matrix(batch["pivot"])),
            )
            yield batch.select(["node", "core"]).filter(cosines >= half_angle_cosine)

    cores_df = lookup_join(oversized_df, pivots_df, ["leaf"], "inner").mapInArrow(
        filter_near_pivot, "node binary, core binary"
    )
    return materialize(
        lookup_join(
            candidates_df,
            materialize(cores_df.groupBy("node").agg(F.min("core").alias("core"))),
            ["node"],
        )
    )


def _count_core_links(candidates_df: DataFrame) -> DataFrame:
    """For each ``node`` in a core, count its ``links`` to other members' rows and return the pivot as ``other``."""
    members_df = candidates_df.filter("core IS NOT NULL").select(
        "node", "copies", "core"
    )
    totals_df = materialize(
        members_df.groupBy("core").agg(F.sum("copies").alias("total"))
    )
    return lookup_join(members_df, totals_df, ["core"], "inner").selectExpr(
        "node", "total - copies AS links", "core AS other"
    )


def _compare_leaves(candidates_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the matching row count (``links``) and local component root (``other``) per tile and matched ``node``."""
    members_df = candidates_df.select(
        "*", F.posexplode("homes").alias("place", "home")
    ).select(
        "node",
        "embedding",
        "copies",
        "core",
        "home.*",
        F.slice("homes.leaf", 1, "place").alias("earlier_leaves"),
    )
    largest_cores_df = materialize(
        members_df.filter(
            F.col("core").isNotNull() & (F.col("size") > settings.tile_size)
        )
        .groupBy("leaf", F.col("core").alias("inner_core"))
        .agg(F.count("*").alias("inner_size"))
        .groupBy("leaf")
        .agg(F.max(F.struct("inner_size", "inner_core")).alias("largest"))
        .select("leaf", "largest.*")
    )
    # Reserve the last (inner) blocks for the leaf's largest core and pair them only with the outer blocks.
    is_inner = F.col("core") == F.col("inner_core")
    inner_size = F.coalesce("inner_size", F.lit(0))
    inner_blocks, outer_blocks = (
        F.ceil(size / settings.tile_size)
        for size in (inner_size, F.col("size") - inner_size)
    )
    block_id = F.when(
        is_inner, outer_blocks + F.pmod(F.xxhash64("node"), inner_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), outer_blocks))
    num_paired_blocks = F.when(is_inner, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    tile_keys = ["leaf", "row_block", "column_block"]
    return (
        lookup_join(members_df, largest_cores_df, ["leaf"])
        .filter(num_paired_blocks > 0)
        .select(
            "*",
            block_id.alias("block"),
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("partner"),
        )
        .withColumns(
            {
                "row_block": F.least("block", "partner"),
                "column_block": F.greatest("block", "partner"),
            }
        )
        .select(
            "node", "embedding", "copies", "core", "earlier_leaves", "block", *tile_keys
        )
        .repartition(task_count(candidates_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _compare_tile(tile, settings.min_cosine),
            "node binary, links long, other binary",
        )
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    unit_vectors = l2_normalize(as_matrix(tile["embedding"]))
    blocks = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(blocks == row_block)
    columns = np.flatnonzero(blocks == column_block)
    is_match = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
    core_ids = tile["core"].combine_chunks().dictionary_encode().indices
    is_match &= (
        core_ids.fill_null(-1).to_numpy()[rows, None]
        != core_ids.fill_null(-2).to_numpy()[columns]
    )
    if row_block == column_block:
        is_match = np.triu(is_match, 1)
    row_mask = is_match.any(axis=1)
    column_mask = is_match.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    is_match = is_match[np.ix_(row_mask, column_mask)]
    row_idx, column_idx = np.nonzero(
        is_match
        & ~_shares_earlier_leaf(tile["earlier_leaves"].combine_chunks(), rows, columns)
    )
    left, right = rows[row_idx], columns[column_idx]

    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copy_counts[right], len(tile)) + np.bincount(
        right, copy_counts[left], len(tile)
    )
    roots = tile["node"].take(find_local_roots(len(tile), left, right))
    return pa.table(
        {"node": tile["node"], "links": link_counts.astype(np.int64), "other": roots}
    ).filter(link_counts > 0)


def _shares_earlier_leaf(
    earlier_leaves: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a ``rows`` by ``columns`` mask of the pairs that share an earlier leaf."""
    leaf_lists = earlier_leaves.take(np.concatenate([rows, columns]))
    leaf_ids, leaf_indices = np.unique(
        leaf_lists.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(leaf_lists), len(leaf_ids)), np.float32)
    membership[leaf_lists.value_parent_indices().to_numpy(), leaf_indices] = 1
    return membership[: len(rows)] @ membership[len(rows) :].T > 0


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX
    return values ^ values >> np.uint64(31)
