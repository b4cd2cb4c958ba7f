"""Gradient-boosted trees with squared-error loss, for a few numeric features and any number of one-hot indicators.

``GBTRegressor.fit`` bins every indicator of every row, so its cost scales with rows times categories. This module
runs the same algorithm on sparse rows: each tree level is one Spark job that sums residuals over cached blocks of
all rows. The result is a standard ``GBTRegressionModel``.
"""

import json
import math
import pickle
import random
import time
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.concurrency import fit_concurrently
from fuelcast.errors import InsufficientDataError
from fuelcast.forecasting import histograms
from fuelcast.forecasting.histograms import (
    Block,
    Level,
    Split,
    LevelHistograms,
    merge_histograms,
    after_tree,
    compute_split_gains,
    task_sums,
)
from fuelcast.operators.quantiles import Histogram, build_histograms
from fuelcast.workspace import enable_checkpoints, make_unique_path

# Pickle the task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(histograms)

# Each tree level is a full pass over the rows, so keep partitions from being too small or too large.
_FEWEST_TASK_ROWS = 100_000
_MOST_TASK_ROWS = 5_000_000
_MAX_TASK_SKEW = 1.1
_BATCHES_PER_BLOCK = 12
_TASKS_MERGED_AT_ONCE = 64
_TREES_PER_CHECKPOINT = 25

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class _Tree(NamedTuple):
    """A fitted tree: its splits, and each node's sampled row count and residual sum."""

    splits: list[Split]
    totals: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.totals[1] / np.maximum(self.totals[0], 1)


def fit_sparse_trees(
    regressors: Sequence[GBTRegressor],
    examples: DataFrame,
    rows: int,
    slots: Sequence[str],
    numeric_cols: Sequence[str],
    num_features: int,
    precomputed_histograms: Sequence[Histogram] = (),
    slot_rows: DataFrame | None = None,
) -> list[GBTRegressionModel]:
    """Fit one model per regressor, for vectors of size ``num_features``: indicators, then ``numeric_cols``.

    The ``slots`` columns hold the indices of the active indicators; list the highest-cardinality column first.
    ``examples``, whose row count is ``rows``, must also contain the label and an integer ``key`` used for sampling.
    All sums are exact, so the trees do not depend on row order, partitioning or the cluster.

    The rows are binned and cached once for all regressors, which must share a label column and number of bins.
    Two optional inputs each save a pass: ``precomputed_histograms``, the ``build_histograms`` output for the numeric
    columns followed by the absolute label, and ``slot_rows``, a table with the row count (``rows``) for each ``slot``
    of the first feature.
    """
    shared_params = {
        (regressor.getLabelCol(), regressor.getMaxBins()) for regressor in regressors
    }
    if len(shared_params) != 1:
        raise ValueError(
            "Trees that are fitted together need one label and one number of bins."
        )
    spark, (label, max_bins), indicators = (
        examples.sparkSession,
        shared_params.pop(),
        num_features - len(numeric_cols),
    )
    *feature_hists, label_hist = precomputed_histograms or build_histograms(
        examples, [*numeric_cols, f"abs({label})"]
    )
    if not len(label_hist.sizes):
        raise InsufficientDataError("Trees cannot be fitted without labelled rows.")
    label_sum_bound = label_hist.sizes.sum() * label_hist.greatest[-1]
    # Multiples of this resolution sum in double precision without rounding error.
    resolution = math.ldexp(1, math.frexp(label_sum_bound)[1] - 51)
    thresholds = _compute_bin_thresholds(feature_hists, max_bins)

    enable_checkpoints(spark)
    examples = examples.withColumn(
        "residual", F.rint(F.col(label) / resolution) * resolution
    )
    blocks = _blocks(
        examples, rows, slots, dict(zip(numeric_cols, thresholds)), slot_rows
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def fit_model(regressor: GBTRegressor) -> GBTRegressionModel:
        trees = _run_boosting(
            regressor, blocks, indicators, 1 + max(map(len, thresholds)), resolution
        )
        return _to_spark_model(spark, regressor, trees, thresholds, indicators)

    try:
        # Truncate the lineage, or every job would serialize the whole plan that built the blocks.
        blocks.checkpoint()
        blocks.count()
        return fit_concurrently(spark, fit_model, regressors)
    finally:
        blocks.unpersist()


def _run_boosting(
    regressor: GBTRegressor, blocks: RDD, indicators: int, bins: int, resolution: float
) -> list[_Tree]:
    """Grow trees sequentially on the cached ``blocks``, fitting each to the residuals of the previous trees."""
    sampling_rates = regressor.getSubsamplingRate(), float(
        regressor.getFeatureSubsetStrategy()
    )
    cached_rdds = []
    trees = []
    rng = random.Random(regressor.getSeed())
    try:
        for tree_id in range(regressor.getMaxIter()):
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            root = Level(
                [],
                range(1),
                None,
                indicators,
                bins,
                rng.getrandbits(63),
                *sampling_rates,
            )
            trees.append(tree := _grow_tree(blocks, root, regressor.getMaxDepth()))
            updates = (
                np.rint(
                    math.prod(_get_residual_scale_and_weight(regressor, tree_id))
                    * tree.means
                    / resolution
                )
                * resolution
            )
            blocks = blocks.map(
                partial(
                    after_tree, splits=tree.splits, steps=updates, indicators=indicators
                )
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def _get_residual_scale_and_weight(
    regressor: GBTRegressor, tree_id: int
) -> tuple[float, float]:
    """Return the factor that scales residuals to a tree's target, and the tree's weight.

    As in Spark ML, the first tree fits the label at full weight, and later trees fit the negative gradient of the
    squared error.
    """
    return (2.0, regressor.getStepSize()) if tree_id else (1.0, 1.0)


def _compute_bin_thresholds(
    cells: Sequence[Histogram], max_bins: int
) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin thresholds from each numeric feature's logarithmic histogram."""
    thresholds = []
    for min_values, max_values, counts in cells:
        midpoints = max_values[:-1] / 2 + min_values[1:] / 2
        if len(midpoints) >= max_bins:
            cum_counts = counts.cumsum()[:-1]
            target_ranks = counts.sum() * np.arange(1, max_bins) / max_bins
            midpoints = midpoints[
                np.unique(
                    np.searchsorted(
                        (cum_counts[:-1] + cum_counts[1:]) / 2, target_ranks
                    )
                )
            ]
        thresholds.append(midpoints)
    return thresholds


def _blocks(
    examples: DataFrame,
    rows: int,
    slots: Sequence[str],
    thresholds: dict[str, np.ndarray],
    slot_rows: DataFrame | None,
) -> RDD:
    """Bin the rows and pack them into an RDD of blocks, sorted by the first slot within each partition.

    Rows are partitioned by the first slot modulo the partition count if that is known to be balanced. Otherwise they
    are range partitioned, which takes an extra pass but can spread even a single category across all partitions.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(
            (batch for batch in batches if len(batch)), _BATCHES_PER_BLOCK
        ):
            table = pa.Table.from_batches(batch_group)
            active_slots = np.stack([table[name].to_numpy() for name in slots])
            run_starts = np.flatnonzero(np.r_[True, np.diff(active_slots).any(axis=0)])
            bins = np.stack(
                [
                    np.searchsorted(edges, table[name].to_numpy())
                    for name, edges in thresholds.items()
                ]
            )
            bins = bins.astype(np.min_scalar_type(max(map(len, thresholds.values()))))
            keys = table["key"].to_numpy().astype(np.uint32)
            residuals = table["residual"].to_numpy()
            arrays = (
                active_slots[:, run_starts],
                np.diff(run_starts, append=len(table)),
                bins,
                keys,
                residuals,
            )
            yield pa.record_batch({"block": [pickle.dumps(arrays)]})

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, math.ceil(rows / _FEWEST_TASK_ROWS)),
        math.ceil(rows / _MOST_TASK_ROWS),
    )
    projected_df = examples.select(*slots, *thresholds, "key", "residual").na.fill(
        -1, list(slots)
    )
    if (
        num_partitions > 1
        and slot_rows is not None
        and _is_partitioning_balanced(slot_rows, rows, num_partitions)
    ):
        partitioned_df = projected_df.repartitionById(
            num_partitions, F.pmod(slots[0], F.lit(num_partitions)).cast("int")
        )
    else:
        partitioned_df = projected_df.repartitionByRange(num_partitions, *slots, "key")
    # Spark sorts fastest on a single integer key. The low bits only group equal rows, to improve run-length encoding.
    sorted_df = partitioned_df.sortWithinPartitions(
        F.col(slots[0]).cast("long") * 2**32 + F.hash(*slots)
    )
    return (
        sorted_df.mapInArrow(pack_blocks, "block binary")
        .coalesce(num_partitions)
        .rdd.map(lambda row: Block(*pickle.loads(row.block)))
    )


def _is_partitioning_balanced(
    slot_rows: DataFrame, rows: int, num_partitions: int
) -> bool:
    """Check that the largest partition is within the skew limit, even if it gets all rows not in ``slot_rows``."""
    row_counts = [
        count
        for _, count in slot_rows.groupBy(F.pmod("slot", F.lit(num_partitions)))
        .sum("rows")
        .collect()
    ]
    return (
        max(row_counts, default=0) + abs(rows - sum(row_counts))
        <= _MAX_TASK_SKEW * rows / num_partitions
    )


def _grow_tree(blocks: RDD, level: Level, max_depth: int) -> _Tree:
    """Grow a tree from its root, with one pass over the blocks for each level."""
    splits = []
    parents = []
    level_hists = _summed(blocks, level)
    totals = [level_hists.by_bin[:, 0, 0].sum(axis=1)]
    for depth in range(max_depth):
        if depth:
            level_hists = _add_sibling_histograms(
                _summed(blocks, level), level, level_hists.by_bin[:, parents]
            )
        parents = []
        for node, feature, last_bin, left_totals in _find_best_splits(
            level_hists, level
        ):
            parents.append(node - level.nodes.start)
            splits.append(Split(node, feature, last_bin, len(totals)))
            totals += [left_totals, totals[node] - left_totals]
        children = range(level.nodes.stop, len(totals))
        if not children:
            break
        level = level._replace(
            splits=tuple(splits),
            nodes=children,
            totals=np.transpose(totals[children.start :]),
        )
    return _Tree(splits, np.transpose(totals))


def _summed(blocks: RDD, level: Level) -> LevelHistograms:
    partial_hists = blocks.mapPartitions(partial(task_sums, level=level))
    num_partitions = blocks.getNumPartitions()
    if num_partitions <= _TASKS_MERGED_AT_ONCE:
        return merge_histograms(partial_hists.collect())
    return partial_hists.treeReduce(
        lambda *pair: merge_histograms(pair),
        math.ceil(math.log(num_partitions, _TASKS_MERGED_AT_ONCE)),
    )


def _add_sibling_histograms(
    level_hists: LevelHistograms, level: Level, parents: np.ndarray
) -> LevelHistograms:
    """Add the larger siblings' histograms, derived by subtracting the smaller siblings' from their ``parents``."""
    by_bin = np.repeat(parents - level_hists.by_bin, 2, axis=1)
    by_bin[:, level.binned] = level_hists.by_bin
    return level_hists._replace(by_bin=by_bin)


def _find_best_splits(
    level_hists: LevelHistograms, level: Level
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield each node's best split as (node, feature, last left bin, left totals), if its gain is positive."""
    cum_totals = level_hists.by_bin.cumsum(axis=3)
    totals = cum_totals[:, :, 0, -1]
    slots, slot_node_offsets = np.divmod(level_hists.keys, len(level.nodes))
    bin_node_offsets, numeric_indices, bins = np.indices(cum_totals.shape[1:]).reshape(
        3, -1
    )
    node_offsets = np.r_[slot_node_offsets, bin_node_offsets]
    features = np.r_[slots, level.indicators + numeric_indices]
    bins = np.r_[0 * slots, bins]
    left_totals = np.hstack(
        [totals[:, slot_node_offsets] - level_hists.by_key, cum_totals.reshape(2, -1)]
    )
    gains = compute_split_gains(left_totals, totals[:, node_offsets]) * level.offers(
        node_offsets, features
    )
    for node_offset, node in enumerate(level.nodes):
        candidates = np.flatnonzero(node_offsets == node_offset)
        if gains[best := candidates[gains[candidates].argmax()]] > 0:
            yield node, int(features[best]), int(bins[best]), left_totals[
                :, best
            ].copy()


def _to_spark_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: list[_Tree],
    thresholds: list[np.ndarray],
    indicators: int,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's model format and load them back. Node impurity is not computed and is NaN."""
    param_map = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }

    def build_metadata(class_name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "timestamp": int(time.time() * 1000),
        }
        return json.dumps(
            {
                **header,
                "sparkVersion": spark.version,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    node_rows, tree_metadata_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale, weight = _get_residual_scale_and_weight(regressor, tree_id)
        uid, tree_params = f"{regressor.uid}_{tree_id}", {
            "maxDepth": regressor.getMaxDepth()
        }
        tree_metadata_rows.append(
            (
                tree_id,
                build_metadata("DecisionTreeRegressionModel", uid, tree_params),
                weight,
            )
        )
        splits_by_node = {}
        for node, feature, last_bin, left in tree.splits:
            threshold = (
                0.5
                if feature < indicators
                else float(thresholds[feature - indicators][last_bin])
            )
            gain = float(
                compute_split_gains(tree.totals[:, left], tree.totals[:, node])
                * scale**2
                / tree.totals[0, node]
            )
            splits_by_node[node] = (gain, left, left + 1, (feature, [threshold], -1))
        for node, (count, total, mean) in enumerate(
            zip(*tree.totals.tolist(), tree.means.tolist())
        ):
            node_stats = (
                node,
                scale * mean,
                math.nan,
                [count, scale * total, math.nan],
                int(count),
            )
            node_rows.append(
                (
                    tree_id,
                    (
                        *node_stats,
                        *splits_by_node.get(node, (-1.0, -1, -1, (-1, [], -1))),
                    ),
                )
            )

    path = make_unique_path(spark, "trees")
    sizes = {"numFeatures": indicators + len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "GBTRegressionModel", regressor.uid, param_map, **sizes
    )

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    create_df([(model_metadata,)], "value string").write.text(f"{path}/metadata")
    create_df(tree_metadata_rows, "_1 int, _2 string, _3 double").write.parquet(
        f"{path}/treesMetadata"
    )
    create_df(node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
