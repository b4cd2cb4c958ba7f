"""Vectorized batch scoring with fitted trees flattened into arrays.

A tree reads only the indicators it splits on, so scoring needs neither the full category table nor an input
vector. Its cost depends only on the rows and the trees.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.encoding import Encoding
from fuelcast.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# Spark ML exposes tree nodes to Python only as a debug string, in preorder and with full-precision values.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class _Node(NamedTuple):
    """A tree node. Rows go to ``right`` if the input at ``slot`` exceeds ``threshold``. A leaf points to itself."""

    slot: int
    threshold: float
    left: int
    right: int
    value: float


def build_ensemble_prediction(model: GBTRegressionModel, encoding: Encoding) -> Column:
    """Build a column with the prediction of ``model`` for each row's twelve features, as encoded by ``encoding``."""
    nodes, roots = _parse_tree_nodes(model)
    slots, lower_bounds, left_children, right_children, values = map(
        np.array, zip(*nodes)
    )
    children = np.c_[right_children, left_children].ravel()
    weights = model.treeWeights
    is_indicator = slots < encoding.input_size - len(NUMERIC_FEATURES)

    # Encode each category as its index among those used in splits, so every split becomes a numeric range check.
    feature_indices = slots - encoding.input_size + len(FEATURES)
    upper_bounds = np.full(len(nodes), math.inf)
    vocabs = [[] for _ in CATEGORICAL_FEATURES]
    split_categories_df = encoding.categories.filter(
        f"slot IN ({', '.join(map(str, [-1, *np.unique(slots[is_indicator])]))})"
    )
    for feature, category, slot in split_categories_df.selectExpr(
        "feature", "binary(category)", "slot"
    ).collect():
        index = FEATURES.index(feature)
        mask = slots == slot
        feature_indices[mask], lower_bounds[mask], upper_bounds[mask] = (
            index,
            len(vocabs[index]) - 1,
            len(vocabs[index]),
        )
        vocabs[index].append(bytes(category))

    @F.arrow_udf("double")
    def predict_batch(*features: pa.Array) -> pa.Array:
        codes = [
            pc.index_in(column, pa.array(vocab, column.type)).fill_null(-1)
            for column, vocab in zip(features, vocabs)
        ]
        inputs = np.concatenate(
            [column.to_numpy() for column in (*codes, *features[len(vocabs) :])]
        )
        row_indices = np.arange(len(features[0]))
        offsets = feature_indices * len(row_indices)
        predictions = np.zeros(len(row_indices))
        for (root, depth), weight in zip(roots, weights):
            node_ids = np.full(len(row_indices), root)
            for _ in range(depth):
                split_inputs = inputs.take(offsets.take(node_ids) + row_indices)
                goes_left = (split_inputs <= lower_bounds.take(node_ids)) | (
                    split_inputs > upper_bounds.take(node_ids)
                )
                node_ids = children.take(2 * node_ids + goes_left)
            predictions += weight * values.take(node_ids)
        return pa.array(predictions)

    categorical_exprs = [
        f"binary({encoding.filled(feature)})" for feature in CATEGORICAL_FEATURES
    ]
    numeric_exprs = [
        f"coalesce({encoding.filled(feature)}, 0D)" for feature in NUMERIC_FEATURES
    ]
    return predict_batch(*map(F.expr, [*categorical_exprs, *numeric_exprs]))


def _parse_tree_nodes(
    model: GBTRegressionModel,
) -> tuple[list[_Node], list[tuple[int, int]]]:
    """Parse the model's debug string into a flat list of nodes, and each tree's root index and depth."""
    matches = _NODE_PATTERN.findall(model.toDebugString)
    nodes = []
    if len(matches) != model.totalNumNodes:
        raise ConfigurationError("A forecaster's trees must split by thresholds only.")
    last_slot = model.numFeatures - 1

    def add_subtree(match_iter: Iterator[tuple[str, str, str]]) -> int:
        (slot, threshold, value), node_id = next(match_iter), len(nodes)
        nodes.append(_Node(last_slot, 0.0, node_id, node_id, float(value or 0)))
        if value:
            return 0
        left_depth = add_subtree(match_iter)
        nodes[node_id] = _Node(
            int(slot), float(threshold), node_id + 1, len(nodes), 0.0
        )
        return 1 + max(left_depth, add_subtree(match_iter))

    match_iter = iter(matches)
    return nodes, [
        (len(nodes), add_subtree(match_iter)) for _ in range(model.getNumTrees)
    ]
