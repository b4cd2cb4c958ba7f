"""Connected components, computed first within each task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.components import connected_components
from fuelcast.operators.joins import lookup_join
from fuelcast.workspace import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component, given edges between ``left`` and ``right``.

    One edge from each node to its root preserves connectivity, so those are the only edges that a task
    needs to emit.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def with_component_id(df: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component``, each row's connected component label, and ``component_id``, the minimum id in it.

    Rows with the same ``node`` share a component. Each row of ``edges_df`` connects ``node`` to ``other``.
    """
    # Tasks emit star graphs rooted at their minimum node, so running ordered passes first leaves little to merge.
    labeled_df = materialize(connected_components(df, edges_df, [], ordered_passes=2))
    components_df = labeled_df.groupBy("component").agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("members")
    )
    multi_member_df = materialize(components_df.filter("members > 1").drop("members"))
    return lookup_join(labeled_df, multi_member_df, ["component"]).withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
