"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass every node merges into the neighbour with the smallest hash. This removes a constant fraction of
the nodes regardless of graph topology, so even one long chain takes a logarithmic number of passes,
each on a smaller graph than the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators.joins import lookup_join
from fuelcast.workspace import materialize


def connected_components(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    keys: Sequence[str],
    ordered_passes: int = 0,
) -> DataFrame:
    """Add a ``component`` column to ``nodes_df`` holding the representative node of each connected component.

    ``nodes_df`` has a ``node`` column and ``edges_df`` has undirected ``node`` and ``other`` pairs. Rows with
    different ``keys`` belong to separate graphs. The first ``ordered_passes`` passes merge by smallest node id
    instead of hash, which contracts a star of any size centred on its smallest node in a single pass.
    """
    mappings: list[DataFrame] = []
    edges_df = _canonicalize_edges(edges_df, keys)
    while not edges_df.isEmpty():
        mapping_df = _choose_merge_targets(
            edges_df,
            keys,
            seed=len(mappings) if len(mappings) >= ordered_passes else None,
        )
        mappings.append(mapping_df)
        edges_df = _canonicalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "node", mapping_df, keys),
                "other",
                mapping_df,
                keys,
            ),
            keys,
        )

    labelled_df = nodes_df.selectExpr("*", "node AS component")
    if not mappings:
        return labelled_df
    # Composing the mappings from the last pass backwards keeps all but the final joins small.
    composed_df = mappings.pop()
    while mappings:
        composed_df = materialize(
            _relabel_nodes(mappings.pop(), "target", composed_df, keys)
        )
    return _relabel_nodes(labelled_df, "component", composed_df, keys)


def _canonicalize_edges(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = to_aliased_columns(
        node="least(node, other)", other="greatest(node, other)"
    )
    return materialize(
        edges_df.filter("node != other").select(*keys, *endpoints).distinct()
    )


def _choose_merge_targets(
    edges_df: DataFrame, keys: Sequence[str], seed: int | None
) -> DataFrame:
    priorities = {
        endpoint: "0" if seed is None else f"xxhash64({seed}, {endpoint})"
        for endpoint in ("node", "other")
    }
    structs = [
        f"struct({priority} AS draw, {endpoint} AS target)"
        for endpoint, priority in priorities.items()
    ]
    candidates_df = edges_df.select(
        *keys,
        *to_aliased_columns(
            offer=f"least({', '.join(structs)})", end="explode(array(node, other))"
        ),
    )
    return materialize(
        candidates_df.groupBy(*keys, *to_aliased_columns(node="end")).agg(
            *to_aliased_columns(target="min(offer).target")
        )
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        *keys, *to_aliased_columns(**{node_col: "node", "_moved": "target"})
    )
    other_cols = [name for name in df.columns if name != node_col]
    return lookup_join(df, lookup_df, [*keys, node_col]).selectExpr(
        *other_cols, f"coalesce(_moved, {node_col}) AS {node_col}"
    )
