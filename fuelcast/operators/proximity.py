"""Exact radius search that avoids enumerating every pair of points in dense areas.

Positions are converted to 3D Cartesian coordinates and indexed in an octree, so the poles and the antimeridian
need no special handling. The top-level cubes, called cells, are half a radius wide. A cube with more than a few
sites (distinct positions) is split recursively along each axis. A probe (query point) matches each cube fully
inside its radius as a single block and expands only the cubes that intersect the search boundary. Its cover
therefore scales with the length of that boundary, i.e. with the square root of the number of points in range.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import EARTH_RADIUS_M, great_circle_m
from fuelcast.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from fuelcast.operators.skew import task_count
from fuelcast.schemas import POSITION_COLUMNS
from fuelcast.workspace import materialize

_AXES = ("x", "y", "z")
# Cubes with at most this many sites are not split. On the search boundary, their sites are checked individually.
_LEAF_SITES = 8
# Initial number of octree levels. The tree is rebuilt down to the tolerance only if some leaves are oversized.
_DEFAULT_DEPTHS = 6
# Cubes this close to a distance threshold are expanded, so rounding errors cannot affect the result.
_TOLERANCE_M = 0.002
# Cells have depth 0. They are looked up through cubes four times as wide, matching the search diameter.
_SEARCH_DEPTH = -2
# Block ID shared by all points with identical coordinates.
_SITE_BLOCK = "named_struct('depth', -1, 'x', longitude, 'y', latitude, 'z', 0D)"
# Each traversal level repeats the joins of earlier levels, so materialize the frontier after this many.
_LEVELS_PER_PLAN = 3


@dataclass(frozen=True)
class Neighbourhoods:
    """Radius search result: for each probe position, disjoint blocks containing exactly the points in range.

    ``cover`` has one row per probe position and block, with the keys, ``latitude``, ``longitude``, ``block``, its
    enclosing ``cell``, its point count (``block_points``), its minimum label (``block_label``) and, for single-site
    blocks, ``distance_m``. Probes with no points in range are omitted. The cover is not materialized, so
    aggregating it only requires storage for the result.
    """

    cover: DataFrame
    site_cubes: DataFrame
    keys: Sequence[str]
    radius_m: float

    def members(self, points_df: DataFrame) -> DataFrame:
        """Return one row for each point and each ``block`` that contains it."""
        return with_site_block(points_df).unionByName(
            null_safe_join(points_df, self.site_cubes, [*self.keys, *POSITION_COLUMNS])
        )

    def with_cell(self, points_df: DataFrame, output_col: str) -> DataFrame:
        """Add each point's cell as ``output_col``. Points in the same cell are within the radius of each other."""
        return (
            _with_cartesian_coordinates(points_df)
            .withColumn(output_col, F.expr(_cube_sql(self.radius_m, 0)))
            .drop(*_AXES)
        )


def with_site_block(points_df: DataFrame) -> DataFrame:
    """Add a ``block`` column identifying each point's exact position."""
    return points_df.withColumn("block", F.expr(_SITE_BLOCK))


def find_neighbourhoods(
    probes_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    label: str,
    radius_m: float,
    measure_nearest: bool = False,
) -> Neighbourhoods:
    """Find the points with matching ``keys`` within ``radius_m`` (inclusive) of each probe.

    Both DataFrames must have valid coordinates. With ``measure_nearest``, the sites nearest to a probe,
    to within about a millimetre, are always returned as single-site blocks.
    """
    sites_df = points_df.groupBy(*keys, *POSITION_COLUMNS).agg(
        *to_aliased_columns(block_points="count(*)", block_label=f"min({label})")
    )
    sites_df = _with_cartesian_coordinates(sites_df)
    for max_levels in (
        _DEFAULT_DEPTHS,
        math.ceil(math.log2(radius_m / _TOLERANCE_M + 2)),
    ):
        cubes_df = materialize(_build_octree(sites_df, keys, radius_m, max_levels))
        tree_stats_df = cubes_df.selectExpr(
            "coalesce(max(block.depth), 0) + 1", f"any(leaf AND sites > {_LEAF_SITES})"
        )
        num_levels, has_oversized_leaves = tree_stats_df.first()
        if not has_oversized_leaves:
            break
    cube_metadata_df = cubes_df.select(
        *keys, "block", "parent", "cell", "sites", "leaf"
    )
    paths_df = materialize(
        null_safe_join(
            _assign_cubes(sites_df, radius_m, num_levels),
            cube_metadata_df,
            [*keys, "block"],
        )
    )
    blocks_df = broadcast_if_small(_blocks(cubes_df, paths_df))

    # Repartition up front because each probe fans out into many rows.
    positions_df = (
        probes_df.select(*keys, *POSITION_COLUMNS)
        .distinct()
        .repartition(task_count(probes_df.sparkSession), *POSITION_COLUMNS)
    )
    frontier_df = _initial_search_cubes(positions_df, radius_m)
    matched_dfs = []
    for level in range(num_levels + 1):
        if level and level % _LEVELS_PER_PLAN == 0:
            frontier_df = materialize(frontier_df)
        candidates_df = _find_candidate_blocks(
            frontier_df, blocks_df, keys, radius_m, measure_nearest
        )
        in_range_df = candidates_df.filter(
            F.coalesce(F.col("distance_m") <= radius_m, "whole")
        )
        matched_dfs.append(
            in_range_df.select(
                *keys,
                *POSITION_COLUMNS,
                "block",
                "cell",
                "block_points",
                "block_label",
                "distance_m",
            )
        )
        unresolved_df = candidates_df.filter("distance_m IS NULL AND NOT whole")
        frontier_df = unresolved_df.withColumn("parent", F.col("block")).select(
            *frontier_df.columns
        )
    site_cubes_df = paths_df.filter("sites > 1").select(
        *keys, *POSITION_COLUMNS, "block"
    )
    return Neighbourhoods(
        reduce(DataFrame.union, matched_dfs), site_cubes_df, keys, radius_m
    )


def _with_cartesian_coordinates(positions_df: DataFrame) -> DataFrame:
    return positions_df.select(
        "*",
        *to_aliased_columns(
            x=f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
            y=f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
            z=f"{EARTH_RADIUS_M} * sin(radians(latitude))",
        ),
    )


def _cube_sql(
    radius_m: float, depth: int | str, offsets: Sequence[float] = (0, 0, 0)
) -> str:
    """Build the SQL for a point's cube ID. Scaling by a power of two is exact, so cubes nest without gaps."""
    scale = f"/ {(radius_m + _TOLERANCE_M) / 2!r}D * pow(2, {depth})"
    indices = (
        f"'{axis}', double(floor({axis} {scale} + {offset}D))"
        for axis, offset in zip(_AXES, offsets)
    )
    return f"named_struct('depth', {depth}, {', '.join(indices)})"


def _assign_cubes(points_df: DataFrame, radius_m: float, num_levels: int) -> DataFrame:
    levels_df = points_df.withColumn(
        "depth", F.expr(f"explode(sequence(0, {num_levels - 1}))")
    )
    return levels_df.withColumn("block", F.expr(_cube_sql(radius_m, "depth")))


def _build_octree(
    sites_df: DataFrame, keys: Sequence[str], radius_m: float, num_levels: int
) -> DataFrame:
    """Return the cells and the children of every non-leaf cube, each with its aggregates and bounding box."""
    ancestors = to_aliased_columns(
        parent=_cube_sql(radius_m, f"if(depth = 0, {_SEARCH_DEPTH}, depth - 1)"),
        cell=_cube_sql(radius_m, 0),
    )
    aggregates = to_aliased_columns(
        sites="count(*)",
        block_points="sum(block_points)",
        block_label="min(block_label)",
    )
    bounds = to_aliased_columns(
        **{
            f"{bound}_{axis}": f"{bound}({axis})"
            for axis in _AXES
            for bound in ("min", "max")
        }
    )
    return (
        _assign_cubes(sites_df, radius_m, num_levels)
        .groupBy(*keys, "block", *ancestors)
        .agg(*aggregates, *bounds)
        .withColumn(
            "parent_sites", F.sum("sites").over(Window.partitionBy(*keys, "parent"))
        )
        .filter(f"block.depth = 0 OR parent_sites > {_LEAF_SITES}")
        .withColumn(
            "leaf", F.expr(f"sites <= {_LEAF_SITES} OR block.depth = {num_levels - 1}")
        )
        .drop("parent_sites")
    )


def _blocks(cubes_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return the children of each ``parent``: multi-site cubes and sites. A single-site cube is replaced by its site."""
    bounds = {
        f"{bound}_{axis}": F.col(axis) for axis in _AXES for bound in ("min", "max")
    }
    sites_df = paths_df.filter("leaf").withColumns(
        {"parent": F.expr("if(sites = 1, parent, block)"), **bounds}
    )
    multi_site_df = cubes_df.filter("sites > 1").drop("sites", "leaf")
    return multi_site_df.union(with_site_block(sites_df).select(*multi_site_df.columns))


def _initial_search_cubes(probes_df: DataFrame, radius_m: float) -> DataFrame:
    """Pair each probe with the search cubes its sphere overlaps: two per axis, as each is one diameter wide."""
    corners = ", ".join(
        _cube_sql(radius_m, _SEARCH_DEPTH, offsets)
        for offsets in product((-0.5, 0.5), repeat=3)
    )
    return _with_cartesian_coordinates(probes_df).withColumn(
        "parent", F.expr(f"explode(array_distinct(array({corners})))")
    )


def _find_candidate_blocks(
    frontier_df: DataFrame,
    blocks_df: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    measure_nearest: bool,
) -> DataFrame:
    """Return child blocks that may be in range. Sites get ``distance_m``; ``whole`` flags cubes that match unexpanded."""
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    candidates_df = (
        null_safe_join(frontier_df, blocks_df, [*keys, "parent"])
        .select(
            "*",
            *to_aliased_columns(
                near_m=f"sqrt({min_dist_sq})", far_m=f"sqrt({max_dist_sq})"
            ),
        )
        .filter(F.col("near_m") <= chord_m + _TOLERANCE_M)
    )
    is_full_match = F.col("far_m") <= chord_m - _TOLERANCE_M
    if measure_nearest:
        nearest_upper_bound = F.min("far_m").over(
            Window.partitionBy(*keys, *POSITION_COLUMNS)
        )
        is_full_match &= F.col("near_m") > nearest_upper_bound + _TOLERANCE_M
    distance = F.when(
        F.col("block.depth") < 0,
        great_circle_m(*POSITION_COLUMNS, "block.y", "block.x"),
    )
    return candidates_df.withColumns({"distance_m": distance, "whole": is_full_match})
