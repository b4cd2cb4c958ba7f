"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in a single buffer. This module instead counts each
value and computes distributed cumulative counts, which reduces a quantile to a regular aggregate:

    rank_distinct_values(df, keys, "price").groupBy(*keys).agg(median("price"), quantile("price", 0.9))
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import sql_literal
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.ordering import OrderedGroups, group_min, group_sum, running_sum
from fuelcast.workspace import materialize

# Values with a relative difference below 1 / _RESOLUTION may share a histogram bin.
_RESOLUTION = 2048
# Per-group histograms use a coarser resolution.
_GROUP_RESOLUTION = 32


class Histogram(NamedTuple):
    """The minimum, maximum and row count of each non-empty bin of a log-scale histogram, in ascending order."""

    least: np.ndarray
    greatest: np.ndarray
    sizes: np.ndarray


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return one ranked row per group and distinct non-null value.

    ``copies`` is the number of rows with that value (weighted by ``weight``), ``last_rank`` is the
    cumulative count through that value, and ``group_rows`` is the group total.
    """
    non_null_df = df.filter(f"{value} IS NOT NULL")
    counts_df = non_null_df.groupBy(*keys, value).agg(
        *to_aliased_columns(copies=f"sum({weight})")
    )
    return with_ranks(
        OrderedGroups.of(counts_df, keys, [value], sized_by=non_null_df), "copies"
    )


def with_ranks(groups: OrderedGroups, weight: str = "1") -> DataFrame:
    """Add ``last_rank`` and ``group_rows`` for ``quantile`` and ``median``. Groups must be ordered by value."""
    return _add_rank_columns(groups, weight).rows()


def quantile(value: str, probability: float) -> Column:
    """Return the smallest value whose cumulative fraction of the group is at least ``probability``."""
    # Use a decimal literal to keep the product exact; with doubles, 0.07 * 100 exceeds 7.
    return F.expr(
        f"min({value}) FILTER (WHERE last_rank >= {probability!r}BD * group_rows)"
    )


def median(value: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    lower, upper = _median_bounds_sql(value)
    return F.expr(f"min({lower}) / 2 + min({upper}) / 2")


def with_median(
    groups: OrderedGroups, value: str, weight: str, output_col: str
) -> DataFrame:
    """Add the group median and ``group_rows`` to every row. Groups must be ordered by ``value``."""
    lower, upper = _median_bounds_sql(value)
    df = (
        _add_rank_columns(groups, weight)
        .add(_lower=group_min(lower), _upper=group_min(upper))
        .rows()
    )
    return df.withColumn(output_col, F.expr("_lower / 2 + _upper / 2")).drop(
        "last_rank", "_lower", "_upper"
    )


def build_histograms(df: DataFrame, values: Sequence[str]) -> list[Histogram]:
    """Build a histogram for each SQL expression in ``values`` in a single pass, ignoring nulls.

    The number of bins is bounded by the range of a double, regardless of the row count.
    """
    bins = (
        _unpivot_values(df, values)
        .groupBy("number", *to_aliased_columns(cell=_cell("value", _RESOLUTION)))
        .agg(
            *to_aliased_columns(
                least="min(value)", greatest="max(value)", sizes="count(*)"
            )
        )
        .toArrow()
        .sort_by("cell")
    )
    expr_indices, *columns = (
        bins[name].to_numpy() for name in ("number", *Histogram._fields)
    )
    return [
        Histogram(*(column[expr_indices == index] for column in columns))
        for index in range(len(values))
    ]


def compute_column_medians(
    df: DataFrame, values: Sequence[str], histograms: Sequence[Histogram] = ()
) -> list[float | None]:
    """Compute the exact global median of each SQL expression in ``values``, or None if it is always null.

    A histogram locates the bins containing the middle ranks, and a second pass ranks only the values in those bins.
    To skip the first pass, supply the output of ``build_histograms`` as ``histograms``.
    """
    candidate_exprs = []
    rank_offsets = []
    row_counts = []
    for value, histogram in zip(values, histograms or build_histograms(df, values)):
        cumulative_counts = histogram.sizes.cumsum()
        row_count = int(histogram.sizes.sum())
        first_bin, last_bin = np.searchsorted(
            cumulative_counts, [(row_count + 1) // 2, row_count // 2 + 1]
        )
        lower, upper = (
            (histogram.least[first_bin], histogram.greatest[last_bin])
            if row_count
            else (None, None)
        )
        candidate_exprs.append(
            f"if({value} BETWEEN {sql_literal(lower)} AND {sql_literal(upper)}, {value}, NULL)"
        )
        rank_offsets.append(f"{histogram.sizes[:first_bin].sum()}L")
        row_counts.append(f"{row_count}L")
    counts_df = materialize(
        _unpivot_values(df, candidate_exprs)
        .groupBy("number", "value")
        .agg(*to_aliased_columns(weight="count(*)"))
    )
    ranked_df = rank_distinct_values(
        counts_df, ["number"], "value", "weight"
    ).selectExpr(
        "number",
        "value",
        f"last_rank + array({', '.join(rank_offsets)})[number] AS last_rank",
        f"array({', '.join(row_counts)})[number] AS group_rows",
    )
    medians = dict(ranked_df.groupBy("number").agg(median("value")).collect())
    return [medians.get(index) for index in range(len(values))]


def compute_group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probability: float
) -> DataFrame:
    """Compute each group's exact ``quantile`` and value count (``group_rows``), ignoring nulls.

    A per-group histogram locates the bin containing the target rank, and a second pass ranks only that bin's values.
    """
    non_null_df = df.filter(f"{value} IS NOT NULL").select(*keys, value)
    bins = non_null_df.groupBy(
        *keys, *to_aliased_columns(_cell=_cell(value, _GROUP_RESOLUTION))
    )
    window = Window.partitionBy(*keys)
    count_agg = to_aliased_columns(_weight="count(*)")
    rank_offset = F.sum("_weight").over(window.orderBy("_cell")) - F.col("_weight")
    target_bins_df = materialize(
        bins.agg(
            *count_agg,
            *to_aliased_columns(_least=f"min({value})", _greatest=f"max({value})"),
        )
        .withColumns({"_before": rank_offset, "_size": F.sum("_weight").over(window)})
        .withColumn(
            "_rank",
            F.expr(f"greatest(bigint(ceil({probability!r}BD * _size)), 1) - _before"),
        )
        .filter("_rank BETWEEN 1 AND _weight")
        .select(*keys, "_least", "_greatest", "_rank", "_size")
    )
    candidates_df = lookup_join(non_null_df, target_bins_df, keys, "inner").filter(
        f"{value} BETWEEN _least AND _greatest"
    )
    counts_df = materialize(
        candidates_df.groupBy(*keys, "_rank", "_size", value).agg(*count_agg)
    )
    at_or_above_rank_df = with_ranks(
        OrderedGroups.of(counts_df, keys, [value]), "_weight"
    ).filter("last_rank >= _rank")
    return at_or_above_rank_df.groupBy(*keys).agg(
        *to_aliased_columns(group_rows="max(_size)", quantile=f"min({value})")
    )


def _cell(value: str, resolution: int) -> str:
    return f"rint(signum({value}) * log1p(abs({value}) * 1e6) * {resolution})"


def _unpivot_values(df: DataFrame, values: Sequence[str]) -> DataFrame:
    casts_sql = ", ".join(f"double({value})" for value in values)
    return df.selectExpr(f"posexplode(array({casts_sql})) AS (number, value)").filter(
        "value IS NOT NULL"
    )


def _add_rank_columns(groups: OrderedGroups, weight: str) -> OrderedGroups:
    return groups.add(last_rank=running_sum(weight), group_rows=group_sum(weight))


def _median_bounds_sql(value: str) -> tuple[str, str]:
    """Build two SQL expressions selecting the values at or above the lower and upper median, respectively."""
    return (
        f"if(2 * last_rank >= group_rows, {value}, NULL)",
        f"if(2 * last_rank > group_rows, {value}, NULL)",
    )
