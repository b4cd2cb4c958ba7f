"""Skew-resistant window functions.

A Spark window sorts each group in a single task, so only non-skewed groups use a native window here. Hot groups
are range-partitioned into consecutive slices, the window is evaluated per slice, and one summary row per slice
propagates values across slice boundaries. The result is identical to that of the native window:

    OrderedGroups.of(df, ["station_id"], ["time"]).add(row_num=row_number(), prev_price=lag("price")).rows()

Values are given as Spark SQL expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from fuelcast.operators.joins import null_safe_join
from fuelcast.operators.skew import detect_hot_keys, task_count
from fuelcast.workspace import cached, materialize

Aggregate = Callable[[Column], Column]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class GroupFunction:
    """A window function and the steps to evaluate it over a range-partitioned group.

    ``plain`` evaluates the function over a whole group. For a sliced group, ``summary`` aggregates each slice
    to one value, ``carry`` derives the value each slice needs from the group's summaries, and ``in_slice``
    combines that carry value with the slice's own rows.
    """

    plain: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    in_slice: Callable[[Column, WindowSpec], Column]


def lag(value: str) -> GroupFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _offset_function(F.expr(value), F.lag, F.max_by)


def lead(value: str) -> GroupFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _offset_function(F.expr(value), F.lead, F.min_by)


def row_number() -> GroupFunction:
    """Return the 1-based row number within the group."""
    return running_sum("1")


def running_sum(value: str) -> GroupFunction:
    """Return the cumulative sum through the current row, treating nulls as zero."""
    return _running_aggregate(
        F.expr(f"coalesce({value}, 0)"),
        F.sum,
        lambda slice_sum, carry: slice_sum + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: str) -> GroupFunction:
    """Return the cumulative maximum through the current row, ignoring nulls."""
    return _running_aggregate(F.expr(value), F.max, F.greatest)


def group_sum(value: str) -> GroupFunction:
    """Return the sum over the whole group."""
    return _group_aggregate(F.expr(value), F.sum)


def group_min(value: str) -> GroupFunction:
    """Return the minimum over the whole group."""
    return _group_aggregate(F.expr(value), F.min)


def get_nth_row(df: DataFrame, order: Sequence[Column | str], n: int) -> Row:
    """Return the ``n``-th row (1-based) when sorted by ``order``. Pass a stored or materialized DataFrame.

    Runs a distributed sort, then uses the partition row counts to locate the row.
    """
    index_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(index_columns))
    for _, first_id, row_count in sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    ):
        if 1 <= n <= row_count:
            return (
                sorted_df.filter(F.col("_place") == first_id + n - 1)
                .drop(*index_columns)
                .collect()[0]
            )
        n -= row_count
    raise IndexError("The table has no row at that place.")


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over ordered groups. Chain ``add`` calls, then call ``rows`` for the result."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    one_slice_per_task: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``. ``order`` should break all ties, because tied rows share a slice.

        If ``df`` aggregates a table that is cheaper to scan, pass that table as ``sized_by`` to use it
        for hot key detection instead.
        """
        is_hot_key = detect_hot_keys(df if sized_by is None else sized_by, keys)
        if is_hot_key is None:
            return cls(keys, order, df)
        # Range partitioning takes two passes, so cache the hot rows to avoid rescanning the input.
        with cached(df.filter(is_hot_key)) as hot_df:
            sliced_df = (
                hot_df.repartitionByRange(task_count(df.sparkSession), *keys, *order)
                .sortWithinPartitions(*keys, *order)
                .withColumns(
                    {
                        "_slice": F.spark_partition_id(),
                        "_place": F.monotonically_increasing_id(),
                    }
                )
            )
            # Range boundaries are sampled, so materialize them before two branches of the plan depend on them.
            return cls(keys, order, df.filter(~is_hot_key), materialize(sliced_df))

    def add(self, **functions: GroupFunction) -> "OrderedGroups":
        """Add window columns in one pass. A column that depends on another requires a separate call."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary_df = self.ordinary.withColumns(
            {name: function.plain(window) for name, function in functions.items()}
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary_df)
        return replace(
            self,
            ordinary=ordinary_df,
            sliced=self._add_in_slices(functions),
            one_slice_per_task=True,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice", "_place"))

    def _add_in_slices(self, functions: dict[str, GroupFunction]) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_window = Window.partitionBy(*slice_keys).orderBy("_place")
        summary_df = self.sliced.groupBy(*slice_keys).agg(
            *(f.summary.alias(name) for name, f in functions.items())
        )
        carry_struct = F.struct(
            *(
                f.carry(F.col(name), summary_window).alias(name)
                for name, f in functions.items()
            )
        )
        # Safe to broadcast: slices are consecutive ranges, so there is at most one row per slice plus one per hot group.
        carry_df = F.broadcast(
            summary_df.select(*slice_keys, carry_struct.alias("_carried"))
        )

        df = self.sliced
        if not self.one_slice_per_task:
            # Repartition explicitly, or AQE would coalesce highly compressed slices into a single task.
            df = df.repartitionById(task_count(df.sparkSession), "_slice")
        columns = {
            name: f.in_slice(F.col(f"_carried.{name}"), slice_window)
            for name, f in functions.items()
        }
        return (
            null_safe_join(df, carry_df, slice_keys)
            .withColumns(columns)
            .drop("_carried")
        )


def _offset_function(
    value: Column, shift: Aggregate, boundary_agg: Callable[[Column, str], Column]
) -> GroupFunction:
    def shift_in_slice(carry: Column, window: WindowSpec) -> Column:
        return F.when(shift(F.col("_place")).over(window).isNull(), carry).otherwise(
            shift(value).over(window)
        )

    return GroupFunction(
        plain=lambda window: shift(value).over(window),
        summary=boundary_agg(value, "_place"),
        carry=lambda summary, summary_window: shift(summary).over(summary_window),
        in_slice=shift_in_slice,
    )


def _running_aggregate(
    value: Column, aggregate: Aggregate, combine: Callable[[Column, Column], Column]
) -> GroupFunction:
    def accumulate(window: WindowSpec) -> Column:
        return aggregate(value).over(window.rowsBetween(_START, 0))

    return GroupFunction(
        plain=accumulate,
        summary=aggregate(value),
        carry=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(_START, -1)
        ),
        in_slice=lambda carry, window: combine(accumulate(window), carry),
    )


def _group_aggregate(value: Column, aggregate: Aggregate) -> GroupFunction:
    return GroupFunction(
        plain=lambda window: aggregate(value).over(window.rowsBetween(_START, _END)),
        summary=aggregate(value),
        carry=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(_START, _END)
        ),
        in_slice=lambda carry, _: carry,
    )
