"""Date range, latest snapshot and run-length encoding helpers for daily tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.errors import InsufficientDataError
from fuelcast.functions.columns import to_aliased_columns


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` to ``last``. Both are None for an empty table."""

    first: date | None
    last: date | None

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "effective_date") -> "DateSpan":
        """Return the span from the minimum to the maximum of a date column."""
        return cls(*df.agg(F.min(date_col), F.max(date_col)).first())

    @property
    def days(self) -> int:
        return 0 if self.first is None else (self.last - self.first).days + 1

    @property
    def first_day(self) -> Column:
        return F.lit(self.first).cast("date")

    @property
    def last_day(self) -> Column:
        return F.lit(self.last).cast("date")

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per day of the span."""
        return F.explode(F.sequence(self.first_day, self.last_day))

    def fill(self, daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Densify a table with one row per group and date so that each group has every ``day`` of the span.

        Missing days are forward-filled, and days before a group's first row are backfilled from that row.
        """
        window = Window.partitionBy(*keys).orderBy("effective_date")
        is_first = F.lag("effective_date").over(window).isNull()
        start = F.when(is_first, self.first_day).otherwise(F.col("effective_date"))
        end = F.coalesce(
            F.date_sub(F.lead("effective_date").over(window), 1), self.last_day
        )
        date_ranges_df = daily_df.withColumn("day", F.sequence(start, end))
        return date_ranges_df.withColumn("day", F.explode("day"))


def get_latest_date(df: DataFrame) -> date:
    """Return the latest ``effective_date``, or raise ``InsufficientDataError`` if there is none."""
    (latest_date,) = df.agg(F.max("effective_date")).first()
    if latest_date is None:
        raise InsufficientDataError("The table has no dated row.")
    return latest_date


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return all rows for the latest date (never empty). Filtering on a literal allows predicate pushdown."""
    return df.filter(F.col("effective_date") == get_latest_date(df))


def run_length_encode(
    daily_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_col`` in a table with one row per group and date.

    Each run has a 1-based ``run_number``, ``first_date``, ``last_date``, ``reported_days`` and
    ``next_first_date``, the start of the following run. A missing day does not end a run.
    """
    window = Window.partitionBy(*keys).orderBy("effective_date")
    starts_run = F.lag("effective_date").over(window).isNull() | ~F.lag(value_col).over(
        window
    ).eqNullSafe(F.col(value_col))
    return (
        daily_df.withColumn("starts_run", starts_run)
        .withColumn("run_number", F.count_if("starts_run").over(window).cast("int"))
        .groupBy(*keys, "run_number", value_col)
        .agg(
            *to_aliased_columns(
                first_date="min(effective_date)",
                last_date="max(effective_date)",
                reported_days="int(count(*))",
            )
        )
        .withColumn(
            "next_first_date",
            F.lead("first_date").over(Window.partitionBy(*keys).orderBy("run_number")),
        )
    )
