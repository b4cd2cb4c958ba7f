"""Feed quality checks: volume, timeliness, cross-feed consistency and near-duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_since_midnight,
    week_start,
)
from fuelcast.operators.calendar import DateSpan
from fuelcast.operators.features import get_closing_prices, aggregate_by_series_day
from fuelcast.operators.ordering import OrderedGroups, row_number, lag, running_max
from fuelcast.operators.quantiles import quantile, rank_distinct_values
from fuelcast.schemas import MARKET_KEYS, PUMP_DAY_KEYS

# The daily run starts at 04:30 UTC on the day after the effective date.
DEADLINE_HOURS = 28.5


def check_feed_volume(
    observations_df: DataFrame, min_rows: int = 1, lookback_days: int = 7
) -> DataFrame:
    """Classify each feed's volume per calendar day as 'empty', 'low' (under half its trailing median) or 'ok'."""
    trailing_window = (
        Window.partitionBy("source_api")
        .orderBy("effective_date")
        .rowsBetween(-lookback_days, -1)
    )
    status_expr = f"""CASE
        WHEN row_count < {min_rows:d} THEN 'empty'
        WHEN row_count < usual_rows / 2 THEN 'low'
        ELSE 'ok'
    END"""
    counts_df = observations_df.groupBy("source_api", "effective_date").agg(
        *to_aliased_columns(row_count="count(*)")
    )
    return (
        DateSpan.of(observations_df)
        .fill(counts_df, ["source_api"])
        .selectExpr(
            "source_api",
            "day AS effective_date",
            "if(day = effective_date, row_count, 0) AS row_count",
        )
        .withColumn("usual_rows", F.percentile("row_count", 0.5).over(trailing_window))
        .withColumn("gate_status", F.expr(status_expr))
    )


def compute_feed_lateness(
    observations_df: DataFrame, deadline_hours: float = DEADLINE_HOURS
) -> DataFrame:
    """Summarize collection delay per feed and week, measured from the start of each report's effective date."""
    group_keys = ["source_api", "week_start"]
    delays_df = observations_df.select(
        "source_api",
        *to_aliased_columns(
            week_start=week_start("effective_date"), hours=_delay_hours()
        ),
    )
    return (
        rank_distinct_values(delays_df, group_keys, "hours")
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                reports="sum(copies)",
                early_reports="sum(if(hours < 0, copies, 0))",
                late_reports=f"sum(if(hours > {deadline_hours!r}D, copies, 0))",
                median_delay_hours=quantile("hours", 0.5),
                p95_delay_hours=quantile("hours", 0.95),
                max_delay_hours="max(hours)",
            )
        )
    )


def find_restatements(
    observations_df: DataFrame, deadline_hours: float = DEADLINE_HOURS
) -> DataFrame:
    """Return the mean price as of the deadline and the final mean for each series-day with late-arriving reports."""
    daily_stats_df = aggregate_by_series_day(
        observations_df.withColumn("late", _delay_hours() > deadline_hours),
        on_time_rows="count_if(NOT late)",
        late_rows="count_if(late)",
        first_avg_price="avg(price) FILTER (WHERE NOT late)",
        final_avg_price="avg(price)",
        settled_at="max(collected_at_ts)",
    )
    return daily_stats_df.filter("late_rows > 0")


def compare_feeds(observations_df: DataFrame) -> DataFrame:
    """Compare feeds pairwise on the pumps and days that both cover.

    Each feed is reduced to its closing price before the self-join, so each pump-day has one row per
    feed, regardless of how often the station reports.
    """
    join_keys = ["country_code", *PUMP_DAY_KEYS]
    closing_prices_df = get_closing_prices(
        observations_df.filter("source_api IS NOT NULL"), [*join_keys, "source_api"]
    )
    left_df, right_df = (
        closing_prices_df.selectExpr(
            *join_keys, f"source_api AS source_{suffix}", f"price AS price_{suffix}"
        )
        for suffix in "ab"
    )
    return (
        left_df.join(right_df, join_keys)
        .filter("source_a < source_b")
        .groupBy(*MARKET_KEYS, "source_a", "source_b")
        .agg(
            *to_aliased_columns(
                shared_cases="count(*)",
                conflicting_cases="count_if(price_a != price_b)",
                mean_difference="avg(price_a - price_b)",
                mean_abs_difference="avg(abs(price_a - price_b))",
                max_abs_difference="max(abs(price_a - price_b))",
            )
        )
    )


def find_near_duplicates(
    observations_df: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find reports that repeat a pump, day and price under a new ID within ``within_seconds`` of the previous one.

    Each near-duplicate is linked to the first report in its chain, regardless of chain length.
    """
    group_keys = [*PUMP_DAY_KEYS, "price"]
    reports_df = observations_df.filter("station_id IS NOT NULL").selectExpr(
        "event_id", *group_keys, "unix_micros(collected_at_ts) AS micros"
    )
    is_near_duplicate = (
        f"micros - micros_before <= {within_seconds * MICROS_PER_SECOND}"
    )
    return (
        OrderedGroups.of(reports_df, group_keys, ["micros", "event_id"])
        .add(place=row_number(), micros_before=lag("micros"))
        .add(
            original=running_max(
                f"if({is_near_duplicate}, NULL, struct(place, event_id))"
            )
        )
        .rows()
        .filter(is_near_duplicate)
        .select(
            "event_id",
            *group_keys,
            *to_aliased_columns(
                original_event_id="original.event_id",
                echo_number="place - original.place",
            ),
        )
    )


def _delay_hours() -> Column:
    return micros_since_midnight("effective_date", "collected_at_ts") / MICROS_PER_HOUR
