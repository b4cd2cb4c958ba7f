"""Pump-level price analytics, and averages that are not biased by how often a station reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.seasons import seasonal_price
from fuelcast.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, week_start
from fuelcast.operators.calendar import DateSpan
from fuelcast.operators.features import with_geohash
from fuelcast.operators.ordering import OrderedGroups, lead, row_number, lag
from fuelcast.operators.quantiles import median, with_ranks
from fuelcast.schemas import PUMP, PUMP_DAY_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import materialize


def compute_station_weighted_prices(observations: DataFrame) -> DataFrame:
    """Compute each series' daily price with equal weight per station, along with the mean over all reports."""
    reports = with_geohash(observations.filter("station_id IS NOT NULL"))
    station_prices = reports.groupBy(*SERIES_DAY_KEYS, "station_id").agg(
        *to_aliased_columns(sent="count(*)", price="avg(price)")
    )
    return (
        with_ranks(
            OrderedGroups.of(
                materialize(station_prices), SERIES_DAY_KEYS, ["price", "station_id"]
            )
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            *to_aliased_columns(
                reports="sum(sent)",
                stations_count="count(*)",
                report_mean_price="sum(price * sent) / sum(sent)",
                station_mean_price="avg(price)",
                station_median_price=median("price"),
                top_station_share="max(sent) / sum(sent)",
            )
        )
    )


def compute_time_weighted_prices(observations: DataFrame) -> DataFrame:
    """Compute each pump's time-weighted average price per UTC day.

    A price is valid until the next report, capped at one day, so it spans at most two dates.
    """
    reports = observations.filter("station_id IS NOT NULL").selectExpr(
        *PUMP, "event_id", "price", "unix_micros(collected_at_ts) AS since"
    )
    daily_intervals_sql = """inline(array(
        named_struct('day_end', midnight, 'micros', least(until, midnight) - since),
        named_struct('day_end', midnight + day, 'micros', until - midnight)))"""
    return (
        OrderedGroups.of(reports, PUMP, ["since", "event_id"])
        .add(next_report=lead("since"))
        .rows()
        .withColumn("day", F.lit(MICROS_PER_DAY))
        .selectExpr(
            "*",
            "least(next_report, since + day) AS until",
            "since - pmod(since, day) + day AS midnight",
        )
        .selectExpr("*", daily_intervals_sql)
        .filter("micros > 0")
        .groupBy(
            *PUMP,
            *to_aliased_columns(
                price_date="date_from_unix_date(int(day_end div day) - 1)"
            ),
        )
        .agg(
            *to_aliased_columns(
                covered_hours=f"sum(micros) / {MICROS_PER_HOUR}",
                time_weighted_price="sum(price * micros) / sum(micros)",
            )
        )
    )


def compute_weekly_ohlc(observations: DataFrame) -> DataFrame:
    """Compute each pump's weekly open, high, low and close, and count its price increases and decreases."""
    order_columns = ["effective_date", "collected_at_ts", "event_id"]
    reports = observations.filter("station_id IS NOT NULL").select(
        *PUMP, *order_columns, "price"
    )
    return (
        OrderedGroups.of(reports, PUMP, order_columns)
        .add(place=row_number(), price_before=lag("price"))
        .rows()
        .groupBy(*PUMP, week_start("effective_date").alias("week_start"))
        .agg(
            *to_aliased_columns(
                reports="count(*)",
                open_price="min_by(price, place)",
                high_price="max(price)",
                low_price="min(price)",
                close_price="max_by(price, place)",
                rises="count_if(price > price_before)",
                cuts="count_if(price < price_before)",
            )
        )
    )


def compare_expected_prices(profiles: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each registered pump's seasonal list price with its mean reported price for every calendar day."""
    daily_means = observations.groupBy(*PUMP_DAY_KEYS).agg(
        *to_aliased_columns(sent="count(*)", mean_price="avg(price)")
    )
    pump_days = profiles.select(*PUMP, "base_price").join(
        daily_means, list(PUMP), "left"
    )
    return (
        DateSpan.of(observations)
        .fill(pump_days, PUMP)
        .select(
            *PUMP,
            *to_aliased_columns(
                effective_date="day",
                expected_price=seasonal_price("base_price", "day"),
                reports="if(day = effective_date, sent, 0)",
                observed_price="if(day = effective_date, mean_price, NULL)",
            ),
        )
        .withColumn("price_gap", F.expr("observed_price - expected_price"))
    )
