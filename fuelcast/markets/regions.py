"""Price analytics at the city, region and market level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.times import month_start, week_start
from fuelcast.operators.joins import fits_broadcast
from fuelcast.schemas import MARKET_KEYS
from fuelcast.workspace import cached, materialize

# Ethanol has about 70% of gasoline's energy content. The epsilon lets a ratio of exactly 70% pass.
ETHANOL_BREAK_EVEN = 0.700000001

_STATION_KEYS = (*MARKET_KEYS, "station_id")
_MARKET_DAY_KEYS = (*MARKET_KEYS, "effective_date")


def rollup_prices_by_area(observations: DataFrame) -> DataFrame:
    """Roll up monthly price statistics per market by city, region and country."""
    country_keys = ["month_start", *MARKET_KEYS]
    region_keys = [*country_keys, "region_code"]
    city_keys = [*country_keys, "region_code", "city"]
    statistics = {
        "reports": "count(*)",
        "stations_count": "count(DISTINCT station_id)",
        "avg_price": "avg(price)",
        "price_stddev": "stddev_pop(price)",
        "min_price": "min(price)",
        "max_price": "max(price)",
    }
    area_level = (
        "elt(1 + grouping(region_code) + grouping(city), 'city', 'region', 'country')"
    )
    return (
        observations.withColumn("month_start", month_start("effective_date"))
        .groupingSets([city_keys, region_keys, country_keys], *city_keys)
        .agg(*to_aliased_columns(area_level=area_level, **statistics))
        .select("area_level", *city_keys, *statistics)
    )


def compute_ethanol_ratio(
    observations: DataFrame, break_even: float = ETHANOL_BREAK_EVEN
) -> DataFrame:
    """Compute the ethanol-to-gasoline price ratio per region and week, from station-days with both fuels reported."""
    region_keys = ["country_code", "region_code"]
    ratio = "avg(price) FILTER (WHERE fuel_type = 'ETHANOL') / avg(price) FILTER (WHERE fuel_type = 'GASOLINE')"
    return (
        observations.filter(
            "station_id IS NOT NULL AND fuel_type IN ('ETHANOL', 'GASOLINE')"
        )
        .groupBy(*region_keys, "station_id", "effective_date")
        .agg(*to_aliased_columns(ratio=ratio))
        .filter("ratio IS NOT NULL")
        .groupBy(*region_keys, week_start("effective_date").alias("week_start"))
        .agg(
            *to_aliased_columns(
                station_days="count(*)",
                stations_count="count(DISTINCT station_id)",
                mean_ratio="avg(ratio)",
                ethanol_share=f"count_if(ratio < {break_even!r}D) / count(*)",
            )
        )
    )


def compute_chained_index(observations: DataFrame) -> DataFrame:
    """Compute a daily chained price index (base 100) per market, linking dates via stations that reported on both.

    Price changes are aggregated by the pair of dates they span, and only the pair that starts on the market's
    previous date is kept. This avoids both a calendar join and a second scan.
    """
    station_window = Window.partitionBy(*_STATION_KEYS).orderBy("effective_date")
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(
        F.unix_date("effective_date")
    )
    previous_market_date = F.max("effective_date").over(
        market_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _aggregate_station_days(observations)
        .select(
            *_MARKET_DAY_KEYS,
            *to_aliased_columns(
                date_before=F.lag("effective_date").over(station_window),
                log_change=F.log(F.col("price") / F.lag("price").over(station_window)),
            ),
        )
        .groupBy(*_MARKET_DAY_KEYS, "date_before")
        .agg(*to_aliased_columns(stations="count(*)", log_link="avg(log_change)"))
        .withColumn("matched", F.col("date_before") == previous_market_date)
        .groupBy(*_MARKET_DAY_KEYS)
        .agg(
            *to_aliased_columns(
                matched_stations="sum(if(matched, stations, 0))",
                log_link="sum(if(matched, log_link, 0))",
            )
        )
        .select(
            *_MARKET_DAY_KEYS,
            "matched_stations",
            *to_aliased_columns(
                daily_link="exp(log_link)",
                price_index=100 * F.exp(F.sum("log_link").over(market_window)),
            ),
        )
    )


def fit_station_premiums(
    observations: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Decompose daily prices into two fixed effects: a level per market and day, and a premium per station.

    The effects are fitted by alternating updates. Prices are partitioned by station once and cached, so each
    iteration only exchanges the levels, which have one row per market and day.
    """
    station_window = Window.partitionBy(*_STATION_KEYS)
    partitioned_prices = (
        _aggregate_station_days(observations)
        .repartition(*_STATION_KEYS)
        .sortWithinPartitions(*_STATION_KEYS)
    )
    with cached(partitioned_prices) as prices:
        can_broadcast = fits_broadcast(
            prices.groupBy(*_MARKET_DAY_KEYS).agg(
                *to_aliased_columns(level="avg(price)")
            )
        )
        fitted = prices.withColumn("premium", F.lit(0.0))
        for _ in range(num_iterations):
            levels = fitted.groupBy(*_MARKET_DAY_KEYS).agg(
                *to_aliased_columns(level="avg(price - premium)")
            )
            fitted = prices.join(
                F.broadcast(levels) if can_broadcast else levels, list(_MARKET_DAY_KEYS)
            )
            fitted = fitted.withColumn(
                "premium", F.avg(F.expr("price - level")).over(station_window)
            )
        summary_aggs = to_aliased_columns(
            reported_days="count(*)",
            premium="max(premium)",
            residual_rmse="sqrt(avg(pow(price - level - premium, 2)))",
        )
        return materialize(fitted.groupBy(*_STATION_KEYS).agg(*summary_aggs))


def _aggregate_station_days(observations: DataFrame) -> DataFrame:
    reports = observations.filter("station_id IS NOT NULL")
    return reports.groupBy(*_STATION_KEYS, "effective_date").agg(
        *to_aliased_columns(price="avg(price)")
    )
