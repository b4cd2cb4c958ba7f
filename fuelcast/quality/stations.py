"""Station-level quality checks on silver data: coverage gaps, profile mismatches and price anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import great_circle_m, is_valid_coordinate
from fuelcast.operators.calendar import DateSpan, run_length_encode
from fuelcast.operators.features import get_closing_prices
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.ordering import OrderedGroups
from fuelcast.operators.proximity import find_neighbourhoods
from fuelcast.operators.quantiles import median, with_median, with_ranks
from fuelcast.schemas import MARKET_KEYS, POSITION_COLUMNS, PUMP, PUMP_DAY_KEYS
from fuelcast.workspace import materialize

_REGISTERED_CODES = ("country_code", "region_code", "brand", "currency")


def compute_coverage(profiles: DataFrame, observations: DataFrame) -> DataFrame:
    """Count reported days, missing days and gaps per registered pump over the full observed date range."""
    span = DateSpan.of(observations)
    pump_window = Window.partitionBy(*PUMP).orderBy("effective_date")
    previous_date = F.coalesce(
        F.lag("effective_date").over(pump_window), F.date_sub(span.first_day, 1)
    )
    pump_stats = (
        observations.select(*PUMP_DAY_KEYS)
        .distinct()
        .withColumn("gap", F.datediff("effective_date", previous_date) - 1)
        .groupBy(*PUMP)
        .agg(
            *to_aliased_columns(
                days="int(count(*))",
                first_date="min(effective_date)",
                last_date="max(effective_date)",
                gaps="int(count_if(gap > 0))",
                longest_gap="max(gap)",
            )
        )
    )
    return (
        profiles.select(*PUMP)
        .join(pump_stats, list(PUMP), "left")
        .withColumn(
            "final_gap",
            F.coalesce(F.datediff(span.last_day, "last_date"), F.lit(span.days)),
        )
        .selectExpr(
            *PUMP,
            "coalesce(days, 0) AS reported_days",
            f"{span.days} - coalesce(days, 0) AS missing_days",
            "first_date",
            "last_date",
            "coalesce(gaps, 0) + int(final_gap > 0) AS gap_count",
            "greatest(longest_gap, final_gap) AS longest_gap_days",
        )
    )


def find_register_mismatches(
    observations: DataFrame, profiles: DataFrame, max_distance_m: float = 1000
) -> DataFrame:
    """Return one row per observation and ``problem``: unknown pump, invalid or distant position, or code mismatch."""
    profile_lookup = profiles.select(
        *PUMP, F.struct(*_REGISTERED_CODES, *POSITION_COLUMNS).alias("listed")
    )
    distance = great_circle_m(*POSITION_COLUMNS, "listed.latitude", "listed.longitude")
    checks = {
        "unlisted": F.col("listed").isNull(),
        "invalid_position": ~is_valid_coordinate(),
        **{code: F.expr(f"{code} != listed.{code}") for code in _REGISTERED_CODES},
        "distant": is_valid_coordinate() & (distance > max_distance_m),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    checked = lookup_join(observations, profile_lookup, PUMP).select(
        "event_id", problem.alias("problem"), *PUMP
    )
    return checked.filter("problem IS NOT NULL")


def match_nearest_station(
    observations: DataFrame, profiles: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Match observations of unregistered pumps to the nearest registered station in their market within ``radius_m``.

    Distances are compared in whole millimetres, with ties broken by the lowest station id.
    """
    reports = observations.select(
        "event_id", "station_id", *MARKET_KEYS, *POSITION_COLUMNS
    )
    unmatched = materialize(
        lookup_join(reports, profiles.select(*PUMP), PUMP, "left_anti")
    )
    query_points = unmatched.filter(is_valid_coordinate())
    neighbourhoods = find_neighbourhoods(
        query_points,
        profiles,
        MARKET_KEYS,
        "station_id",
        radius_m,
        measure_nearest=True,
    )
    sort_key = (
        "struct(round(distance_m * 1000) AS millimetres, block_label, distance_m)"
    )
    matches = neighbourhoods.cover.groupBy(*MARKET_KEYS, *POSITION_COLUMNS).agg(
        *to_aliased_columns(
            stations="sum(block_points)",
            nearest=f"min({sort_key}) FILTER (WHERE distance_m IS NOT NULL)",
        )
    )
    return lookup_join(
        unmatched, materialize(matches), [*MARKET_KEYS, *POSITION_COLUMNS]
    ).selectExpr(
        "event_id",
        "station_id AS reported_station_id",
        "fuel_type",
        "coalesce(stations, 0) AS candidates",
        "nearest.block_label AS matched_station_id",
        "nearest.distance_m",
    )


def find_stale_price_runs(observations: DataFrame, min_days: int = 14) -> DataFrame:
    """Find periods of at least ``min_days`` in which a pump's closing price did not change."""
    runs = run_length_encode(get_closing_prices(observations), PUMP, "price")
    return runs.filter(F.datediff("last_date", "first_date") >= min_days).selectExpr(
        *PUMP,
        "first_date",
        "last_date",
        "price",
        "reported_days",
        "next_first_date IS NULL AS is_open",
    )


def build_brand_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's brand, using the most frequently reported brand per day."""
    daily_brands = (
        observations.filter("station_id IS NOT NULL AND brand IS NOT NULL")
        .groupBy("station_id", "effective_date", "brand")
        .count()
        .groupBy("station_id", "effective_date")
        .agg(*to_aliased_columns(brand="min_by(brand, struct(-count, brand))"))
    )
    return run_length_encode(daily_brands, ["station_id"], "brand").selectExpr(
        "station_id",
        "run_number AS version_number",
        "brand",
        "first_date AS valid_from",
        "next_first_date AS valid_to",
        "reported_days",
    )


def detect_regional_outliers(
    observations: DataFrame, mad_threshold: int = 5, min_group_rows: int = 5
) -> DataFrame:
    """Find prices that differ from their region's daily median by more than both ``mad_threshold`` MADs and 10%.

    Prices are scaled to whole thousandths to keep the arithmetic exact. Both the median and the median absolute
    deviation (MAD) are computed from counts per price.
    """
    keys = ["country_code", "region_code", "fuel_type", "effective_date"]
    prices = observations.selectExpr(
        "event_id", *keys, "price", "rint(round(price, 3) * 1000) AS mills"
    )
    price_counts = materialize(prices.groupBy(*keys, "mills").count())
    counts_with_median = with_median(
        OrderedGroups.of(price_counts, keys, ["mills"]), "mills", "count", "centre"
    )
    deviations = counts_with_median.filter(
        F.col("group_rows") >= min_group_rows
    ).withColumn("gap", F.expr("abs(mills - centre)"))
    group_stats = (
        with_ranks(
            OrderedGroups.of(deviations, keys, ["gap", "mills"], sized_by=price_counts),
            "count",
        )
        .groupBy(*keys, "centre", "group_rows")
        .agg(median("gap").alias("spread"))
    )
    return (
        lookup_join(prices, materialize(group_stats), keys, "inner")
        .filter(
            f"abs(mills - centre) > {mad_threshold} * spread AND 10 * abs(mills - centre) > centre"
        )
        .selectExpr(
            "event_id",
            *keys,
            "price",
            "centre / 1000 AS median_price",
            "spread / 1000 AS median_deviation",
            "group_rows",
        )
    )
