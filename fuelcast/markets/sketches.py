"""Approximate station counts and price percentiles from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.times import week_start
from fuelcast.schemas import MARKET_KEYS

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (5, 25, 50, 75, 95)


def build_daily_station_sketches(observations: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of distinct stations per market and day."""
    # Prefix the ids because the sketch ignores empty strings, which are valid station ids.
    sketch_sql = f"hll_sketch_agg('#' || station_id, {SKETCH_BITS})"
    return observations.groupBy(*MARKET_KEYS, "effective_date").agg(
        *to_aliased_columns(reports="count(*)", stations=sketch_sql)
    )


def estimate_active_stations(
    sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the number of distinct reporting stations over trailing windows by merging daily sketches."""
    window = Window.partitionBy(*MARKET_KEYS).orderBy("day_number")
    estimates = {
        f"stations_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("stations").over(window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    numbered_df = sketches_df.withColumn("day_number", F.unix_date("effective_date"))
    return numbered_df.select(
        *MARKET_KEYS, "effective_date", "reports", *to_aliased_columns(**estimates)
    )


def estimate_price_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate price percentiles per market and week. Rows with a null ``week_start`` roll up all weeks."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        observations.withColumn("week_start", week_start("effective_date"))
        .groupingSets(
            [[*MARKET_KEYS, "week_start"], list(MARKET_KEYS)],
            *MARKET_KEYS,
            "week_start",
        )
        .agg(
            *to_aliased_columns(
                reports="count(*)",
                min_price="min(price)",
                max_price="max(price)",
                estimates=f"percentile_approx(price, array({quantiles_sql}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            *MARKET_KEYS,
            "week_start",
            "reports",
            "min_price",
            *(
                f"estimates[{index}] AS p{percentile:02d}"
                for index, percentile in enumerate(PERCENTILES)
            ),
            "max_price",
        )
    )
