"""Aggregate silver observations into daily price series and compute their gold features.

Observations are aggregated to one row per series and day before any window function runs, so even
the window partition of a heavily skewed series holds at most one row per calendar day.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import Grid
from fuelcast.functions.times import weekend_flag
from fuelcast.operators.skew import detect_hot_keys, task_count
from fuelcast.schemas import (
    GOLD_SCHEMA,
    MARKET_KEYS,
    PUMP_DAY_KEYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)

SERIES_GRID = Grid(5)
# The largest window frame used by any feature, in rows.
MAX_WINDOW_ROWS = 30

_DAILY_PRICE_AGGREGATES = {
    "avg_price": "avg(price)",
    "station_price_stddev": "stddev_pop(price)",
    "stations_count": "count(DISTINCT station_id)",
}
# Grouping and sorting are fastest in small tasks, so target small partitions but cap the tasks per core.
_ROWS_PER_TASK = 150_000
_TASKS_PER_CORE = 32


def with_cell(points_df: DataFrame, grid: Grid = SERIES_GRID) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, the indices of the grid cell containing each point."""
    return points_df.withColumns(
        {"cell_x": grid.x.index("longitude"), "cell_y": grid.y.index("latitude")}
    )


def with_geohash(points_df: DataFrame, grid: Grid = SERIES_GRID) -> DataFrame:
    """Add the ``geohash`` of each point; null where a coordinate is missing."""
    cells_df = with_cell(points_df, grid)
    return cells_df.withColumn("geohash", grid.code("cell_x", "cell_y")).drop(
        "cell_x", "cell_y"
    )


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series. Geohash is first, as Spark sorts fastest on a selective leading key."""
    return Window.partitionBy(*reversed(SERIES_KEYS), *extra_keys)


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return series_window().orderBy("effective_date")


def aggregate_by_series_day(observations: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate observations per series and day, grouping by cell index and encoding the geohash afterwards."""
    grouped = with_cell(observations).groupBy(
        "effective_date", *MARKET_KEYS, "brand", "cell_x", "cell_y"
    )
    daily_df = grouped.agg(
        *to_aliased_columns(geohash=SERIES_GRID.code("cell_x", "cell_y"), **aggregates)
    )
    return daily_df.select(*SERIES_DAY_KEYS, *aggregates)


def aggregate_daily_prices(observations: DataFrame) -> DataFrame:
    """Compute price mean, standard deviation and station count per series and day, weighting observations equally."""
    return aggregate_by_series_day(observations, **_DAILY_PRICE_AGGREGATES)


def aggregate_daily_means(observations: DataFrame) -> DataFrame:
    """Compute only the mean price per series and day, avoiding the shuffle for the distinct station count."""
    return aggregate_by_series_day(observations, avg_price="avg(price)")


def with_window_features(daily_df: DataFrame) -> DataFrame:
    """Add moving averages, volatility, the lagged price and the next price (the label).

    Window frames count rows, not calendar days, so they reach further back after a gap.
    """
    window = ordered_series_window()
    window_7d = window.rowsBetween(-6, 0)
    window_30d = window.rowsBetween(1 - MAX_WINDOW_ROWS, 0)
    return daily_df.withColumns(
        {
            "moving_avg_7d": F.avg("avg_price").over(window_7d),
            "moving_avg_30d": F.avg("avg_price").over(window_30d),
            "volatility_7d": F.stddev_pop("avg_price").over(window_7d),
            "lag_1d_price": F.lag("avg_price").over(window),
            "target_next_day_price": F.lead("avg_price").over(window),
        }
    )


def with_weekday(daily_df: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (1 is Sunday, 7 Saturday) and ``is_weekend`` based on ``effective_date``."""
    day_of_week = "dayofweek(effective_date)"
    return daily_df.withColumns(
        {"day_of_week": F.expr(day_of_week), "is_weekend": weekend_flag(day_of_week)}
    )


def fill_dispersion(daily_df: DataFrame) -> DataFrame:
    """Fill missing standard deviation and volatility values with zero."""
    return daily_df.na.fill(0.0, ["station_price_stddev", "volatility_7d"])


def with_gold_features(daily_df: DataFrame) -> DataFrame:
    """Add the remaining gold columns to the output of ``aggregate_daily_prices``."""
    return fill_dispersion(with_weekday(with_window_features(daily_df))).select(
        *GOLD_SCHEMA.names
    )


def build_gold_features(observations: DataFrame, stored: bool = False) -> DataFrame:
    """Build the gold table: one row per series and observed day, with its features and label.

    Multi-stage aggregation takes three shuffles and barely shrinks a non-skewed series. If the observations are
    ``stored``, and so cheap to rescan, they are eagerly counted and checked for skew. Only hot series then take the
    multi-stage path; the rest are repartitioned once by series, which serves both the aggregation and the windows.
    """
    if not stored:
        return with_gold_features(aggregate_daily_prices(observations))
    spark = observations.sparkSession
    geohashed_df = with_geohash(observations)
    max_partitions = max(
        task_count(spark), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        math.ceil(observations.count() / _ROWS_PER_TASK) or 1, max_partitions
    )
    is_hot = detect_hot_keys(geohashed_df, SERIES_KEYS)
    non_skewed_df = (
        geohashed_df if is_hot is None else geohashed_df.filter(~is_hot)
    ).repartition(num_partitions, *SERIES_KEYS)
    gold_df = with_gold_features(
        non_skewed_df.groupBy(*SERIES_DAY_KEYS).agg(
            *to_aliased_columns(**_DAILY_PRICE_AGGREGATES)
        )
    )
    return (
        gold_df
        if is_hot is None
        else gold_df.unionByName(build_gold_features(geohashed_df.filter(is_hot)))
    )


def get_closing_prices(
    observations: DataFrame, keys: Sequence[str] = PUMP_DAY_KEYS
) -> DataFrame:
    """Return the last collected price per group, ignoring observations with a null ``station_id``."""
    return (
        observations.filter("station_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                price="max_by(price, struct(collected_at_ts, event_id))"
            )
        )
    )
