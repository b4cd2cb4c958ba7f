"""Price analytics by geohash cell: multi-resolution aggregates, neighbour comparisons and in-cell rankings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import Grid
from fuelcast.functions.metrics import PRICE_TOLERANCE
from fuelcast.functions.times import month_start, week_start
from fuelcast.operators.calendar import DateSpan
from fuelcast.operators.features import (
    SERIES_GRID,
    aggregate_by_series_day,
    with_cell,
    with_geohash,
)
from fuelcast.operators.ordering import OrderedGroups, group_min, group_sum
from fuelcast.schemas import MARKET_KEYS, POSITION_COLUMNS, PUMP
from fuelcast.workspace import materialize


def build_price_pyramid(
    observations: DataFrame, lengths: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Compute weekly price statistics per market and cell at several geohash lengths.

    Observations are pre-aggregated once by station and finest cell, then rolled up to the coarser levels.
    """
    finest_grid = Grid(max(lengths))
    station_stats = (
        with_cell(observations, finest_grid)
        .groupBy(
            "cell_x",
            "cell_y",
            *MARKET_KEYS,
            "station_id",
            week_start("effective_date").alias("week_start"),
        )
        .agg(
            *to_aliased_columns(
                sent="count(*)", total="sum(price)", low="min(price)", high="max(price)"
            )
        )
    )
    levels = []
    for grid in map(Grid, lengths):
        x = f"shiftright(cell_x, {finest_grid.x.bits - grid.x.bits})"
        y = f"shiftright(cell_y, {finest_grid.y.bits - grid.y.bits})"
        level_columns = to_aliased_columns(
            cell_length=str(grid.length),
            geohash=grid.code(x, y),
            center_latitude=grid.y.center(y),
            center_longitude=grid.x.center(x),
        )
        levels.append(F.struct(*level_columns))
    return (
        station_stats.select("*", F.inline(F.array(*levels)))
        .groupBy(
            "cell_length",
            "geohash",
            *MARKET_KEYS,
            "week_start",
            "center_latitude",
            "center_longitude",
        )
        .agg(
            *to_aliased_columns(
                reports="sum(sent)",
                stations_count="count(DISTINCT station_id)",
                avg_price="sum(total) / sum(sent)",
                min_price="min(low)",
                max_price="max(high)",
            )
        )
    )


def compare_neighbour_prices(
    observations: DataFrame, grid: Grid = SERIES_GRID
) -> DataFrame:
    """Compare each cell's daily mean price with those of up to eight adjacent cells.

    Each cell's price is replicated to its neighbours. The grid wraps at the antimeridian but not at the poles.
    """
    keys = ["effective_date", *MARKET_KEYS]
    offsets_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in product((-1, 0, 1), repeat=2)
    )
    return (
        with_cell(observations, grid)
        .groupBy(*keys, "cell_x", "cell_y")
        .agg(*to_aliased_columns(price="avg(price)"))
        .selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumn("own", F.expr("dx = 0 AND dy = 0"))
        .groupBy(
            *keys,
            *to_aliased_columns(
                x=f"pmod(cell_x + dx, {grid.x.cells})", y="cell_y + dy"
            ),
        )
        .agg(
            *to_aliased_columns(
                geohash=grid.code("x", "y"),
                cell_price="max(price) FILTER (WHERE own)",
                neighbour_cells="int(count_if(NOT own))",
                neighbour_price="avg(price) FILTER (WHERE NOT own)",
                neighbour_min_price="min(price) FILTER (WHERE NOT own)",
            )
        )
        .filter("cell_price IS NOT NULL")
        .drop("x", "y")
    )


def find_cheapest_stations(
    observations: DataFrame, top_n: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Return the ``top_n`` cheapest stations per market and cell, by latest price in the last ``lookback_days``."""
    cutoff_date = F.date_sub(DateSpan.of(observations).last_day, lookback_days - 1)
    order_columns = ["effective_date", "collected_at_ts", "event_id"]
    latest_report = F.max(
        F.struct(*order_columns, "country_code", "brand", "price", *POSITION_COLUMNS)
    )
    latest_prices = (
        observations.filter(
            F.col("station_id").isNotNull() & (F.col("effective_date") >= cutoff_date)
        )
        .groupBy(*PUMP)
        .agg(latest_report.alias("newest"))
        .select(*PUMP, "newest.*")
    )
    cell_keys = [*MARKET_KEYS, "geohash"]
    station_columns = ["station_id", "brand", "price", "effective_date"]
    latest_prices = materialize(
        with_geohash(latest_prices).select(*cell_keys, *station_columns)
    )
    rank = F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy("price", "station_id")
    )
    cheapest = latest_prices.select(
        *cell_keys, rank.alias("price_rank"), *station_columns
    ).filter(F.col("price_rank") <= top_n)
    cell_stats = latest_prices.groupBy(*cell_keys).agg(
        *to_aliased_columns(stations_in_cell="count(*)", cell_avg_price="avg(price)")
    )
    return cheapest.join(cell_stats, cell_keys)


def compute_brand_premiums(observations: DataFrame) -> DataFrame:
    """Compute each brand's premium over other brands in the same cell and day, aggregated by month and market."""
    prices = materialize(
        aggregate_by_series_day(
            observations.filter("brand IS NOT NULL"), price="avg(price)"
        )
    )
    return (
        OrderedGroups.of(prices, ["geohash", "effective_date", *MARKET_KEYS], ["brand"])
        .add(
            brands=group_sum("1"),
            price_sum=group_sum("price"),
            lowest=group_min("price"),
        )
        .rows()
        .filter("brands > 1")
        .groupBy(
            month_start("effective_date").alias("month_start"), *MARKET_KEYS, "brand"
        )
        .agg(
            *to_aliased_columns(
                cell_days="count(*)",
                cells="count(DISTINCT geohash)",
                mean_premium="avg(price - (price_sum - price) / (brands - 1))",
                cheapest_share=f"count_if(price - lowest <= {PRICE_TOLERANCE}) / count(*)",
            )
        )
    )
