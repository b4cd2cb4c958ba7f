"""Competitor prices and local markets, based on distance rather than geohash cell."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import Grid
from fuelcast.functions.times import month_start
from fuelcast.operators.components import connected_components
from fuelcast.operators.features import get_closing_prices, with_geohash
from fuelcast.operators.joins import lookup_join, bloom_prefilter
from fuelcast.operators.ordering import (
    OrderedGroups,
    group_min,
    group_sum,
    lag,
    running_max,
    running_sum,
)
from fuelcast.operators.proximity import (
    Neighbourhoods,
    with_site_block,
    find_neighbourhoods,
)
from fuelcast.operators.skew import task_count
from fuelcast.schemas import MARKET_KEYS, POSITION_COLUMNS, PUMP, PUMP_DAY_KEYS
from fuelcast.workspace import materialize

_SITE_KEYS = (*POSITION_COLUMNS, *MARKET_KEYS)
_BLOCK_KEYS = ("block", "block_points", *MARKET_KEYS)
# The first key is a hash of the others, because Spark sorts fastest on a selective leading key.
_BLOCK_DAY_KEYS = ("block_day", *MARKET_KEYS, "block", "effective_date")
# Ranking shuffles two rows per station and day, which is not worthwhile for blocks of up to this many stations.
_SMALL_BLOCK_SIZE = 8
# Nearby stations are batched so that they share one copy of each competitor's prices.
_STATIONS_PER_BATCH = 64
_BATCH_MONTH_KEYS = ("batch", "month")
# Approximate number of pump-months whose prices and totals a task holds, regardless of table size.
_MONTHS_PER_TASK = 5000


def compare_competitor_prices(
    profiles: DataFrame, observations: DataFrame, radius_m: float = 3000
) -> DataFrame:
    """Compare each registered pump's daily closing price with same-market stations within ``radius_m``.

    Stations that are isolated, in small blocks or near the radius boundary are compared pairwise. Each larger block
    is ranked by price once for all stations that have it in range, which avoids quadratic work in dense areas.
    """
    stations = materialize(
        _assign_spatial_batches(profiles.select("station_id", *_SITE_KEYS))
    )
    neighbourhoods = find_neighbourhoods(
        stations, stations, MARKET_KEYS, "station_id", radius_m
    )
    cover = materialize(
        neighbourhoods.cover.select("block", *_SITE_KEYS, "block_points")
    )
    # Pack prices into one row per pump and month, so neighbours are joined once per month instead of once per day.
    # With one closing price per day, a pump fits in a single task, which runs both the aggregation and the join.
    pump_months = materialize(
        get_closing_prices(observations)
        .repartition(*PUMP)
        .groupBy(*PUMP, month_start("effective_date").alias("month"))
        .agg(
            *to_aliased_columns(
                prices="map_from_entries(collect_list(struct(effective_date, price)))"
            )
        )
        .join(stations.drop(*POSITION_COLUMNS), list(PUMP))
    )
    singletons = cover.filter("block_points = 1")
    blocks = cover.filter("block_points > 1")
    roles = materialize(_assign_block_roles(stations, neighbourhoods, blocks))
    is_small_block = F.col("block_points") <= _SMALL_BLOCK_SIZE
    num_partitions = max(
        task_count(pump_months.sparkSession),
        math.ceil(pump_months.count() / _MONTHS_PER_TASK),
    )
    pairwise_stats = _compare_pairwise(
        pump_months,
        _find_pairwise_competitors(stations, singletons, roles.filter(is_small_block)),
        num_partitions,
    )
    # Both sets of partial aggregates are partitioned by batch and month, so combining them needs no further shuffle.
    partial_stats = pairwise_stats.unionByName(
        _compare_by_rank(pump_months, roles.filter(~is_small_block)).repartition(
            num_partitions, *_BATCH_MONTH_KEYS
        )
    )
    totals = partial_stats.groupBy(*_BATCH_MONTH_KEYS, *PUMP_DAY_KEYS, "price").agg(
        *to_aliased_columns(
            competitors="sum(rivals)",
            cheaper_competitors="sum(cheaper)",
            competitor_min_price="min(lowest)",
            competitor_avg_price="try_divide(sum(price_sum), sum(rivals))",
        )
    )
    return totals.drop(*_BATCH_MONTH_KEYS)


def find_local_markets(profiles: DataFrame, max_distance_m: float = 2000) -> DataFrame:
    """Group each market's stations into connected components by distance, identified by their lowest station id.

    All stations in a cell are connected, so components are computed on a graph of cells, with one edge for each
    pair of cells that contain linked stations.
    """
    stations = profiles.select("station_id", "brand", *_SITE_KEYS)
    neighbourhoods = find_neighbourhoods(
        stations, stations, MARKET_KEYS, "station_id", max_distance_m
    )
    counts_by_cell = materialize(
        neighbourhoods.cover.groupBy(
            *_SITE_KEYS, *to_aliased_columns(other="cell")
        ).agg(*to_aliased_columns(reached="sum(block_points)"))
    )
    link_counts = counts_by_cell.groupBy(*_SITE_KEYS).agg(
        *to_aliased_columns(direct_links="sum(reached) - 1")
    )
    nodes = neighbourhoods.with_cell(
        stations.join(link_counts, list(_SITE_KEYS)), "node"
    )
    components = materialize(
        connected_components(
            nodes, neighbourhoods.with_cell(counts_by_cell, "node"), MARKET_KEYS
        )
    )
    markets = components.groupBy(*MARKET_KEYS, "component").agg(
        *to_aliased_columns(
            market_id="min(station_id)",
            market_size="count(*)",
            market_brands="count(DISTINCT brand)",
        )
    )
    return lookup_join(
        components, materialize(markets), [*MARKET_KEYS, "component"]
    ).select(
        "station_id",
        "fuel_type",
        "country_code",
        "market_id",
        "market_size",
        "market_brands",
        "direct_links",
    )


def _explode_daily_prices(pump_months: DataFrame) -> DataFrame:
    return pump_months.selectExpr("*", "explode(prices) AS (effective_date, price)")


def _assign_spatial_batches(stations: DataFrame) -> DataFrame:
    """Assign each row a ``number`` and a ``batch`` in geohash order, which keeps most neighbours together."""
    ordered = (
        with_geohash(stations, Grid(8))
        .orderBy(*MARKET_KEYS, "geohash", "station_id")
        .drop("geohash")
    )
    numbered = ordered.withColumn("number", F.monotonically_increasing_id())
    return numbered.withColumn("batch", F.expr(f"number DIV {_STATIONS_PER_BATCH}"))


def _find_pairwise_competitors(
    stations: DataFrame, singletons: DataFrame, roles: DataFrame
) -> DataFrame:
    """Per batch, list each pairwise competitor (``rival``) and the stations compared with it (``askers``) by number."""
    station_roles = stations.join(roles, ["station_id", *MARKET_KEYS])
    query_stations = stations.join(singletons, list(_SITE_KEYS)).unionByName(
        station_roles.filter("asks"), allowMissingColumns=True
    )
    singleton_members = with_site_block(stations).withColumn("block_points", F.lit(1))
    candidates = singleton_members.unionByName(
        station_roles.filter("member = 1"), allowMissingColumns=True
    )
    return (
        query_stations.join(
            candidates.select(
                *_BLOCK_KEYS, *to_aliased_columns(rival="number", rival_id="station_id")
            ),
            list(_BLOCK_KEYS),
        )
        .filter("block_points > 1 OR rival_id != station_id OR rival = number")
        .groupBy("batch", "rival")
        .agg(*to_aliased_columns(askers="collect_list(number)"))
    )


def _compare_pairwise(
    pump_months: DataFrame, competitors: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one partial aggregate per pump, day and station in range. A self-match yields an empty aggregate."""
    competitor_prices = pump_months.select(
        "month", *to_aliased_columns(rival="number", theirs="prices")
    ).join(competitors, "rival")
    # Build the hash table from the batch's own rows, which are bounded, and stream the unbounded competitor side.
    own_prices = pump_months.repartition(num_partitions, *_BATCH_MONTH_KEYS).hint(
        "shuffle_hash"
    )
    pairs = competitor_prices.repartition(num_partitions, *_BATCH_MONTH_KEYS).join(
        own_prices, list(_BATCH_MONTH_KEYS)
    )
    return (
        _explode_daily_prices(pairs.filter("array_contains(askers, number)"))
        .withColumn(
            "rival_price",
            F.expr("if(rival = number, NULL, try_element_at(theirs, effective_date))"),
        )
        .select(
            *_BATCH_MONTH_KEYS,
            *PUMP_DAY_KEYS,
            "price",
            *to_aliased_columns(
                rivals="if(rival_price IS NULL, 0L, 1L)",
                cheaper="if(rival_price < price, 1L, 0L)",
                lowest="rival_price",
                price_sum="rival_price",
            ),
        )
    )


def _assign_block_roles(
    stations: DataFrame, neighbourhoods: Neighbourhoods, blocks: DataFrame
) -> DataFrame:
    """For each block in range of any station, flag the stations that query it (``asks``) or are in it (``member``)."""
    keys = ["station_id", *_BLOCK_KEYS]
    query_stations = stations.join(blocks, list(_SITE_KEYS)).selectExpr(
        *keys, "true AS asks", "0 AS member"
    )
    queried_blocks = blocks.select(*_BLOCK_KEYS).distinct()
    members = (
        neighbourhoods.members(stations)
        .join(queried_blocks, ["block", *MARKET_KEYS])
        .selectExpr(*keys, "false", "1")
    )
    return (
        query_stations.union(members)
        .groupBy(*keys)
        .agg(*to_aliased_columns(asks="any(asks)", member="max(member)"))
    )


def _compare_by_rank(pump_months: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one partial aggregate per pump, day and block in range, using the pump's price rank in the block."""
    block_months = bloom_prefilter(pump_months, roles, PUMP).join(
        roles, ["station_id", *MARKET_KEYS]
    )
    daily_prices = _explode_daily_prices(block_months).withColumn(
        "block_day", F.xxhash64(*_BLOCK_DAY_KEYS[1:])
    )
    return (
        OrderedGroups.of(
            daily_prices.drop("prices", "number", "block_points"),
            _BLOCK_DAY_KEYS,
            ["price", "station_id"],
        )
        .add(
            members_so_far=running_sum("member"),
            price_before=lag("price"),
            members=group_sum("member"),
            member_sum=group_sum("member * price"),
        )
        .add(
            # Ties do not count as cheaper, so take the count at the first row of each distinct price.
            cheaper=running_max(
                "if(price <=> price_before, NULL, members_so_far - member)"
            ),
            least=group_min("if(member = 1, price, NULL)"),
            second_least=group_min(
                "if(member = 1 AND members_so_far > 1, price, NULL)"
            ),
        )
        .rows()
        .filter("asks")
        .select(
            *_BATCH_MONTH_KEYS,
            *PUMP_DAY_KEYS,
            "price",
            "cheaper",
            *to_aliased_columns(
                rivals="members - member",
                lowest="if(member = 1 AND members_so_far = 1, second_least, least)",
                price_sum="member_sum - member * price",
            ),
        )
    )
