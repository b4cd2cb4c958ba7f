"""Check physical plans for shuffle counts, map-side deduplication, and column and partition pruning."""

import re

import pytest

from fuelcast.markets import queries as markets
from fuelcast.operators import queries as operators
from fuelcast.operators.calendar import get_latest_snapshot
from fuelcast.plans import queries as plans
from fuelcast.plans.jobs import build_gold
from fuelcast.quality import queries as quality
from fuelcast.sources.datasets import input_path
from fuelcast.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operators.geohash_cells, 0),
        (operators.curate_observations, 1),
        (operators.daily_features, 3),
        (plans.bronze_to_gold, 4),
        (quality.echoed_reports, 1),
        (quality.frozen_prices, 2),
        (quality.station_profile_mismatches, 0),
        (markets.weekly_price_ranges, 1),
        (markets.time_weighted_prices, 1),
        (markets.smoothed_price_volatility, 2),
        (markets.neighbour_cell_prices, 2),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, tiny_dir))))
        == shuffles
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, tiny_dir):
    map_side_plan = get_physical_plan(operators.dedupe_latest(spark, tiny_dir)).split(
        "Exchange"
    )[-1]
    assert re.search(r"WindowGroupLimit .* 1, Partial", map_side_plan)


def test_gold_features_prune_unused_columns(spark, tiny_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(operators.daily_features(spark, tiny_dir)),
    )
    expected = {
        "effective_date",
        "country_code",
        "fuel_type",
        "brand",
        "latitude",
        "longitude",
        "station_id",
        "price",
    }
    assert set(re.findall(r"(\w+)#", scanned_columns)) == expected


def test_latest_snapshot_prunes_to_one_partition(spark, tiny_dir, tmp_path):
    build_gold(
        spark,
        input_path(tiny_dir, "observations"),
        str(tmp_path),
        partition_by=["effective_date"],
    )
    plan = get_physical_plan(get_latest_snapshot(read_table(spark, str(tmp_path))))
    assert re.search(
        r"PartitionFilters: \[.*effective_date#\d+ = \d{4}-\d\d-\d\d", plan
    )
