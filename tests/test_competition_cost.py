"""Tests that competitor price comparison is exact and keeps shuffle volume low. All stations are synthetic."""

import random

import pytest

from fuelcast.markets.competition import compare_competitor_prices
from fuelcast.markets.queries import nearby_competitor_prices
from fuelcast.schemas import SILVER_SCHEMA, STATION_PROFILES_SCHEMA
from tests.helpers import (
    LARGE_SCALE_CONF,
    add_parquet_file,
    assert_same_rows,
    counted_rows,
    run_reference_query,
    create_df,
    make_observation,
    collect_rows,
    session_settings,
)


def make_profile(station_id, latitude=-12.5, longitude=-45.25, country_code="BR"):
    location = {
        "latitude": latitude,
        "longitude": longitude,
        "country_code": country_code,
    }
    return {"station_id": station_id, "fuel_type": "GASOLINE", **location}


def write_towns_dataset(data_dir, days):
    """Write 20 small towns, the first with a hotspot of co-located stations. Return the number of closing prices."""
    rng = random.Random(0)
    locations = [
        (town + rng.uniform(0, 0.03), rng.uniform(0, 0.03))
        for town in range(20)
        for _ in range(10)
    ]
    profiles = [
        make_profile(f"S{i}", *location)
        for i, location in enumerate(locations + 12 * [(0.01, 0.01)])
    ]
    station_days = [
        (row["station_id"], day_offset)
        for row in profiles
        for day_offset in range(days)
        if rng.random() < 0.9
    ]
    prices = [
        make_observation(
            f"{station_id}-{n}", n, rng.randint(50, 60) / 10, station_id=station_id
        )
        for station_id, n in station_days
    ]
    add_parquet_file(data_dir, "station_profiles", profiles)
    add_parquet_file(data_dir, "observations", prices)
    return len(prices)


def test_shuffles_daily_aggregates_only_for_stations_near_a_hotspot(spark, tmp_path):
    num_closing_prices = write_towns_dataset(tmp_path, days=60)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), counted_rows(spark) as row_counts:
        result = collect_rows(nearby_competitor_prices(spark, str(tmp_path)))
    assert_same_rows(result, run_reference_query(tmp_path, "nearby_competitor_prices"))
    assert row_counts["shuffled"] < 4 * num_closing_prices


def test_hotspot_ranked_across_partitions_is_counted_once(spark, tmp_path):
    write_towns_dataset(tmp_path, days=2)
    with session_settings(spark, LARGE_SCALE_CONF):
        result = collect_rows(nearby_competitor_prices(spark, str(tmp_path)))
    assert_same_rows(result, run_reference_query(tmp_path, "nearby_competitor_prices"))


def test_ignores_null_keys_and_counts_each_duplicate_profile(spark):
    profiles = [
        make_profile("twin"),
        make_profile("twin"),
        make_profile("near", -12.51),
        make_profile("lone", 10.0),
        make_profile("", 20.0),
    ]
    profiles += [
        make_profile(None, 10.0),
        make_profile("nowhere", None),
        make_profile("stateless", country_code=None),
    ]
    prices = {
        "twin": 5.0,
        "near": 6.0,
        "lone": 7.0,
        "": 8.0,
        None: 1.0,
        "nowhere": 1.0,
        "stateless": 1.0,
        "new": 1.0,
    }
    observations = 2 * [
        make_observation("e", price=price, station_id=station_id)
        for station_id, price in prices.items()
    ]
    result = compare_competitor_prices(
        create_df(spark, profiles, STATION_PROFILES_SCHEMA),
        create_df(spark, observations, SILVER_SCHEMA),
    )
    assert sorted(map(tuple, result.drop("fuel_type", "effective_date").collect())) == [
        ("", 8.0, 0, 0, None, None),
        ("lone", 7.0, 0, 0, None, None),
        ("near", 6.0, 2, 2, 5.0, 5.0),
        ("twin", 5.0, 4, 0, 5.0, 5.5),
    ]


@pytest.mark.parametrize(
    ("profiles", "observations"),
    [([], [make_observation("e")]), ([make_profile("BR-1")], [])],
)
def test_empty_input_returns_no_rows(spark, profiles, observations):
    assert compare_competitor_prices(
        create_df(spark, profiles, STATION_PROFILES_SCHEMA),
        create_df(spark, observations, SILVER_SCHEMA),
    ).isEmpty()
