"""Edge case tests for data quality checks and market analyses, using inputs small enough to verify by hand."""

import math

import pytest

from fuelcast.markets import cells, competition, pumps, regions, series
from fuelcast.operators.cleaning import default_price_rules
from fuelcast.operators.features import aggregate_daily_means, build_gold_features
from fuelcast.quality import deliveries, feeds, profiles, stations
from fuelcast.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, STATION_PROFILES_SCHEMA
from tests.helpers import day, create_df, make_observation, report

MICROSECOND_IN_HOURS = 1 / 3.6e9
KILOMETRE_IN_DEGREES = 180 / (6371 * math.pi)


def silver(spark, *rows):
    return create_df(spark, rows, SILVER_SCHEMA)


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_all_but_one_exact_duplicate_are_rejected_as_superseded(spark):
    bronze_df = create_df(
        spark,
        [report(" a")] * 3 + [report("b", price=None, effective_date="soon")],
        BRONZE_SCHEMA,
    )
    rejected_df = deliveries.find_rejected_reports(
        bronze_df, default_price_rules(spark)
    )
    assert collect_sorted_tuples(rejected_df, "event_id", "reason") == [
        (" a", "superseded"),
        (" a", "superseded"),
        ("b", "bad_date"),
    ]


def test_empty_input_produces_summary_profile_and_rule_metrics(spark):
    empty_df = create_df(spark, [], BRONZE_SCHEMA)
    assert profiles.summarize_layers({"bronze": empty_df}).collect() == [
        ("bronze", 0, 0, 0, 0, False)
    ]
    column_stats = collect_sorted_tuples(
        profiles.profile_columns(empty_df),
        "column_name",
        "distinct_values",
        "breaks_schema",
    )
    assert column_stats == [(name, 0, False) for name in sorted(BRONZE_SCHEMA.names)]
    rule_metrics_df = deliveries.evaluate_price_rules(
        empty_df, default_price_rules(spark)
    )
    assert (
        rule_metrics_df.select("event_count", "below_rule", "p50").collect()
        == [(0, 0, None)] * 5
    )


def test_near_duplicate_threshold_is_ten_minutes_inclusive(spark):
    event_hours = {
        "a": 8,
        "b": 8 + 1 / 6,
        "c": 8 + 2 / 6,
        "d": 8.5 + MICROSECOND_IN_HOURS,
        "e": 8.5 + MICROSECOND_IN_HOURS,
    }
    duplicates_df = feeds.find_near_duplicates(
        silver(
            spark,
            *(
                make_observation(event_id, hours=hours)
                for event_id, hours in event_hours.items()
            ),
        )
    )
    assert collect_sorted_tuples(
        duplicates_df, "event_id", "original_event_id", "echo_number"
    ) == [("b", "a", 1), ("c", "a", 2), ("e", "d", 1)]


def test_report_exactly_at_deadline_is_on_time(spark):
    silver_df = silver(
        spark,
        make_observation("a", 0, 5.0, 28.5),
        make_observation("b", 0, 7.0, 28.5 + MICROSECOND_IN_HOURS),
    )
    assert collect_sorted_tuples(
        feeds.find_restatements(silver_df),
        "late_rows",
        "first_avg_price",
        "final_avg_price",
    ) == [(1, 5.0, 6.0)]


def test_feed_volume_check_includes_days_without_reports(spark):
    rows = [
        make_observation(f"{offset}-{n}", offset)
        for offset, row_count in enumerate([6, 3, 2, 0])
        for n in range(row_count)
    ]
    volume_df = feeds.check_feed_volume(
        silver(spark, *rows, make_observation("x", 3, source_api=None))
    ).orderBy("effective_date")
    assert [
        row.gate_status for row in volume_df.filter("source_api = 'FEED'").collect()
    ] == ["ok", "ok", "low", "empty"]
    assert [
        row.gate_status for row in volume_df.filter("source_api IS NULL").collect()
    ] == ["empty", "empty", "empty", "ok"]


def test_price_is_stale_after_fourteen_days_despite_reporting_gap(spark):
    closing_prices = {0: 5.0, 14: 5.0, 15: 6.0, 28: 6.0}
    runs_df = stations.find_stale_price_runs(
        silver(
            spark,
            *(
                make_observation(str(n), n, price)
                for n, price in closing_prices.items()
            ),
        )
    )
    assert collect_sorted_tuples(
        runs_df, "first_date", "last_date", "reported_days", "is_open"
    ) == [(day(0), day(14), 2, False)]


def test_price_interval_ends_at_next_report_and_splits_at_midnight(spark):
    silver_df = silver(
        spark,
        make_observation("a", 0, 9.0, 18),
        make_observation("b", 0, 4.0, 18),
        make_observation("c", 1, 8.0, 6),
    )
    weighted_prices = collect_sorted_tuples(
        pumps.compute_time_weighted_prices(silver_df),
        "price_date",
        "covered_hours",
        "time_weighted_price",
    )
    assert weighted_prices == [
        (day(0), 6.0, 4.0),
        (day(1), 24.0, 7.0),
        (day(2), 6.0, 8.0),
    ]


def test_gaps_are_forward_filled_and_interpolated(spark):
    filled_df = series.fill_gaps(
        aggregate_daily_means(
            silver(spark, make_observation("a", 0, 4.0), make_observation("b", 2, 5.0))
        )
    )
    prices = collect_sorted_tuples(
        filled_df,
        "effective_date",
        "observed_price",
        "carried_price",
        "interpolated_price",
    )
    assert prices == [
        (day(0), 4.0, 4.0, 4.0),
        (day(1), None, 4.0, 4.5),
        (day(2), 5.0, 5.0, 5.0),
    ]


def test_as_of_join_excludes_same_day_features(spark):
    silver_df = silver(
        spark,
        make_observation("a", 0, 4.0, brand=None),
        make_observation("b", 40, 5.0, brand=None),
    )
    joined_df = series.join_features_as_of(silver_df, build_gold_features(silver_df))
    assert collect_sorted_tuples(
        joined_df, "event_id", "feature_age_days", "avg_price"
    ) == [("a", None, None), ("b", 40, 4.0)]


def test_cells_are_neighbours_across_antimeridian_but_not_poles(spark):
    coordinates = [(10.0, 179.99), (10.0, -179.99), (90.0, 20.0), (-90.0, 20.0)]
    rows = [
        make_observation(str(n), price=n + 1.0, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    prices = collect_sorted_tuples(
        cells.compare_neighbour_prices(silver(spark, *rows)),
        "cell_price",
        "neighbour_price",
    )
    assert prices == [(1.0, 2.0), (2.0, 1.0), (3.0, None), (4.0, None)]


def test_new_high_priced_station_does_not_affect_chained_index(spark):
    silver_df = silver(
        spark,
        make_observation("a", 0, 5.0),
        make_observation("b", 3, 5.5),
        make_observation("c", 3, 9.0, station_id="NEW"),
    )
    index_rows = collect_sorted_tuples(
        regions.compute_chained_index(silver_df), "matched_stations", "price_index"
    )
    assert index_rows == [(0, 100.0), (1, pytest.approx(110))]


def test_local_markets_are_connected_components_of_nearby_stations(spark):
    positions_km = {"c": 0, "a": 1.999, "b": 3.998, "d": 5.999}
    station_rows = [
        make_observation("", station_id=station_id, latitude=km * KILOMETRE_IN_DEGREES)
        for station_id, km in positions_km.items()
    ]
    markets_df = competition.find_local_markets(
        create_df(spark, station_rows, STATION_PROFILES_SCHEMA)
    )
    market_rows = collect_sorted_tuples(
        markets_df, "station_id", "market_id", "market_size", "direct_links"
    )
    assert market_rows == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 1),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
    ]
