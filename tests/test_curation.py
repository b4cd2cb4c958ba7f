"""Tests cleaning, data quality counters and features on inputs small enough to verify by hand."""

import math

import pytest

from fuelcast.errors import DataQualityError, InsufficientDataError
from fuelcast.operators.calendar import get_latest_snapshot
from fuelcast.operators.cleaning import curate, default_price_rules
from fuelcast.operators.counters import QualitySummary, require_rows
from fuelcast.operators.features import build_gold_features
from fuelcast.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from tests.helpers import (
    day,
    create_df,
    make_timestamp,
    make_observation,
    report,
    collect_rows,
)


def collect_curated_rows(spark, *reports):
    return collect_rows(
        curate(
            create_df(spark, reports, BRONZE_SCHEMA), default_price_rules(spark)
        ).orderBy("event_id")
    )


def collect_gold_columns(spark, observations):
    return (
        build_gold_features(create_df(spark, observations, SILVER_SCHEMA))
        .orderBy("effective_date")
        .toArrow()
        .to_pydict()
    )


def test_keeps_latest_event_version_and_drops_outliers(spark):
    reports = [
        report("a", price=5.99),
        report(" a ", price=6.09, collected_at="2026-04-01T11:00:00", brand=" solar "),
        report("b", price=50.0),
    ]
    silver = curate(
        create_df(spark, reports, BRONZE_SCHEMA),
        default_price_rules(spark),
        ingested_at=make_timestamp(1, 4.5),
    )
    assert collect_rows(silver) == [make_observation("a", price=6.09, hours=11)]


def test_only_spaces_are_trimmed_and_treated_as_word_boundaries(spark):
    (row,) = collect_curated_rows(
        spark, report(city="  sÃO joão d'EL-rei ", brand="água\t", region_code=" xa ")
    )
    assert (row["city"], row["brand"], row["region_code"]) == (
        "São João D'el-rei",
        "ÁGUA\t",
        " XA",
    )


def test_ids_are_case_sensitive_and_blank_ids_are_deduplicated(spark):
    rows = collect_curated_rows(spark, *map(report, ["a", " a", "A", "", "  ", None]))
    assert [row["event_id"] for row in rows] == ["", "A", "a"]


@pytest.mark.parametrize(
    ("newer_price", "prices"),
    [(None, [5.0]), (math.nan, [5.0]), (99.0, []), (math.inf, [])],
)
def test_incomplete_update_is_ignored_but_out_of_range_update_drops_event(
    spark, newer_price, prices
):
    rows = collect_curated_rows(
        spark,
        report(price=5.0),
        report(price=newer_price, collected_at="2026-04-02T00:00:00"),
    )
    assert [row["price"] for row in rows] == prices


def test_timestamp_ties_are_broken_by_content_with_nulls_last(spark):
    versions = [
        report(brand=None, price=4.0),
        report(brand="b", price=5.0),
        report(brand="a", price=6.0),
    ]
    assert [
        collect_curated_rows(spark, *order)[0]["brand"]
        for order in (versions, versions[::-1])
    ] == ["A", "A"]


def test_price_bounds_are_inclusive_and_markets_without_rules_are_rejected(spark):
    boundary_reports = [
        report(str(price), price=price) for price in (2.999, 3.0, 10.0, 10.001)
    ]
    unmatched_reports = [
        report("x", country_code="us", fuel_type="ethanol"),
        report("y", country_code=None),
    ]
    assert {
        row["price"]
        for row in collect_curated_rows(spark, *boundary_reports, *unmatched_reports)
    } == {3.0, 10.0}


def test_accepts_bronze_with_typed_dates_and_timestamps(spark):
    typed_df = create_df(
        spark, [make_observation("a")], SILVER_SCHEMA
    ).withColumnRenamed("collected_at_ts", "collected_at")
    assert collect_rows(
        curate(typed_df, default_price_rules(spark), make_timestamp(1, 4.5))
    ) == [make_observation("a")]


def test_quality_summary_counts_duplicate_ids_once_and_null_as_a_value(spark):
    reports = [
        report("a"),
        report("a", price=None),
        report("a", price=math.nan),
        report(None, station_id=None),
    ]
    assert QualitySummary.of(
        create_df(spark, reports, BRONZE_SCHEMA)
    ) == QualitySummary(4, 1, 1, 2)
    assert QualitySummary.of(create_df(spark, [], BRONZE_SCHEMA)) == QualitySummary(
        0, 0, 0, 0
    )


def test_require_rows_reports_minimum_and_actual_counts(spark):
    df = create_df(spark, [report(), report()], BRONZE_SCHEMA)
    assert require_rows(df, 2) is df
    with pytest.raises(DataQualityError, match="at least 3, found 2"):
        require_rows(df, 3)


def test_features_for_eight_days_of_rising_prices(spark):
    gold = collect_gold_columns(
        spark, [make_observation(str(n), n, 3 + n / 10) for n in range(8)]
    )
    assert gold["moving_avg_7d"] == pytest.approx(
        [3.0, 3.05, 3.1, 3.15, 3.2, 3.25, 3.3, 3.4]
    )
    assert gold["moving_avg_30d"][-1] == pytest.approx(3.35)
    assert gold["volatility_7d"] == pytest.approx(
        [0, 0.05, 0.08165, 0.111803, 0.141421, 0.170783, 0.2, 0.2], abs=1e-6
    )
    assert gold["lag_1d_price"] == [None, *gold["avg_price"][:-1]]
    assert gold["target_next_day_price"] == [*gold["avg_price"][1:], None]
    assert gold["day_of_week"] == [4, 5, 6, 7, 1, 2, 3, 4]
    assert gold["is_weekend"] == [0, 0, 0, 1, 1, 0, 0, 0]
    assert (set(gold["stations_count"]), set(gold["station_price_stddev"])) == (
        {1},
        {0.0},
    )


def test_window_frames_count_rows_not_days(spark):
    gold = collect_gold_columns(
        spark,
        [
            make_observation("a", 0, 3.0),
            make_observation("b", 1, 4.0),
            make_observation("c", 19, 8.0),
        ],
    )
    assert (
        gold["moving_avg_7d"][2],
        gold["lag_1d_price"][2],
        gold["target_next_day_price"][1],
    ) == (5.0, 4.0, 8.0)
    assert (
        collect_gold_columns(
            spark, [make_observation(str(n), n, n + 1.0) for n in range(31)]
        )["moving_avg_30d"][-1]
        == 16.5
    )


def test_reports_are_weighted_equally_and_station_count_excludes_nulls(spark):
    prices = [("BR-1", 3.0), ("BR-1", 3.0), ("BR-2", 6.0), (None, 4.0)]
    gold = collect_gold_columns(
        spark,
        [
            make_observation(str(n), 0, p, station_id=s)
            for n, (s, p) in enumerate(prices)
        ],
    )
    assert (gold["avg_price"], gold["stations_count"]) == ([4.0], [2])
    assert gold["station_price_stddev"] == pytest.approx([math.sqrt(1.5)])


def test_latest_snapshot_uses_global_max_date(spark):
    gold = create_df(
        spark,
        [
            {"effective_date": day(1), "brand": "A"},
            {"effective_date": day(2), "brand": "B"},
        ],
        GOLD_SCHEMA,
    )
    assert [row.brand for row in get_latest_snapshot(gold).collect()] == ["B"]
    with pytest.raises(InsufficientDataError):
        get_latest_snapshot(create_df(spark, [{"brand": "A"}], GOLD_SCHEMA))
