"""Test approximate results (sketches and clustering) against error bounds around exact values."""

import math
from collections import Counter

import numpy as np
import pytest

from fuelcast.forecasting.queries import approx_feature_medians
from fuelcast.markets import queries as markets
from fuelcast.markets.segments import SEGMENT_FEATURES, with_segment
from fuelcast.markets.sketches import (
    PERCENTILES,
    estimate_active_stations,
    build_daily_station_sketches,
)
from fuelcast.quality.queries import dominant_reporters
from fuelcast.schemas import NUMERIC_FEATURES
from tests.helpers import run_reference_query, collect_rows, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate, sorted_values, quantile, rank_error):
    low = math.floor((quantile - rank_error) * len(sorted_values))
    high = math.ceil((quantile + rank_error) * len(sorted_values))
    return (
        sorted_values[max(low, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(high, len(sorted_values)) - 1] + 1e-9
    )


def test_approx_station_counts_are_within_tolerance(spark, folder):
    window_counts_sql = ", ".join(
        f"count(DISTINCT station_id) OVER (market RANGE INTERVAL {n} DAY PRECEDING)"
        for n in (0, 6, 29)
    )
    exact = run_sql(
        folder,
        f"""SELECT DISTINCT country_code, fuel_type, effective_date, [{window_counts_sql}] AS stations,
            count(*) OVER (market RANGE CURRENT ROW) AS reports
        FROM observations WINDOW market AS (PARTITION BY country_code, fuel_type ORDER BY effective_date)
        ORDER BY ALL""",
    )
    estimated = sorted(markets.approx_station_counts(spark, folder).collect())
    for row, expected in zip(estimated, exact, strict=True):
        assert (row.effective_date, row.reports) == (
            expected["effective_date"],
            expected["reports"],
        )
        assert list(row[-3:]) == pytest.approx(expected["stations"], rel=0.03, abs=1)


def test_approx_station_counts_at_high_cardinality(spark):
    observations = spark.range(600_000).selectExpr(
        "'BR' AS country_code",
        "'DIESEL' AS fuel_type",
        "date_add(DATE'2026-04-01', int(id div 200000)) AS effective_date",
        "string(id % 300000) AS station_id",
    )
    latest_row = max(
        estimate_active_stations(build_daily_station_sketches(observations)).collect()
    )
    assert (latest_row.stations_1d, latest_row.stations_7d) == pytest.approx(
        (200_000, 300_000), rel=0.03
    )


def test_approx_price_quantiles_are_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """SELECT country_code, fuel_type, date_trunc('week', effective_date)::DATE AS monday,
            list(price ORDER BY price) AS prices
        FROM observations GROUP BY country_code, fuel_type, ROLLUP (monday)""",
    )
    prices_by_group = {tuple(row.values())[:3]: row["prices"] for row in exact}
    for row in markets.approx_price_quantiles(spark, folder).collect():
        prices = prices_by_group.pop(row[:3])
        assert (row.reports, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert all(
            is_near_quantile(row[f"p{percentile:02d}"], prices, percentile / 100, 0.01)
            for percentile in PERCENTILES
        )
        assert list(row[4:]) == sorted(row[4:])
    assert not prices_by_group


def test_approx_feature_medians_are_within_rank_error(spark, folder):
    train = [
        row
        for row in run_reference_query(folder, "training_split")
        if row["split_name"] == "train"
    ]
    estimates = approx_feature_medians(spark, folder).collect()
    assert sorted(row.feature for row in estimates) == sorted(NUMERIC_FEATURES)
    for feature, value_count, estimate in estimates:
        assert value_count == len(train)
        assert is_near_quantile(
            estimate, sorted(row[feature] for row in train), 0.5, 0.001
        )


def test_dominant_reporters_returns_all_heavy_hitters_with_exact_counts(spark, folder):
    reports = [
        row
        for row in run_reference_query(folder, "normalized_deliveries")
        if row["delivery"] == "first"
    ]
    counts = Counter(
        (key, row[key])
        for row in reports
        for key in ("station_id", "brand", "event_id")
    )
    expected = [
        (key, value, row_count, len(reports))
        for (key, value), row_count in counts.items()
        if value is not None and 400 * row_count >= len(reports)
    ]
    assert sorted(dominant_reporters(spark, folder).collect()) == sorted(expected)


def test_segments_converge_to_compact_clusters(spark, folder):
    rows = collect_rows(markets.series_segments(spark, folder))
    features = np.array([[row[name] for name in SEGMENT_FEATURES] for row in rows])
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.stack(
        [
            ((scaled - scaled[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.95
    assert (
        squared_distances[segments, np.arange(len(rows))].sum()
        <= 0.6 * (scaled**2).sum()
    )


@pytest.mark.parametrize(
    ("series", "kinds"), [(0, 0), (5, 1), (5, 2), (4, 4), (3000, 4)]
)
def test_segment_count_with_few_distinct_feature_vectors(spark, series, kinds):
    features_df = spark.range(series).selectExpr(
        f"double(least(id, {kinds - 1})) AS relative_price",
        "0.1D AS change_stddev",
        "1D AS move_share",
    )
    assert with_segment(features_df).select("segment").distinct().count() == kinds
