"""Test that prediction interval margins are exact even though most residuals are only counted, not shuffled."""

import math

import pytest
from pyspark.sql import functions as F

from fuelcast.forecasting.scoring import forecast_with_intervals, build_naive_model
from fuelcast.forecasting.split import TimeSplit
from fuelcast.operators import quantiles
from fuelcast.schemas import (
    LABEL,
    NUMBER,
    NUMERIC_FEATURES,
    SERIES_KEYS,
    TEXT,
    schema_of,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    counted_rows,
    create_df,
    collect_rows,
    session_settings,
)


def test_computes_interval_margin_without_shuffling_residuals(spark):
    feature_exprs = [
        *(f"'x' AS {name}" for name in SERIES_KEYS),
        *(f"0D AS {name}" for name in NUMERIC_FEATURES),
    ]
    gold_df = spark.range(1, 50_001, 1, 2).selectExpr(
        "DATE '2026-04-01' effective_date", *feature_exprs, f"id / 8 {LABEL}"
    )
    with counted_rows(spark) as metrics:
        intervals_df = forecast_with_intervals(
            TimeSplit(gold_df, F.lit(False), 0, 50_000), build_naive_model().pipeline
        )
        assert intervals_df.select(
            "calibration_rows", "upper_price"
        ).distinct().collect() == [(50_000, 45_000 / 8)]
    assert metrics["shuffled"] < 10_000


@pytest.mark.parametrize(
    ("share", "settings"), [(0.0, {}), (0.07, {}), (1.0, {}), (0.9, LARGE_SCALE_CONF)]
)
def test_group_quantiles_match_full_sort(spark, share, settings):
    sorted_groups = {
        "spread": [n / 7 for n in range(-50, 50)],
        "close": [1 + n * 1e-12 for n in range(100)],
        "tied": [0.0] * 90 + [2.0] * 10,
        "extreme": [-math.inf, 1e305, math.inf, math.nan],
        None: [3.0],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in (sorted_groups | {"empty": []}).items()
        for x in [None, *values]
    ]
    with session_settings(spark, settings):
        df = create_df(spark, rows, schema_of(name=TEXT, x=NUMBER))
        actual = collect_rows(
            quantiles.compute_group_quantiles(df, ["name"], "x", share)
        )
    expected = []
    for name, values in sorted_groups.items():
        rank = max(math.ceil(round(share * len(values), 9)), 1)
        expected.append(
            {"name": name, "group_rows": len(values), "quantile": values[rank - 1]}
        )
    assert_same_rows(actual, expected, tolerance=0)
    assert [row for row in actual if row["name"] == "close"] == [expected[1]]
