"""Test that the perturbed rows used to explain forecasts are scored without being shuffled."""

import pytest

from fuelcast.forecasting.explanation import explain_forecasts
from fuelcast.forecasting.model import ForecasterSettings, fit_forecaster, predict
from fuelcast.schemas import FEATURES, LABEL, NUMERIC_FEATURES, SERIES_KEYS
from fuelcast.sources.tables import overwrite_and_reload
from tests.helpers import (
    LARGE_SCALE_CONF,
    counted_rows,
    get_physical_plan,
    session_settings,
)


def test_explanations_avoid_case_when_and_shuffling_perturbed_rows(spark, tmp_path):
    feature_exprs = [
        *(f"string(id) AS {name}" for name in SERIES_KEYS),
        *(f"id % 7D AS {name}" for name in NUMERIC_FEATURES),
    ]
    df = spark.range(50).selectExpr(
        "DATE '2026-04-01' AS effective_date", *feature_exprs, f"id % 5D AS {LABEL}"
    )
    df = overwrite_and_reload(df, str(tmp_path))
    model = fit_forecaster(df, 50, ForecasterSettings(trees=1, max_depth=2))
    forecasts = dict(predict(model, df, "price").select("geohash", "price").collect())
    assert "CASE WHEN" not in get_physical_plan(explain_forecasts(model, df))
    with session_settings(spark, LARGE_SCALE_CONF), counted_rows(spark) as row_counts:
        contributions = explain_forecasts(model, df).collect()
    assert row_counts["shuffled"] == 2 * 50 and len(contributions) == 50 * len(FEATURES)
    assert {
        row.geohash: row.predicted_price_next_day for row in contributions
    } == forecasts
    totals = {row.geohash: row.base_value for row in contributions}
    for row in contributions:
        totals[row.geohash] += row.contribution
    assert totals == pytest.approx(forecasts)
