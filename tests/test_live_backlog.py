"""Test that streaming forecasts shuffle and retain only the backlog days needed for feature windows."""

import random

import pytest

from fuelcast.forecasting.inputs import build_gold_from_dir
from fuelcast.forecasting.scoring import build_naive_model, with_forecast
from fuelcast.operators.features import MAX_WINDOW_ROWS
from fuelcast.sources.datasets import load_stream
from fuelcast.streaming.runner import StreamJob
from fuelcast.streaming.series import StreamingForecasts
from tests.helpers import (
    LARGE_SCALE_CONF,
    add_parquet_file,
    assert_same_rows,
    counted_rows,
    day,
    make_observation,
    collect_rows,
    session_settings,
)


def process_backlog(spark, base_dir, days_by_brand):
    reports = [
        make_observation(f"{b}{n}", n, 5 + n % 17 / 10, brand=b)
        for b, days in days_by_brand.items()
        for n in days
    ]
    add_parquet_file(base_dir, "observations", reports)
    job = StreamJob(str(base_dir / "job"))
    build_naive_model().pipeline.save(job.path("model"))
    forecaster = StreamingForecasts(spark, job, job.path("model"))
    forecaster.start(
        load_stream(spark, str(base_dir), "observations")
    ).awaitTermination()
    return forecaster


def test_old_backlog_days_are_not_shuffled(spark, tmp_path):
    with counted_rows(spark) as metrics:
        forecaster = process_backlog(spark, tmp_path, {"solar": range(2000)})
    assert metrics["shuffled"] < 500
    assert [row.effective_date for row in forecaster.result().collect()] == [day(1999)]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_state_retains_only_latest_reported_days_per_series(spark, tmp_path, settings):
    rng = random.Random(1)
    days_by_brand = {
        f"b{size}": sorted(rng.sample(range(400), size))
        for size in (1, 29, 30, 31, 200, 400)
    }
    days_by_brand |= {None: range(0, 4000, 70), "before 1970": range(-20_570, -20_530)}
    with session_settings(spark, settings):
        forecaster = process_backlog(spark, tmp_path, days_by_brand)
    expected_state = [
        {"brand": b, "effective_date": day(n)}
        for b, days in days_by_brand.items()
        for n in days[-MAX_WINDOW_ROWS:]
    ]
    assert_same_rows(
        collect_rows(forecaster.recent_days.read().select("brand", "effective_date")),
        expected_state,
    )
    expected_df = with_forecast(
        build_gold_from_dir(spark, str(tmp_path)).filter(
            "target_next_day_price IS NULL"
        ),
        forecaster.model,
    )
    assert_same_rows(
        collect_rows(forecaster.result()),
        collect_rows(expected_df.select(*forecaster.result().columns)),
    )
