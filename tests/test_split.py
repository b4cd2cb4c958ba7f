"""Test that a time-based split takes two scans, regardless of the row count on the cutoff date."""

from fuelcast.forecasting.split import split_by_time
from fuelcast.schemas import LABEL, NUMERIC_FEATURES, SERIES_KEYS
from tests.helpers import LARGE_SCALE_CONF, counted_rows, session_settings


def test_split_scans_gold_twice_with_many_rows_on_cutoff_date(spark):
    date_expr = "date_add(DATE '2026-04-01', int(id % 101)) AS effective_date"
    columns = [
        *(f"string(id) AS {name}" for name in SERIES_KEYS),
        *(f"1D AS {name}" for name in (*NUMERIC_FEATURES, LABEL)),
    ]
    with session_settings(spark, LARGE_SCALE_CONF), counted_rows(spark) as row_counts:
        split = split_by_time(spark.range(10_000).selectExpr(date_expr, *columns))
    assert row_counts["read"] // 10_000 == 2
    assert (split.train.count(), split.validation.count()) == (8000, 2000)
