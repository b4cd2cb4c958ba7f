"""Test that a gold refresh minimizes table scans and returns the same rows under every execution plan."""

import pytest

from fuelcast.operators.features import build_gold_features
from fuelcast.operators.joins import BROADCAST_BYTES_SETTING, anti_join
from fuelcast.plans import incremental
from fuelcast.plans.daily import Lakehouse
from fuelcast.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    counted_rows,
    day,
    create_df,
    make_timestamp,
    make_observation,
    report,
    collect_rows,
    session_settings,
)

# For a few series, this broadcast threshold fits one row per series but not one row per series and day.
SERIES_ONLY_BROADCAST_CONF = {BROADCAST_BYTES_SETTING: "400"}


def test_multi_day_refresh_scans_gold_twice_and_change_log_once(spark, tmp_path):
    lake = Lakehouse.under(str(tmp_path))
    silver = incremental.silver_table(spark, lake.silver)
    gold = incremental.gold_table(spark, lake.gold)
    # These brands and reports are synthetic test data.
    brands = [None, *(f"B{i}" for i in range(49))]
    existing_rows = [
        make_observation(f"{brand}-{n}", n, 5 + n / 10, brand=brand)
        for brand in brands
        for n in range(8)
    ]
    silver.create(create_df(spark, existing_rows, SILVER_SCHEMA))
    gold.create(build_gold_features(silver.read()))
    reports = [
        report(f"late-{n}", brand=None, effective_date=str(day(n)))
        for n in range(3, 10)
    ]
    reports += [
        report(f"B0-{n}", price=99.0, collected_at=make_timestamp(9).isoformat())
        for n in range(8)
    ]
    reports += [report("B1-7", price=99.0, collected_at=make_timestamp(9).isoformat())]
    incremental.merge_delivery(
        create_df(spark, reports, BRONZE_SCHEMA), lake.silver, lake.runs
    )
    changes_df = incremental.read_changes(spark, lake.runs)

    with session_settings(spark, SERIES_ONLY_BROADCAST_CONF), counted_rows(
        spark
    ) as refresh_metrics:
        affected_series = incremental.refresh_gold(
            spark, lake.silver, lake.gold, lake.runs
        )
    assert (
        refresh_metrics["read"]
        <= 2 * len(existing_rows) + silver.read().count() + changes_df.count()
    )
    with counted_rows(spark) as tagging_metrics:
        tagged_rows = collect_rows(
            incremental.with_series_touched(gold.read(), changes_df, affected_series)
        )
    assert tagging_metrics["read"] == len(tagged_rows)

    rebuilt_rows = collect_rows(build_gold_features(silver.read()))
    assert_same_rows(
        tagged_rows,
        [
            row | {"series_touched": row["brand"] in (None, "B0", "B1")}
            for row in rebuilt_rows
        ],
    )
    affected_series = incremental.refresh_gold(spark, lake.silver, lake.gold, lake.runs)
    assert_same_rows(
        collect_rows(
            incremental.with_series_touched(gold.read(), changes_df, affected_series)
        ),
        tagged_rows,
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
@pytest.mark.parametrize(
    ("options", "unwanted", "dropped"),
    [
        (
            {"grouped_by": ["key"]},
            [("a", 1), ("a", 1), (None, None), ("absent", 1)],
            [("a", 1), (None, None)],
        ),
        ({"grouped_by": ["key"]}, [], []),
        (
            {"onwards": "place"},
            [("a", 2), (None, 3), ("absent", 1)],
            [("a", 2), ("a", 3), (None, 3)],
        ),
        ({"onwards": "place"}, [], []),
    ],
)
def test_anti_join_handles_null_and_duplicate_keys(
    spark, settings, options, unwanted, dropped
):
    rows = 2 * [
        {"key": key, "place": position, "value": None}
        for key in ("a", "", None)
        for position in (None, 1, 2, 3)
    ]
    df = create_df(spark, rows, "key string, place long, value long")
    keys_df = create_df(
        spark,
        [{"key": key, "place": position} for key, position in unwanted],
        "key string, place long",
    )
    with session_settings(spark, settings):
        actual = collect_rows(anti_join(df, keys_df, ["key", "place"], **options))
    assert_same_rows(
        actual, [row for row in rows if (row["key"], row["place"]) not in dropped]
    )
