"""Test that merges minimize scans of the change log and silver table. All reports are synthetic."""

import pytest

from fuelcast.operators.joins import BROADCAST_BYTES_SETTING
from fuelcast.plans.daily import Lakehouse
from fuelcast.plans.incremental import (
    MergeCounts,
    merge_delivery,
    read_changes,
    silver_table,
    with_change_type,
)
from fuelcast.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.helpers import (
    LARGE_SCALE_CONF,
    Interrupted,
    counted_rows,
    day,
    create_df,
    make_timestamp,
    interrupted_after,
    make_observation,
    report,
    session_settings,
)


@pytest.fixture
def lake(tmp_path):
    return Lakehouse.under(str(tmp_path))


def collect_change_types(silver_df, changes_df):
    return sorted(
        map(
            tuple,
            with_change_type(silver_df, changes_df)
            .select("event_id", "change_type")
            .collect(),
        ),
        key=repr,
    )


def test_insert_heavy_merge_and_change_tagging_limit_scans(spark, lake):
    num_existing, num_new = 100, 5000
    silver = silver_table(spark, lake.silver)
    silver.create(
        create_df(
            spark,
            [make_observation(f"e{i}") for i in range(num_existing)],
            SILVER_SCHEMA,
        )
    )
    delivery_df = create_df(
        spark,
        [report("e0"), *(report(f"new{i}") for i in range(num_new))],
        BRONZE_SCHEMA,
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        with counted_rows(spark) as merge_metrics:
            assert merge_delivery(delivery_df, lake.silver, lake.runs) == MergeCounts(
                inserted=num_new, updated=1
            )
        with counted_rows(spark) as tagging_metrics:
            change_types = [
                kind
                for _, kind in collect_change_types(
                    silver.read(), read_changes(spark, lake.runs)
                )
            ]
    assert [change_types.count(kind) for kind in ("inserted", "updated", "kept")] == [
        num_new,
        1,
        num_existing - 1,
    ]
    assert merge_metrics["read"] <= 2 * num_existing + 2 * (num_new + 1)
    assert tagging_metrics["read"] <= num_existing + num_new + 2 * (num_new + 1)
    assert tagging_metrics["shuffled"] < num_new / 100


def test_finds_updates_and_deletes_without_scanning_inserts(spark, lake):
    num_existing, num_new = 10, 20_000
    silver = silver_table(spark, lake.silver)
    silver.create(
        create_df(
            spark,
            [make_observation(f"e{i}") for i in range(num_existing)],
            SILVER_SCHEMA,
        )
    )
    reports = [
        report("e0"),
        report("e1", price=99.0),
        *(report(f"new{i}") for i in range(num_new)),
    ]
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with counted_rows(spark) as merge_metrics:
        assert merge_delivery(
            create_df(spark, reports, BRONZE_SCHEMA), lake.silver, lake.runs
        ) == MergeCounts(num_new, 1, 1)
    assert merge_metrics["read"] < num_new + 3 * num_existing
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
    with counted_rows(spark) as tagging_metrics:
        change_types = [
            kind
            for _, kind in collect_change_types(
                silver.read(), read_changes(spark, lake.runs)
            )
        ]
    assert [change_types.count(kind) for kind in ("inserted", "updated", "kept")] == [
        num_new,
        1,
        num_existing - 2,
    ]
    assert tagging_metrics["read"] < 1.5 * num_new


def test_reads_unpartitioned_change_log(spark, lake, tmp_path):
    silver_table(spark, lake.silver).create(
        create_df(spark, [make_observation("old")], SILVER_SCHEMA)
    )
    merge_delivery(
        create_df(spark, [report("old"), report("new")], BRONZE_SCHEMA),
        lake.silver,
        lake.runs,
    )
    changes_df = read_changes(spark, lake.runs)
    changes_df.write.parquet(str(tmp_path / "flat" / "changes"))
    assert sorted(read_changes(spark, str(tmp_path / "flat")).collect()) == sorted(
        changes_df.collect()
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_change_tagging_handles_null_or_duplicate_ids_and_null_or_future_ingestion_times(
    spark, lake, settings
):
    existing_rows = [
        make_observation(None),
        make_observation("twin"),
        make_observation("twin"),
        make_observation("moved", 1),
        make_observation(""),
    ]
    existing_rows += [
        make_observation("ahead", ingested_at=make_timestamp(40_000)),
        make_observation("unstamped", ingested_at=None),
    ]
    existing_rows += [make_observation("gone", 2)]
    newer_fields = {"collected_at": make_timestamp(9).isoformat()}
    reports = [
        report(None),
        report("new"),
        report("new"),
        report("moved", **newer_fields),
        report("gone", price=99.0, **newer_fields),
    ]
    silver = silver_table(spark, lake.silver)
    silver.create(create_df(spark, existing_rows, SILVER_SCHEMA))
    unchanged_rows = [
        (event_id, "kept")
        for event_id in (None, "twin", "twin", "", "ahead", "unstamped")
    ]
    expected = sorted(
        [*unchanged_rows, ("new", "inserted"), ("moved", "updated")], key=repr
    )
    with session_settings(spark, settings):
        assert merge_delivery(
            create_df(spark, reports, BRONZE_SCHEMA), lake.silver, lake.runs
        ) == MergeCounts(1, 1, 1)
        changes_df = read_changes(spark, lake.runs)
        assert collect_change_types(silver.read(), changes_df) == expected
        null_ingested_at_df = changes_df.selectExpr(
            "event_id", "change_type", "timestamp(NULL) AS ingested_at"
        )
        assert collect_change_types(silver.read(), null_ingested_at_df) == expected
    assert silver.stored_partitions() == {str(day(0))}


def test_merging_empty_delivery_is_noop(spark, lake):
    silver = silver_table(spark, lake.silver)
    silver.create(create_df(spark, [make_observation("old")], SILVER_SCHEMA))
    assert (
        merge_delivery(create_df(spark, [], BRONZE_SCHEMA), lake.silver, lake.runs)
        == MergeCounts()
    )
    assert (
        merge_delivery(
            create_df(spark, [report(None)], BRONZE_SCHEMA),
            lake.silver,
            f"{lake.runs}-next",
        )
        == MergeCounts()
    )
    assert collect_change_types(silver.read(), read_changes(spark, lake.runs)) == [
        ("old", "kept")
    ]


def test_merge_interrupted_after_log_write_recovers_affected_partitions(spark, lake):
    silver = silver_table(spark, lake.silver)
    silver.create(
        create_df(
            spark,
            [make_observation("old"), make_observation("moved", 1)],
            SILVER_SCHEMA,
        )
    )
    delivery_df = create_df(
        spark,
        [report("moved", collected_at=make_timestamp(9).isoformat()), report("new")],
        BRONZE_SCHEMA,
    )
    with interrupted_after("fuelcast.sources.files.Folder.write_record"), pytest.raises(
        Interrupted
    ):
        merge_delivery(delivery_df, lake.silver, lake.runs)
    assert merge_delivery(delivery_df, lake.silver, lake.runs) == MergeCounts(
        inserted=1, updated=1
    )
    expected = [("moved", "updated"), ("new", "inserted"), ("old", "kept")]
    assert (
        collect_change_types(silver.read(), read_changes(spark, lake.runs)) == expected
    )
