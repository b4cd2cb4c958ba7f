"""Tests for readers and writers: round trips, partition overwrites, and recovery from interrupted writes."""

import json
import math

import pytest

from fuelcast.errors import ConfigurationError
from fuelcast.schemas import (
    BRONZE_SCHEMA,
    COUNT,
    DAY,
    LANDING_LINES_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    schema_of,
)
from fuelcast.sources.bronze import (
    read_bronze,
    replace_bronze_days,
    restore_landing_folders,
)
from fuelcast.sources.files import Folder
from fuelcast.sources.tables import read_table, replace_table
from fuelcast.sources.updates import PartitionedTable, Rewrite, commit_once
from fuelcast.streaming.ingest import route_lines
from tests.helpers import (
    Interrupted,
    assert_same_rows,
    day,
    create_df,
    interrupted_after,
    make_observation,
    get_physical_plan,
    report,
    collect_rows,
    session_settings,
)

TALLIES_SCHEMA = schema_of(key=TEXT, tally=COUNT, day=DAY)


def create_tallies_df(spark, *rows):
    return create_df(
        spark,
        [
            {"key": key, "tally": tally, "day": day(offset)}
            for key, tally, offset in rows
        ],
        TALLIES_SCHEMA,
    )


def test_read_bronze_tolerates_malformed_lines_and_prunes_partitions(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    lines = [
        json.dumps(report(price="5.9", station_id=17, extra=[1])),
        '{"event_id": "cut", "pri',
        "  ",
    ]
    for partition_date in ("2026-05-05", "2026-05-06"):
        (tmp_path / f"effective_date={partition_date}").mkdir()
        (tmp_path / f"effective_date={partition_date}" / "feed.json").write_text(
            "\n".join(lines)
        )
    partition_df = read_bronze(spark, str(tmp_path)).filter(
        "effective_date = '2026-05-05'"
    )
    expected = [report(price=None, station_id="17"), dict.fromkeys(BRONZE_SCHEMA.names)]
    assert_same_rows(
        collect_rows(partition_df),
        [row | {"effective_date": "2026-05-05"} for row in expected],
    )
    assert "PartitionFilters: [isnotnull(effective_date" in get_physical_plan(
        partition_df
    )


def test_invalid_json_lines_are_read_as_all_null_rows(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    line = json.dumps(report(city='a"}, \\ ç', price=[1, {"x": 2}]))
    mutated_lines = [
        line[:i] + char + line[i + 1 :]
        for i in range(len(line))
        for char in ("", "\\", "\x01", "'")
    ]

    def starts_with_json(text):
        try:
            return bool(json.JSONDecoder().raw_decode(text))
        except ValueError:
            return False

    invalid_lines = [text for text in mutated_lines if not starts_with_json(text)]
    (tmp_path / "feed.json").write_text("\n".join(invalid_lines))
    assert collect_rows(read_bronze(spark, str(tmp_path))) == [
        dict.fromkeys(BRONZE_SCHEMA.names)
    ] * len(invalid_lines)


def test_batch_and_streaming_readers_agree_on_json_edge_cases(spark, tmp_path):
    # Synthetic edge cases: a duplicate nested key and a line containing only a form feed.
    duplicate_key_line = (
        json.dumps(report(tax_percent="20"))[:-1] + ', "meta": {"k": 1, "k": 2}}'
    )
    lines_df = create_df(
        spark,
        [
            {"folder_date": day(0), "raw_line": line}
            for line in (duplicate_key_line, "\f")
        ],
        LANDING_LINES_SCHEMA,
    )
    assert [row.route for row in route_lines(lines_df).collect()] == [
        "accepted",
        "blank",
    ]
    restore_landing_folders(lines_df, str(tmp_path))
    bronze_df = read_bronze(spark, str(tmp_path))
    assert (
        collect_rows(bronze_df) == [report(tax_percent=None)] and bronze_df.count() == 1
    )


def test_csv_lines_format_is_splittable_and_rejects_line_breaks(spark, tmp_path):
    rows = [
        make_observation(str(i), city='São "X", \\ b', brand=None) for i in range(300)
    ]
    replace_table(
        create_df(spark, rows, SILVER_SCHEMA).coalesce(1),
        str(tmp_path / "one-file"),
        "csv-lines",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_table(spark, str(tmp_path / "one-file"), "csv-lines", SILVER_SCHEMA)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_same_rows(collect_rows(df), rows)
    with pytest.raises(Exception, match="line break"):
        replace_table(
            create_df(spark, [make_observation("a\nb")], SILVER_SCHEMA),
            str(tmp_path / "broken"),
            "csv-lines",
        )


def test_replace_bronze_days_leaves_other_partitions_untouched(spark, tmp_path):
    initial_rows = [
        report("a"),
        report("b", effective_date="2026-04-02"),
        report("c", effective_date="soon"),
    ]
    assert (
        replace_bronze_days(
            create_df(spark, initial_rows, BRONZE_SCHEMA), str(tmp_path)
        )
        == 1
    )
    files_before = sorted((tmp_path / "effective_date=2026-04-02").iterdir())
    new_row = report(" ç\n", price=math.nan, tax_percent=-math.inf, city="", brand=None)
    for _ in range(2):
        assert (
            replace_bronze_days(
                create_df(spark, [new_row, new_row], BRONZE_SCHEMA), str(tmp_path)
            )
            == 0
        )
        assert_same_rows(
            collect_rows(read_bronze(spark, str(tmp_path))),
            [new_row, new_row, initial_rows[1]],
        )
    assert sorted((tmp_path / "effective_date=2026-04-02").iterdir()) == files_before


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_table_round_trip_is_lossless(spark, tmp_path, file_format):
    rows = [
        make_observation(" a ", hours=1 / 7, city='São "X", \\ b\nc'),
        make_observation("", brand=None, tax_percent=math.nan),
    ]
    replace_table(create_df(spark, rows, SILVER_SCHEMA), str(tmp_path), file_format)
    assert_same_rows(
        collect_rows(read_table(spark, str(tmp_path), file_format, SILVER_SCHEMA)), rows
    )


def test_replace_table_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for offset in (0, 1):
            replace_table(
                create_tallies_df(spark, ("a", 1, offset)),
                str(tmp_path),
                partition_by=["day"],
            )
    assert [row.day for row in read_table(spark, str(tmp_path)).collect()] == [day(1)]


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), TALLIES_SCHEMA, "day")
    table.create(
        create_tallies_df(spark, ("a", 1, 0), (None, 1, 1), ("b", 1, 1), ("c", 1, 2))
    )
    files_before = sorted((tmp_path / "table" / f"day={day(0)}").iterdir())
    updates_df = create_tallies_df(spark, (None, 5, 1), ("c", 5, 3))
    replaced_df = updates_df.union(create_tallies_df(spark, ("c", 0, 2)))
    commit_once(
        spark,
        str(tmp_path / "journal"),
        lambda: [table.upsert(updates_df, ["key"], replaced_df)],
    )

    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(
            updates_df.union(create_tallies_df(spark, ("a", 1, 0), ("b", 1, 1)))
        ),
    )
    assert sorted((tmp_path / "table" / f"day={day(0)}").iterdir()) == files_before
    assert not list((tmp_path / "journal").glob("scratch-*"))


@pytest.mark.parametrize("step", ["_stage", "Folder.move", "_publish"])
def test_interrupted_commit_is_applied_exactly_once_on_retry(spark, tmp_path, step):
    tables = [
        PartitionedTable(spark, str(tmp_path / name), TALLIES_SCHEMA, "day")
        for name in ("one", "two")
    ]
    for table in tables:
        table.create(create_tallies_df(spark, ("a", 1, 0)))

    def increment_tallies():
        return [
            Rewrite(table, table.read().selectExpr("key", "tally + 1 AS tally", "day"))
            for table in tables
        ]

    with interrupted_after(f"fuelcast.sources.updates.{step}"), pytest.raises(
        Interrupted
    ):
        commit_once(spark, str(tmp_path / "journal"), increment_tallies)
    for _ in range(2):
        commit_once(spark, str(tmp_path / "journal"), increment_tallies)
        assert [table.read().first().tally for table in tables] == [2, 2]


def test_partitioned_table_read_rejects_unpartitioned_data(spark, tmp_path):
    replace_table(create_tallies_df(spark, ("a", 1, 0)), str(tmp_path))
    with pytest.raises(ConfigurationError, match="partitioned by day"):
        PartitionedTable(spark, str(tmp_path), TALLIES_SCHEMA, "day").read()


def test_records_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    assert (folder.names(), folder.read_record("a.json")) == ([], None)
    folder.write_record("a.json", {"city": "São João"})
    with pytest.raises(FileExistsError):
        folder.write_record("a.json", {})
    assert folder.read_record("a.json") == {"city": "São João"}
