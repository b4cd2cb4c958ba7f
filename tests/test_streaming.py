"""Test that streaming results match the batch reference queries despite incremental, out-of-order input and interruptions."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.inputs import build_gold_from_dir, train_and_register_from_dir
from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.forecasting.registry import LoadedModel
from fuelcast.forecasting.scoring import build_naive_model, with_forecast
from fuelcast.operators.cleaning import default_price_rules
from fuelcast.schemas import COUNT, schema_of
from fuelcast.sources.datasets import input_path, load_stream
from fuelcast.sources.updates import commit_once
from fuelcast.streaming.ingest import FeedMonitor, LineIngestor, StreamingSilver
from fuelcast.streaming.ledger import IncrementalStateTable
from fuelcast.streaming.runner import StreamJob
from fuelcast.streaming.series import (
    StreamingDailyPrices,
    StreamingForecastErrors,
    StreamingForecasts,
)
from fuelcast.streaming.stations import (
    StreamingJumpAlerts,
    StreamingPriceBoard,
    ReportSessionizer,
)
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    counted_rows,
    run_reference_query,
    interrupted_after,
    make_observation,
    report,
    collect_rows,
)

SWAP_PATCH_TARGET = "fuelcast.sources.updates._swap"


@pytest.fixture
def job(tmp_path):
    return StreamJob(str(tmp_path / "job"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def run_stream_to_completion(spark, processor, inbox, *tables):
    processor.start(
        *(load_stream(spark, str(inbox), table) for table in tables)
    ).awaitTermination()


def stream_files_with_restarts(
    spark, processor, source_dir, inbox, tables, patch_target=SWAP_PATCH_TARGET
):
    """Stream the shuffled files one at a time, restarting after each and injecting a failure during the second."""
    for part_index in range(3):
        for table in tables:
            table_dir = Path(input_path(str(inbox), table))
            table_dir.mkdir(parents=True, exist_ok=True)
            shutil.copy(
                Path(input_path(source_dir, table), f"part-{part_index}.parquet"),
                table_dir,
            )
        if part_index == 1:
            with interrupted_after(patch_target), pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                run_stream_to_completion(spark, processor, inbox, *tables)
        run_stream_to_completion(spark, processor, inbox, *tables)


@pytest.mark.parametrize(
    ("kind", "tables", "definition"),
    [
        (StreamingDailyPrices, ["observations"], "stream_daily_prices"),
        (StreamingPriceBoard, ["observations"], "stream_current_prices"),
        (StreamingJumpAlerts, ["observations"], "stream_price_jumps"),
        (ReportSessionizer, ["observations"], "stream_reporting_spells"),
        (
            StreamingForecastErrors,
            ["forecast_log", "observations"],
            "stream_forecast_errors",
        ),
    ],
)
def test_observation_streams_match_batch_reference(
    spark, odd_dir, job, inbox, kind, tables, definition
):
    processor = kind(spark, job)
    stream_files_with_restarts(spark, processor, odd_dir, inbox, tables)
    assert_same_rows(
        collect_rows(processor.result()), run_reference_query(odd_dir, definition)
    )


@pytest.mark.parametrize(
    ("kind", "definition"),
    [(StreamingSilver, "curated_reports"), (FeedMonitor, "stream_feed_quality")],
)
def test_raw_report_streams_match_batch_reference(
    spark, odd_dir, job, inbox, kind, definition
):
    processor = kind(spark, job, default_price_rules(spark))
    stream_files_with_restarts(spark, processor, odd_dir, inbox, ["price_reports"])
    assert_same_rows(
        collect_rows(processor.result().drop("ingested_at")),
        run_reference_query(odd_dir, definition),
    )


def test_each_line_is_routed_to_exactly_one_table(spark, odd_dir, job, inbox):
    ingestor = LineIngestor(spark, job)
    stream_files_with_restarts(
        spark,
        ingestor,
        odd_dir,
        inbox,
        ["landing_lines"],
        "fuelcast.streaming.ingest.replace_table",
    )
    assert_same_rows(
        collect_rows(ingestor.result()),
        run_reference_query(odd_dir, "stream_json_ingest"),
    )
    lines_df = spark.read.parquet(input_path(odd_dir, "landing_lines"))
    assert (
        ingestor.dead_letters.read()
        .select(*lines_df.columns)
        .exceptAll(lines_df)
        .isEmpty()
    )


def test_streaming_forecasts_match_batch_scoring_of_latest_row_per_series(
    spark, odd_dir, job, inbox
):
    run = train_and_register_from_dir(spark, odd_dir, ForecasterSettings(trees=3))
    processor = StreamingForecasts(spark, job, run.saved.uri)
    stream_files_with_restarts(spark, processor, odd_dir, inbox, ["observations"])
    latest_df = build_gold_from_dir(spark, odd_dir).filter(
        "target_next_day_price IS NULL"
    )
    expected_df = with_forecast(latest_df, LoadedModel(run.saved.uri, run.pipeline))
    assert_same_rows(
        collect_rows(processor.result()),
        collect_rows(expected_df.select(*processor.result().columns)),
    )


@pytest.mark.parametrize(
    "kind",
    [StreamingPriceBoard, ReportSessionizer, StreamingJumpAlerts, StreamingForecasts],
)
def test_small_batch_cost_does_not_scale_with_state_size(spark, job, inbox, kind):
    if kind is StreamingForecasts:
        build_naive_model().pipeline.save(job.path("model"))
    processor = (
        kind(spark, job, job.path("model"))
        if kind is StreamingForecasts
        else kind(spark, job)
    )
    add_parquet_file(
        inbox,
        "observations",
        [
            make_observation(f"a{n}", station_id=f"s{n}", brand=f"b{n}")
            for n in range(20_000)
        ],
    )
    run_stream_to_completion(spark, processor, inbox, "observations")
    price_increases = [
        make_observation(f"b{n}", 0, 9.0, 9, station_id=f"s{n}", brand=f"b{n}")
        for n in (1, 2)
    ]
    add_parquet_file(inbox, "observations", price_increases)
    with counted_rows(spark) as row_counts:
        run_stream_to_completion(spark, processor, inbox, "observations")
    assert (
        row_counts["read"] < 2500
        and row_counts["shuffled"] < 100
        and 2 <= row_counts["written"] <= 6
    )
    assert processor.result().count() == (2 if kind is StreamingJumpAlerts else 20_000)


def test_state_table_compacts_only_small_loads(spark, tmp_path):
    def sum_tallies(df):
        return df.groupBy("id").sum("tally").withColumnRenamed("sum(tally)", "tally")

    state_table = IncrementalStateTable(
        spark,
        str(tmp_path / "ledger"),
        schema_of(id=COUNT, tally=COUNT),
        ["id"],
        sum_tallies,
    )
    for batch_id, num_keys in enumerate([5000, 3, 3, 3, 3, 3]):
        rewrites = [
            state_table.add(spark.range(num_keys).selectExpr("id", "1L AS tally"))
        ]
        commit_once(spark, str(tmp_path / f"journal-{batch_id}"), rewrites.copy)
    load_partitions = {folder.name for folder in (tmp_path / "ledger").iterdir()}
    assert "load=0" in load_partitions and len(load_partitions) <= 3
    assert dict(state_table.read().groupBy("tally").count().collect()) == {
        6: 3,
        1: 4997,
    }
    for num_keys in (2, 1000):
        tally_by_id = dict(state_table.find(spark.range(num_keys)).collect())
        assert (
            tally_by_id.keys() >= set(range(num_keys))
            and len(tally_by_id) < 1.1 * num_keys
            and tally_by_id[1] == 6
        )


def test_retracted_event_is_not_restored_by_older_version(spark, job, inbox):
    processor = StreamingSilver(spark, job, default_price_rules(spark))
    for hour, price, expected_prices in [
        (10, 5.0, [5.0]),
        (12, 99.0, []),
        (11, 6.0, []),
        (13, 7.0, [7.0]),
    ]:
        version = report(
            price=price,
            collected_at=f"2026-04-01T{hour}:00:00",
            effective_date=f"2026-04-{hour}",
        )
        add_parquet_file(inbox, "price_reports", [version])
        run_stream_to_completion(spark, processor, inbox, "price_reports")
        assert [row.price for row in processor.result().collect()] == expected_prices


def test_report_arriving_months_late_retracts_and_raises_alerts(spark, job, inbox):
    processor = StreamingJumpAlerts(spark, job)
    batches = [
        (
            [make_observation("first", 0, 5.0), make_observation("last", 90, 5.4)],
            [("last", "first")],
        ),
        ([make_observation("between", 30, 5.2)], []),
        ([make_observation("dip", 60, 4.0)], [("dip", "between"), ("last", "dip")]),
    ]
    for rows, expected_alerts in batches:
        add_parquet_file(inbox, "observations", rows)
        run_stream_to_completion(spark, processor, inbox, "observations")
        assert (
            sorted(processor.result().select("event_id", "previous_event_id").collect())
            == expected_alerts
        )


def test_running_job_merges_sessions_when_late_report_fills_gap(spark, tmp_path, inbox):
    sessionizer = ReportSessionizer(
        spark, StreamJob(str(tmp_path / "job"), interval="100 milliseconds")
    )
    add_parquet_file(
        inbox, "observations", [make_observation("a", 0), make_observation("c", 4)]
    )
    query = sessionizer.start(load_stream(spark, str(inbox), "observations"))
    try:
        query.processAllAvailable()
        assert [
            row.silence_hours
            for row in sessionizer.result().orderBy("spell_start").collect()
        ] == [None, 96.0]
        add_parquet_file(inbox, "observations", [make_observation("b", 2)])
        query.processAllAvailable()
        assert sessionizer.result().select("reports", "silence_hours").collect() == [
            (3, None)
        ]
    finally:
        query.stop()


def test_job_cannot_be_restarted_with_different_layout(spark, job, inbox):
    add_parquet_file(inbox, "observations", [make_observation("a")])
    run_stream_to_completion(
        spark, StreamingPriceBoard(spark, job), inbox, "observations"
    )
    with pytest.raises(ConfigurationError, match="laid out"):
        run_stream_to_completion(
            spark,
            StreamingPriceBoard(spark, StreamJob(job.folder, period_days=5)),
            inbox,
            "observations",
        )
