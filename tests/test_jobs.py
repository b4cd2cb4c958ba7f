"""End-to-end tests for the batch jobs: quality checks, run metadata and idempotent reruns."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from fuelcast.cli import build_parser
from fuelcast.errors import ConfigurationError, DataQualityError, InsufficientDataError
from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.operators.counters import QualitySummary
from fuelcast.operators.features import build_gold_features
from fuelcast.plans import incremental, queries
from fuelcast.plans.daily import Lakehouse, run_daily
from fuelcast.plans.incremental import (
    MergeCounts,
    gold_table,
    merge_delivery,
    refresh_gold,
    silver_table,
)
from fuelcast.plans.jobs import build_silver, score_latest
from fuelcast.plans.register import refresh_register, write_register
from fuelcast.schemas import (
    BRONZE_SCHEMA,
    PRICE_RULES_SCHEMA,
    SERIES_DAY_KEYS,
    SILVER_SCHEMA,
)
from fuelcast.sources.bronze import replace_bronze_days, restore_landing_folders
from fuelcast.sources.datasets import load
from fuelcast.sources.tables import read_table, replace_table
from tests.helpers import (
    LARGE_SCALE_CONF,
    Interrupted,
    assert_same_rows,
    counted_rows,
    day,
    run_reference_query,
    create_df,
    make_timestamp,
    interrupted_after,
    make_observation,
    project,
    report,
    collect_rows,
    session_settings,
)

SMALL_MODEL_SETTINGS = ForecasterSettings(trees=2)


@pytest.fixture
def lake(tmp_path):
    return Lakehouse.under(str(tmp_path))


@pytest.fixture
def run(spark):
    def run_command(command):
        args = build_parser().parse_args(command.split())
        return json.loads(json.dumps(args.run(spark, args)))

    return run_command


def land_reports(spark, path, days):
    """Write one report per day to bronze for each of three brands."""
    reports = [
        report(
            f"{brand}{i}",
            brand=brand,
            price=base_price + i / 100,
            effective_date=str(day(i)),
        )
        for i in days
        for brand, base_price in {"solar": 4, "lunar": 6, "polar": 8}.items()
    ]
    replace_bronze_days(create_df(spark, reports, BRONZE_SCHEMA), path)


def test_failed_quality_check_leaves_existing_table_unchanged(spark, lake):
    replace_bronze_days(create_df(spark, [report("good")], BRONZE_SCHEMA), lake.bronze)
    assert build_silver(spark, lake.bronze, lake.silver) == QualitySummary(1, 0, 0, 1)
    replace_bronze_days(
        create_df(spark, [report("bad", price=99.0)], BRONZE_SCHEMA), lake.bronze
    )
    with pytest.raises(DataQualityError, match="at least 1, found 0"):
        run_daily(spark, lake)
    assert [row.event_id for row in read_table(spark, lake.silver).collect()] == [
        "good"
    ]
    assert not Path(lake.gold).exists()


def test_rejects_empty_price_rules(spark, lake):
    replace_bronze_days(create_df(spark, [report()], BRONZE_SCHEMA), lake.bronze)
    with pytest.raises(ConfigurationError, match="rules are empty"):
        build_silver(
            spark,
            lake.bronze,
            lake.silver,
            rules=create_df(spark, [], PRICE_RULES_SCHEMA),
        )


def test_rejects_output_path_that_would_overwrite_input(spark, lake, tmp_path):
    outputs = [
        f"{lake.bronze}/",
        str(tmp_path),
        f"file:{tmp_path}",
        f"file://{lake.bronze}",
        f"{lake.gold}/..",
    ]
    for source, output in [
        ("absent/bronze", "./absent"),
        *((lake.bronze, output) for output in outputs),
    ]:
        with pytest.raises(ConfigurationError, match="destroy"):
            build_silver(spark, source, output)


def test_insufficient_history_fails_before_saving_model(spark, lake):
    reports = [report(str(i), effective_date=str(day(i))) for i in range(8)]
    replace_bronze_days(create_df(spark, reports, BRONZE_SCHEMA), lake.bronze)
    with pytest.raises(InsufficientDataError, match="found 6"):
        run_daily(spark, lake)
    assert not Path(lake.models).exists() and not Path(lake.predictions).exists()


def test_daily_run_recovers_from_interruption_at_every_stage(spark, tiny_dir, lake):
    restore_landing_folders(load(spark, tiny_dir, "landing_lines"), lake.bronze)
    for job in ("build_silver", "build_gold", "train_model", "score_latest"):
        with interrupted_after(f"fuelcast.plans.daily.{job}"), pytest.raises(
            Interrupted
        ):
            run_daily(spark, lake, "monday", settings=SMALL_MODEL_SETTINGS)
    run_summary = run_daily(spark, lake, "monday", settings=SMALL_MODEL_SETTINGS)

    silver_df = read_table(spark, lake.silver)
    gold_rows = collect_rows(read_table(spark, lake.gold))
    assert_same_rows(
        collect_rows(silver_df.drop("ingested_at")),
        run_reference_query(tiny_dir, "curated_landing"),
    )
    assert_same_rows(gold_rows, collect_rows(build_gold_features(silver_df)))
    latest_date = max(row["effective_date"] for row in gold_rows)
    forecasts = collect_rows(read_table(spark, lake.predictions))
    snapshot = [row for row in gold_rows if row["effective_date"] == latest_date]
    assert_same_rows(
        project(forecasts, *SERIES_DAY_KEYS), project(snapshot, *SERIES_DAY_KEYS)
    )
    assert {row["model_uri"] for row in forecasts} == {run_summary["training"]["uri"]}

    assert (
        run_summary["curation"]["total_rows"],
        run_summary["features"]["gold_rows"],
    ) == (silver_df.count(), len(gold_rows))
    training_metadata = json.loads(
        Path(lake.runs, "monday", "training.json").read_text()
    )
    assert training_metadata["metrics"].keys() == {"rmse", "r2"}


def test_resumed_merge_and_refresh_match_full_rebuild(spark, lake):
    existing_rows = [make_observation(f"e{i}", i, 5 + i / 10) for i in range(8)]
    existing_rows += [make_observation("other", 0, brand=None)]
    silver = silver_table(spark, lake.silver)
    gold = gold_table(spark, lake.gold)
    silver.create(create_df(spark, existing_rows, SILVER_SCHEMA))
    gold.create(build_gold_features(silver.read()))
    unaffected_files = sorted(Path(lake.gold, f"effective_date={day(2)}").iterdir())
    newer_fields = {
        "collected_at": make_timestamp(9).isoformat(),
        "effective_date": str(day(9)),
    }
    reports = [
        report("e4", price=99.0, **newer_fields),
        report("e5", brand="lunar", **newer_fields),
        report("e6", price=9.0, collected_at=make_timestamp(6).isoformat()),
        report("new", **newer_fields),
        report("never", price=99.0),
    ]
    delivery_df = create_df(spark, reports, BRONZE_SCHEMA)

    with interrupted_after("fuelcast.sources.updates._swap"), pytest.raises(
        Interrupted
    ):
        merge_delivery(delivery_df, lake.silver, lake.runs)
    assert merge_delivery(delivery_df, lake.silver, lake.runs) == MergeCounts(
        inserted=1, updated=1, removed=1
    )
    with interrupted_after("fuelcast.sources.updates._swap"), pytest.raises(
        Interrupted
    ):
        refresh_gold(spark, lake.silver, lake.gold, lake.runs)
    refresh_gold(spark, lake.silver, lake.gold, lake.runs)

    merged_rows = collect_rows(silver.read())
    unchanged_rows = [
        row for row in existing_rows if row["event_id"] not in ("e4", "e5")
    ]
    assert_same_rows(
        [row for row in merged_rows if row["effective_date"] < day(9)], unchanged_rows
    )
    assert sorted(
        row["event_id"] for row in merged_rows if row["effective_date"] == day(9)
    ) == ["e5", "new"]
    assert (
        sorted(Path(lake.gold, f"effective_date={day(2)}").iterdir())
        == unaffected_files
    )

    assert (
        merge_delivery(delivery_df, lake.silver, f"{lake.runs}-again") == MergeCounts()
    )
    refresh_gold(spark, lake.silver, lake.gold, f"{lake.runs}-again")
    assert_same_rows(collect_rows(silver.read()), merged_rows)
    assert_same_rows(
        collect_rows(gold.read()), collect_rows(build_gold_features(silver.read()))
    )


def test_refresh_runs_full_build_when_gold_is_missing(spark, lake):
    silver = silver_table(spark, lake.silver)
    silver.create(
        create_df(spark, [make_observation("old", 3, brand="LUNAR")], SILVER_SCHEMA)
    )
    merge_delivery(
        create_df(spark, [report("new")], BRONZE_SCHEMA), lake.silver, lake.runs
    )
    refresh_gold(spark, lake.silver, lake.gold, lake.runs)
    assert {row.brand for row in gold_table(spark, lake.gold).read().collect()} == {
        "LUNAR",
        "SOLAR",
    }


def test_small_merge_limits_shuffle_and_writes_affected_partitions_once(
    spark, data_dir, lake
):
    existing_df = load(spark, data_dir, "observations")
    silver = silver_table(spark, lake.silver)
    silver.create(existing_df)
    rows_to_update = existing_df.orderBy("event_id").take(20)
    reports = [
        report(row.event_id, effective_date=str(row.effective_date))
        for row in rows_to_update
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), counted_rows(spark) as metrics:
        assert merge_delivery(
            create_df(spark, reports, BRONZE_SCHEMA), lake.silver, lake.runs
        ) == MergeCounts(updated=20)
    rewritten_count = silver.read(
        {str(row.effective_date) for row in rows_to_update}
    ).count()
    assert metrics["shuffled"] < 15 * len(reports) < rewritten_count
    assert metrics["written"] == rewritten_count + len(reports)


def test_merge_too_large_to_broadcast_does_not_shuffle_unchanged_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "_GATHERED_ROWS", 0)
    existing_rows = [make_observation(f"e{i}", i % 2) for i in range(2000)]
    existing_rows += [
        make_observation("ahead", ingested_at=make_timestamp(40_000)),
        make_observation("unstamped", ingested_at=None),
    ]
    delivery_df = create_df(
        spark,
        [report("e0", price=7.0), report("e2", price=99.0), report("new")],
        BRONZE_SCHEMA,
    )
    silver = silver_table(spark, lake.silver)
    with session_settings(spark, LARGE_SCALE_CONF), counted_rows(spark) as metrics:
        silver.create(create_df(spark, existing_rows, SILVER_SCHEMA), gather=False)
        assert merge_delivery(delivery_df, lake.silver, lake.runs) == MergeCounts(
            inserted=1, updated=1, removed=1
        )
        merged_rows = collect_rows(
            incremental.with_change_type(
                silver.read(), incremental.read_changes(spark, lake.runs)
            )
        )
    unchanged_rows = [
        row | {"change_type": "kept"}
        for row in existing_rows
        if row["event_id"] not in ("e0", "e2")
    ]
    assert_same_rows(
        [row for row in merged_rows if row["change_type"] == "kept"], unchanged_rows
    )
    changed_rows = [
        (row["event_id"], row["price"], row["change_type"])
        for row in merged_rows
        if row["change_type"] != "kept"
    ]
    assert sorted(changed_rows) == [("e0", 7.0, "updated"), ("new", 6.0, "inserted")]
    assert metrics["shuffled"] < len(existing_rows) / 10


def test_refresh_too_large_to_broadcast_does_not_shuffle_unaffected_series(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "_GATHERED_ROWS", 0)
    existing_rows = [
        make_observation(f"e{i}", i % 4, brand=f"B{i // 4}") for i in range(2000)
    ]
    silver = silver_table(spark, lake.silver)
    gold = gold_table(spark, lake.gold)
    silver.create(create_df(spark, existing_rows, SILVER_SCHEMA))
    gold.create(build_gold_features(silver.read()), gather=False)
    invalid_update = report(
        "e6", price=99.0, collected_at=make_timestamp(9).isoformat()
    )
    merge_delivery(
        create_df(spark, [report("e0", brand=None), invalid_update], BRONZE_SCHEMA),
        lake.silver,
        lake.runs,
    )
    with session_settings(spark, LARGE_SCALE_CONF), counted_rows(spark) as metrics:
        refresh_gold(spark, lake.silver, lake.gold, lake.runs)
    assert_same_rows(
        collect_rows(gold.read()), collect_rows(build_gold_features(silver.read()))
    )
    assert metrics["shuffled"] < len(existing_rows) / 10


def test_register_refresh_is_resumable_and_idempotent(spark, odd_dir, tmp_path):
    path = str(tmp_path / "register")
    observations_df = load(spark, odd_dir, "observations")
    write_register(load(spark, odd_dir, "station_profiles"), path)
    with interrupted_after("fuelcast.sources.updates._swap"), pytest.raises(
        Interrupted
    ):
        refresh_register(observations_df, path, str(tmp_path / "first"))
    first_result = collect_rows(
        refresh_register(observations_df, path, str(tmp_path / "first"))
    )
    assert_same_rows(
        first_result, run_reference_query(odd_dir, "refresh_station_register")
    )
    second_result = collect_rows(
        refresh_register(observations_df, path, str(tmp_path / "second"))
    )
    assert_same_rows(
        second_result, [row | {"change_type": "kept"} for row in first_result]
    )


def test_scoring_loads_standard_pipeline_model_from_any_path(spark, lake, tmp_path):
    replace_table(
        build_gold_features(
            create_df(spark, [make_observation("a", price=5.0)], SILVER_SCHEMA)
        ),
        lake.gold,
    )
    doubling_model = PipelineModel(
        [
            SQLTransformer(
                statement="SELECT *, 2 * avg_price AS prediction FROM __THIS__"
            )
        ]
    )
    doubling_model.save(str(tmp_path / "doubling"))
    score_latest(spark, lake.gold, lake.predictions, str(tmp_path / "doubling"))
    assert [
        row.predicted_price_next_day
        for row in read_table(spark, lake.predictions).collect()
    ] == [10.0]


def test_trial_model_is_scored_alongside_staged_model(spark, tiny_dir):
    daily_df = queries.daily_forecast_run(spark, tiny_dir, SMALL_MODEL_SETTINGS)
    published_rows = collect_rows(
        daily_df.drop("model_uri").withColumnRenamed(
            "predicted_price_next_day", "staged_price"
        )
    )
    comparison_rows = collect_rows(
        queries.trial_forecast_run(spark, tiny_dir, SMALL_MODEL_SETTINGS)
    )
    assert_same_rows(project(comparison_rows, *published_rows[0]), published_rows)
    for row in comparison_rows:
        assert row["trial_price"] == pytest.approx(row["avg_price"], rel=0.15)
        assert (row["staged_version"], row["registered_versions"]) == (1, 1) and row[
            "staged_uri"
        ] != row["trial_uri"]


def test_cli_accepts_per_layer_paths_and_trials_preserve_model_stages(
    spark, run, tmp_path
):
    paths = {
        layer: f"{tmp_path}/own-{layer}/table"
        for layer in ("bronze", "silver", "gold", "models", "predictions")
    }
    layer_args = " ".join(f"--{layer} {path}" for layer, path in paths.items())
    land_reports(spark, paths["bronze"], range(9))
    with pytest.raises(ConfigurationError, match="--runs"):
        run(f"daily {layer_args}")
    assert run(f"daily {layer_args} --runs {tmp_path}/records --trees 1")[
        "scoring"
    ] == {"forecasts": 3}
    prediction_files = sorted(Path(paths["predictions"]).iterdir())

    train_command = f"train --gold {paths['gold']} --trees 1"
    assert run(f"{train_command} --models {paths['models']} --no-stage")["version"] == 2
    assert (
        run(f"{train_command} --models {tmp_path}/loose --unregistered")["version"]
        is None
    )
    with pytest.raises(ConfigurationError, match="outside the registry"):
        run(
            f"trial {layer_args} --root {tmp_path} --model {paths['models']}/3 --output {tmp_path}/compared"
        )
    assert run(f"promote --models {paths['models']} --version 1 --stage Staging") == {
        "1": "Staging"
    }
    assert sorted(Path(paths["predictions"]).iterdir()) == prediction_files


def test_cli_runs_pipeline_from_bronze_to_forecasts(spark, run, lake):
    land_reports(spark, lake.bronze, range(9))
    assert (
        run(f"curate --bronze {lake.bronze} --silver {lake.silver} --by-date")[
            "total_rows"
        ]
        == 27
    )
    run(f"features --silver {lake.silver} --gold {lake.gold} --by-date")
    land_reports(spark, f"{lake.bronze}-next", [9])
    merge_counts = run(
        f"merge --bronze {lake.bronze}-next --silver {lake.silver} --gold {lake.gold} --journal {lake.runs}"
    )
    assert merge_counts["inserted"] == 3
    assert (
        run(f"train --gold {lake.gold} --models {lake.models} --trees 2")["metrics"][
            "r2"
        ]
        > 0.9
    )
    assert run(f"promote --models {lake.models} --version 1") == {"1": "Production"}
    run(
        f"score --gold {lake.gold} --model {lake.models}/Production --predictions {lake.predictions}"
    )
    forecasts_df = (
        read_table(spark, lake.predictions)
        .select("prediction_for_date", "model_uri")
        .distinct()
    )
    assert forecasts_df.collect() == [(day(10), f"{lake.models}/1")]


def test_cli_writes_report_and_fails_if_output_exists(spark, tiny_dir, tmp_path):
    command = [
        "report",
        "layer_quality_summary",
        "--data",
        tiny_dir,
        "--output",
        str(tmp_path / "layers"),
    ]
    args = build_parser().parse_args([*command, "--output-format", "csv"])
    assert args.run(spark, args) == {"rows": 3}
    with pytest.raises(AnalysisException, match="already exists"):
        args.run(spark, args)
