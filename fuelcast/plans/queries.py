"""Run the batch jobs on the tables in a data directory. Outputs go to a new directory in the shared workspace."""

from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting.model import QUICK_SETTINGS, ForecasterSettings
from fuelcast.forecasting.registry import STAGING
from fuelcast.operators.cleaning import curate
from fuelcast.operators.features import build_gold_features
from fuelcast.plans import incremental, register
from fuelcast.plans.daily import Lakehouse, run_daily
from fuelcast.plans.jobs import build_gold, build_silver, score_latest, train_model
from fuelcast.plans.trial import run_trial
from fuelcast.sources.bronze import restore_landing_folders
from fuelcast.sources.datasets import input_path, load
from fuelcast.sources.tables import read_table
from fuelcast.workspace import make_unique_path


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the JSON Lines landing directories and return the persisted silver table."""
    lake = _new_lakehouse(spark)
    restore_landing_folders(load(spark, data_dir, "landing_lines"), lake.bronze)
    build_silver(
        spark, lake.bronze, lake.silver, rules=load(spark, data_dir, "price_rules")
    )
    return read_table(spark, lake.silver)


def curate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw Parquet batch and return the persisted silver table."""
    lake = _new_lakehouse(spark)
    rules = load(spark, data_dir, "price_rules")
    build_silver(
        spark,
        input_path(data_dir, "price_reports"),
        lake.silver,
        "parquet",
        rules=rules,
    )
    return read_table(spark, lake.silver)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily features from the observations table and return the persisted gold table."""
    return read_table(spark, _lakehouse_with_gold(spark, data_dir).gold)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean price, trend and volatility per area, brand and fuel directly from the raw batch."""
    return build_gold_features(
        curate(
            load(spark, data_dir, "price_reports"), load(spark, data_dir, "price_rules")
        )
    )


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    settings: ForecasterSettings = ForecasterSettings(),
) -> DataFrame:
    """Train and save the full forecaster; return its validation predictions and metrics."""
    lake = _lakehouse_with_gold(spark, data_dir)
    return train_model(
        spark, lake.gold, lake.models, settings=settings
    ).validation_report()


def score_latest_snapshot(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and register a model, load it by stage for scoring, and return the persisted predictions."""
    lake = _lakehouse_with_gold(spark, data_dir)
    train_model(spark, lake.gold, lake.models, settings=settings)
    score_latest(spark, lake.gold, lake.predictions, f"{lake.models}/{STAGING}")
    return read_table(spark, lake.predictions)


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    settings: ForecasterSettings = ForecasterSettings(),
) -> DataFrame:
    """Run all four jobs on the JSON Lines landing directories and return the persisted predictions."""
    lake = _new_lakehouse(spark)
    restore_landing_folders(load(spark, data_dir, "landing_lines"), lake.bronze)
    run_daily(
        spark, lake, rules=load(spark, data_dir, "price_rules"), settings=settings
    )
    return read_table(spark, lake.predictions)


def trial_forecast_run(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run the daily pipeline, then train an unregistered model with ``max_depth=3``; return both models' forecasts."""
    lake = Lakehouse(
        *(make_unique_path(spark, layer.name) for layer in fields(Lakehouse))
    )
    restore_landing_folders(load(spark, data_dir, "landing_lines"), lake.bronze)
    run_daily(
        spark, lake, rules=load(spark, data_dir, "price_rules"), settings=settings
    )
    return run_trial(
        spark, lake, make_unique_path(spark, "trial"), replace(settings, max_depth=3)
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw batch into a copy of the observations table; return it with each row's change type."""
    lake = _new_lakehouse(spark)
    changes_df = _merge_into_copy(spark, data_dir, lake)
    return incremental.with_change_type(
        incremental.silver_table(spark, lake.silver).read(), changes_df
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, merge the raw batch into silver and refresh gold; return it with affected series flagged."""
    lake = _new_lakehouse(spark)
    gold = incremental.gold_table(spark, lake.gold)
    gold.create(
        build_gold_features(load(spark, data_dir, "observations")), gather=False
    )
    changes_df = _merge_into_copy(spark, data_dir, lake)
    series_df = incremental.refresh_gold(spark, lake.silver, lake.gold, lake.runs)
    return incremental.with_series_touched(gold.read(), changes_df, series_df)


def refresh_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the station register from the observations; return it with each row's change type."""
    register_path = make_unique_path(spark, "register")
    journal_path = make_unique_path(spark, "journal")
    register.write_register(load(spark, data_dir, "station_profiles"), register_path)
    return register.refresh_register(
        load(spark, data_dir, "observations"), register_path, journal_path
    )


def _new_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse.under(make_unique_path(spark, "lakehouse"))


def _lakehouse_with_gold(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _new_lakehouse(spark)
    build_gold(spark, input_path(data_dir, "observations"), lake.gold)
    return lake


def _merge_into_copy(spark: SparkSession, data_dir: str, lake: Lakehouse) -> DataFrame:
    incremental.silver_table(spark, lake.silver).create(
        load(spark, data_dir, "observations"), gather=False
    )
    batch_df = load(spark, data_dir, "price_reports")
    rules = load(spark, data_dir, "price_rules")
    incremental.merge_delivery(batch_df, lake.silver, lake.runs, rules)
    return incremental.read_changes(spark, lake.runs)
