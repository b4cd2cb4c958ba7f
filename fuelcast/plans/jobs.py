"""The four batch jobs. Each reads the previous job's output and fully overwrites its own."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.forecasting.registry import STAGING, ModelRegistry, load_model
from fuelcast.forecasting.scoring import forecast_next_day
from fuelcast.forecasting.training import TrainingRun, train_and_register
from fuelcast.operators.cleaning import curate, default_price_rules
from fuelcast.operators.counters import QualitySummary, require_row_count
from fuelcast.operators.features import build_gold_features
from fuelcast.schemas import GOLD_SCHEMA, PREDICTIONS_SCHEMA, SILVER_SCHEMA
from fuelcast.sources.bronze import read_bronze
from fuelcast.sources.files import Folder
from fuelcast.sources.tables import read_table, replace_table
from fuelcast.workspace import cached

log = logging.getLogger(__name__)


def rules_or_default(spark: SparkSession, rules: DataFrame | None) -> DataFrame:
    """Return the given price rules or the defaults. Raise on an empty table, which would reject every report."""
    if rules is None:
        return default_price_rules(spark)
    if rules.isEmpty():
        raise ConfigurationError("The price rules are empty, so no report could pass.")
    return rules


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    input_format: str = "json",
    output_format: str = "parquet",
    rules: DataFrame | None = None,
    min_rows: int = 1,
    partition_by: Sequence[str] = (),
) -> QualitySummary:
    """Curate raw reports into the silver table and return its data quality metrics.

    If fewer than ``min_rows`` rows remain, the job fails and leaves the existing table unchanged.
    """
    _require_input_outside_output(spark, bronze_path, silver_path)
    bronze_df = read_bronze(spark, bronze_path, input_format)
    with cached(curate(bronze_df, rules_or_default(spark, rules))) as silver_df:
        summary = QualitySummary.of(silver_df)
        log.info("Curated %s: %s", bronze_path, summary)
        require_row_count(summary.total_rows, min_rows)
        replace_table(silver_df, silver_path, output_format, partition_by)
    return summary


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    input_format: str = "parquet",
    output_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Build the daily features of every series and return the gold row count."""
    _require_input_outside_output(spark, silver_path, gold_path)
    observations_df = read_table(spark, silver_path, input_format, SILVER_SCHEMA)
    replace_table(
        build_gold_features(observations_df), gold_path, output_format, partition_by
    )
    row_count = read_table(spark, gold_path, output_format, GOLD_SCHEMA).count()
    log.info("Wrote %d gold rows to %s", row_count, gold_path)
    return row_count


def train_model(
    spark: SparkSession,
    gold_path: str,
    registry_path: str,
    input_format: str = "parquet",
    settings: ForecasterSettings = ForecasterSettings(),
    stage: str | None = STAGING,
) -> TrainingRun:
    """Fit and evaluate the forecaster, and register it as a new model version."""
    gold_df = read_table(spark, gold_path, input_format, GOLD_SCHEMA)
    return train_and_register(
        gold_df, ModelRegistry(spark, registry_path), settings, stage
    )


def score_latest(
    spark: SparkSession,
    gold_path: str,
    predictions_path: str,
    model_uri: str,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> int:
    """Write a next-day forecast for every series on the latest gold date and return the forecast count."""
    for input_path in (gold_path, model_uri):
        _require_input_outside_output(spark, input_path, predictions_path)
    gold_df = read_table(spark, gold_path, input_format, GOLD_SCHEMA)
    replace_table(
        forecast_next_day(gold_df, load_model(spark, model_uri)),
        predictions_path,
        output_format,
    )
    forecast_count = read_table(
        spark, predictions_path, output_format, PREDICTIONS_SCHEMA
    ).count()
    log.info(
        "Wrote %d forecasts of %s to %s", forecast_count, model_uri, predictions_path
    )
    return forecast_count


def _require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    if Folder(spark, output_path).holds(Folder(spark, input_path)):
        raise ConfigurationError(
            f"Replacing {output_path} would destroy the job's input {input_path}."
        )
