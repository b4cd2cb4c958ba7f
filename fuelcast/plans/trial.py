"""Test alternative model settings alongside the daily run without publishing the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.model import ForecasterSettings, predict
from fuelcast.forecasting.registry import STAGING, ModelRegistry, load_model
from fuelcast.forecasting.training import train_unregistered
from fuelcast.operators.calendar import get_latest_snapshot
from fuelcast.plans.daily import Lakehouse
from fuelcast.schemas import GOLD_SCHEMA, SERIES_DAY_KEYS
from fuelcast.sources.files import Folder
from fuelcast.sources.tables import read_table


def run_trial(
    spark: SparkSession,
    lake: Lakehouse,
    trial_path: str,
    settings: ForecasterSettings,
    table_format: str = "parquet",
) -> DataFrame:
    """Train a trial model on a completed daily run's gold table and return its forecasts with the staged model's.

    The trial model and its model card are saved to and loaded from ``trial_path``. It gets no version or stage, and
    the registry and published predictions are unchanged. Returns one row per series on the latest gold date.
    """
    published_paths = (lake.models, lake.silver, lake.gold, lake.predictions)
    if any(
        Folder(spark, path).holds(Folder(spark, trial_path)) for path in published_paths
    ):
        raise ConfigurationError(
            f"The trial {trial_path} must lie outside the registry and the published tables."
        )
    registry = ModelRegistry(spark, lake.models)
    gold_df = read_table(spark, lake.gold, table_format, GOLD_SCHEMA)
    train_unregistered(gold_df, trial_path, settings)

    staged_model = registry.load(STAGING)
    trial_model = load_model(spark, trial_path)
    scored_df = predict(
        trial_model.pipeline,
        predict(staged_model.pipeline, get_latest_snapshot(gold_df), "staged_price"),
        "trial_price",
    )
    return scored_df.select(
        *SERIES_DAY_KEYS,
        F.date_add("effective_date", 1).alias("prediction_for_date"),
        "avg_price",
        "staged_price",
        "trial_price",
        F.lit(registry.newest_in(STAGING)).alias("staged_version"),
        F.lit(len(registry.versions())).alias("registered_versions"),
        F.lit(staged_model.uri).alias("staged_uri"),
        F.lit(trial_model.uri).alias("trial_uri"),
    )
