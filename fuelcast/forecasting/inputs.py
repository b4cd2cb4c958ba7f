"""Shared inputs for the forecasting queries: gold features, the train/validation split and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting.model import Forecaster, ForecasterSettings, fit_forecaster
from fuelcast.forecasting.registry import ModelRegistry
from fuelcast.forecasting.split import TimeSplit, split_by_time
from fuelcast.forecasting.training import TrainingRun, train_and_register
from fuelcast.operators.features import build_gold_features
from fuelcast.sources.datasets import load
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import make_unique_path


def build_gold_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold features from the observations in ``data_dir``."""
    return build_gold_features(load(spark, data_dir, "observations"))


def materialize_gold_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold features to Parquet and reload them, so later scans benefit from column pruning."""
    return overwrite_and_reload(
        build_gold_features(load(spark, data_dir, "observations"), stored=True),
        make_unique_path(spark, "gold"),
    )


def build_split_from_dir(
    spark: SparkSession,
    data_dir: str,
    settings: ForecasterSettings = ForecasterSettings(),
) -> TimeSplit:
    """Materialize the gold features and split them by time into training and validation sets."""
    return split_by_time(
        materialize_gold_from_dir(spark, data_dir), settings.validation_share
    )


def fit_forecaster_from_dir(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings
) -> tuple[TimeSplit, Forecaster]:
    """Return the time-based split and a forecaster fitted on its training set."""
    split = build_split_from_dir(spark, data_dir, settings)
    return split, fit_forecaster(split.train, split.train_rows, settings)


def create_registry(spark: SparkSession) -> ModelRegistry:
    """Create an empty model registry in the shared workspace."""
    return ModelRegistry(spark, make_unique_path(spark, "models"))


def train_and_register_from_dir(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings
) -> TrainingRun:
    """Train a forecaster on ``data_dir``, evaluate it and save it to a new registry."""
    return train_and_register(
        materialize_gold_from_dir(spark, data_dir), create_registry(spark), settings
    )
