"""Standalone training and scoring steps for inspecting intermediate results on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.forecasting import model, split
from fuelcast.forecasting.encoding import INPUT_VECTOR, SLOT_COLUMNS, Encoding
from fuelcast.forecasting.inputs import (
    fit_forecaster_from_dir,
    build_gold_from_dir,
    train_and_register_from_dir,
    build_split_from_dir,
)
from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    QUICK_SETTINGS,
    ForecasterSettings,
)
from fuelcast.forecasting.monitoring import join_forecasts_with_actuals
from fuelcast.forecasting.registry import load_model
from fuelcast.forecasting.scoring import forecast_next_day, build_naive_model
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.metrics import r2, rmse
from fuelcast.schemas import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SERIES_DAY_KEYS,
)
from fuelcast.sources.datasets import load_all


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that have price history and a label."""
    return split.select_training_rows(build_gold_from_dir(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training, validation and unused gold rows per date."""
    time_split = build_split_from_dir(spark, data_dir)
    return time_split.gold.groupBy(
        "effective_date", time_split.split_name.alias("split_name")
    ).agg(*to_aliased_columns(row_count="count(*)"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's categorical features, imputing missing values with the training set mode."""
    return _impute_features(build_split_from_dir(spark, data_dir), CATEGORICAL_FEATURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's numeric features, imputing missing values with the training set median."""
    return _impute_features(build_split_from_dir(spark, data_dir), NUMERIC_FEATURES)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active one-hot index of each gold row, omitting categories unseen in training."""
    time_split = build_split_from_dir(spark, data_dir)
    indexed_df = Encoding.learn(time_split.train).slots(time_split.gold)
    return indexed_df.selectExpr(
        *SERIES_DAY_KEYS,
        f"explode(array_compact(array({', '.join(SLOT_COLUMNS.values())}))) AS slot",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and nonzero entries of each gold row's feature vector."""
    time_split = build_split_from_dir(spark, data_dir)
    vectors_df = (
        Encoding.learn(time_split.train)
        .with_vector(time_split.gold)
        .withColumn("vector", F.unwrap_udt(INPUT_VECTOR))
    )
    entries_sql = "inline(arrays_zip(vector.indices, vector.values)) AS (slot, value)"
    return vectors_df.selectExpr(
        *SERIES_DAY_KEYS, "vector.size AS input_size", entries_sql
    ).filter("value != 0")


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Fit the forecaster and return the validation error after each boosting iteration."""
    time_split, pipeline = fit_forecaster_from_dir(spark, data_dir, settings)
    return model.compute_learning_curve(pipeline, time_split.validation)


def predict(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Fit a forecaster and score every gold row."""
    time_split, pipeline = fit_forecaster_from_dir(spark, data_dir, settings)
    return model.predict(pipeline, time_split.gold).select(
        *SERIES_DAY_KEYS, LABEL, PREDICTION_COLUMN
    )


def model_save_load(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return each gold row's prediction before and after a model save/load round trip."""
    run = train_and_register_from_dir(spark, data_dir, settings)
    loaded_pipeline = load_model(spark, run.saved.uri).pipeline
    scored_df = model.predict(
        loaded_pipeline,
        model.predict(run.pipeline, run.split.gold, "as_fitted"),
        "as_loaded",
    )
    return scored_df.select(*SERIES_DAY_KEYS, "as_fitted", "as_loaded")


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's RMSE over all its logged forecasts."""
    matched_df = join_forecasts_with_actuals(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )
    return matched_df.groupBy("model_uri").agg(
        rmse("predicted", "actual").alias("rmse")
    )


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's R-squared over all its logged forecasts."""
    matched_df = join_forecasts_with_actuals(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )
    return matched_df.groupBy("model_uri").agg(r2("predicted", "actual").alias("r2"))


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the predictions table using the naive baseline, which carries each price forward."""
    return forecast_next_day(build_gold_from_dir(spark, data_dir), build_naive_model())


def _impute_features(
    time_split: split.TimeSplit, features: tuple[str, ...]
) -> DataFrame:
    encoding = Encoding.learn(time_split.train)
    return time_split.gold.selectExpr(
        *SERIES_DAY_KEYS,
        *(f"{encoding.filled(name)} AS filled_{name}" for name in features),
    )
