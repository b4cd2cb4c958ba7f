"""Batch scoring of the gold table: next-day forecasts, backfills and prediction intervals."""

import hashlib

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.forecasting.model import PREDICTION_COLUMN, predict
from fuelcast.forecasting.registry import LoadedModel
from fuelcast.forecasting.split import TRAINING_COLUMNS, TimeSplit
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators.calendar import get_latest_snapshot
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.quantiles import compute_group_quantiles
from fuelcast.schemas import LABEL, MARKET_KEYS, PREDICTIONS_SCHEMA, SERIES_DAY_KEYS
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import materialize


def build_naive_model() -> LoadedModel:
    """Build a baseline that carries today's price forward, for use until there is enough history to train."""
    copy_price = SQLTransformer(
        statement=f"SELECT *, avg_price AS {PREDICTION_COLUMN} FROM __THIS__"
    )
    return LoadedModel("unchanged-price", PipelineModel([copy_price]))


def with_forecast(df: DataFrame, model: LoadedModel) -> DataFrame:
    """Add the next-day forecast date, predicted price and model URI to each row."""
    return predict(model.pipeline, df, "predicted_price_next_day").withColumns(
        {
            "prediction_for_date": F.date_add("effective_date", 1),
            "model_uri": F.lit(model.uri),
        }
    )


def forecast_next_day(gold: DataFrame, model: LoadedModel) -> DataFrame:
    """Return one forecast for each series that has a row on the table's latest date."""
    return with_forecast(get_latest_snapshot(gold), model).select(
        *PREDICTIONS_SCHEMA.names
    )


def backfill_forecasts(split: TimeSplit, model: LoadedModel, path: str) -> DataFrame:
    """Score every gold row, overwrite this model's partition under ``path``, and return the written rows.

    Other models' partitions are preserved. ``split_name`` identifies the rows used for training.
    """
    forecasts_df = with_forecast(split.gold, model).select(
        *SERIES_DAY_KEYS,
        split.split_name.alias("split_name"),
        LABEL,
        "prediction_for_date",
        "predicted_price_next_day",
        "model_uri",
    )
    return overwrite_and_reload(
        forecasts_df, f"{path}/model_key={hashlib.md5(model.uri.encode()).hexdigest()}"
    )


def forecast_with_intervals(
    split: TimeSplit, pipeline: Transformer, coverage: float = 0.9
) -> DataFrame:
    """Return the latest forecasts with prediction intervals calibrated to ``coverage`` per market.

    The validation rows used for calibration are also returned. Markets without validation rows get null bounds.
    """
    calibration_df = split.validation.withColumn("row_role", F.lit("calibration"))
    latest_df = get_latest_snapshot(split.gold).select(
        *TRAINING_COLUMNS, F.lit("forecast").alias("row_role")
    )
    scored_df = predict(pipeline, calibration_df.unionByName(latest_df))
    scored_df = materialize(
        scored_df.select(*SERIES_DAY_KEYS, "row_role", LABEL, PREDICTION_COLUMN)
    )

    errors_df = scored_df.filter("row_role = 'calibration'").selectExpr(
        *MARKET_KEYS, f"abs({PREDICTION_COLUMN} - {LABEL}) AS error"
    )
    margins_df = compute_group_quantiles(
        errors_df, MARKET_KEYS, "error", coverage
    ).withColumnRenamed("quantile", "margin")
    return lookup_join(scored_df, materialize(margins_df), MARKET_KEYS).select(
        *SERIES_DAY_KEYS,
        "row_role",
        *to_aliased_columns(calibration_rows="coalesce(group_rows, 0)"),
        LABEL,
        PREDICTION_COLUMN,
        *to_aliased_columns(
            lower_price=f"{PREDICTION_COLUMN} - margin",
            upper_price=f"{PREDICTION_COLUMN} + margin",
        ),
    )
