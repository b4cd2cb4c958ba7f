"""Longer-horizon forecasts: daily prices for the next week, and future volatility."""

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.split import require_training_rows
from fuelcast.operators.calendar import DateSpan, get_latest_date
from fuelcast.operators.features import ordered_series_window, series_window
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.ridge import fit_ridge, ridge_prediction
from fuelcast.schemas import MARKET_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import materialize

# Differences between recent price levels and today's price, plus day-of-week indicators.
_PRICE_INPUTS = (
    "coalesce(lag_1d_price - avg_price, 0)",
    "moving_avg_7d - avg_price",
    *(f"int(day_of_week = {day})" for day in range(2, 8)),
)
_VOLATILITY_INPUTS = (
    "volatility_7d",
    "usual_volatility",
    "usual_move",
    "last_move",
    "thinness",
    "avg_price",
)


def forecast_week_ahead(gold_df: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each day of the horizon from the latest date, and from one horizon earlier as a backtest.

    The price change has a separate regression per market and horizon, so errors do not compound. All are
    fitted on prices up to the backtest origin to avoid leakage. A market's historical drift is not
    extrapolated, because in backtests that performed worse than the no-change baseline.
    """
    horizon_window = (
        series_window()
        .orderBy(F.unix_date("effective_date"))
        .rangeBetween(1, horizon_days)
    )
    future_prices = F.map_from_entries(
        F.collect_list(F.struct("effective_date", "avg_price")).over(horizon_window)
    )
    feature_columns = ["avg_price", "moving_avg_7d", "lag_1d_price", "day_of_week"]
    series_days_df = materialize(
        gold_df.select(
            *SERIES_DAY_KEYS, *feature_columns, future_prices.alias("later_prices")
        )
    )
    examples_df = (
        series_days_df.withColumn(
            "horizon_days", F.expr(f"explode(sequence(1, {horizon_days:d}))")
        )
        .withColumn("prediction_for_date", F.date_add("effective_date", "horizon_days"))
        .withColumn(
            "actual_price", F.expr("try_element_at(later_prices, prediction_for_date)")
        )
    )
    latest_date = DateSpan.of(series_days_df).last_day
    backtest_origin = F.date_sub(latest_date, horizon_days)

    model_keys = [*MARKET_KEYS, "horizon_days"]
    train_df = examples_df.filter(
        (F.col("prediction_for_date") <= backtest_origin)
        & F.col("actual_price").isNotNull()
    )
    weights_df = materialize(
        fit_ridge(
            train_df,
            model_keys,
            _PRICE_INPUTS,
            "actual_price - avg_price",
            keep_mean=False,
        )
    )
    predicted_change = F.coalesce(ridge_prediction(_PRICE_INPUTS), F.lit(0.0))
    return lookup_join(
        examples_df.filter(F.col("effective_date").isin(backtest_origin, latest_date)),
        weights_df,
        model_keys,
    ).select(
        *SERIES_DAY_KEYS,
        "horizon_days",
        "prediction_for_date",
        (F.col("avg_price") + predicted_change).alias("predicted_price"),
        "actual_price",
    )


def with_volatility_inputs(gold_df: DataFrame) -> DataFrame:
    """Add the volatility model's features, computed only from the current and preceding rows."""
    window = ordered_series_window()
    abs_change = F.expr("abs(avg_price - lag_1d_price)")
    return gold_df.withColumns(
        {
            "usual_volatility": F.avg("volatility_7d").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "usual_move": F.coalesce(
                F.avg(abs_change).over(window.rowsBetween(-29, 0)), F.lit(0.0)
            ),
            "last_move": F.coalesce(abs_change, F.lit(0.0)),
            "thinness": F.expr("1 / sqrt(greatest(stations_count, 1))"),
        }
    )


def forecast_volatility(
    gold_df: DataFrame, model_path: str, holdout_days: int = 21
) -> DataFrame:
    """Predict each holdout row's volatility over its next seven reported days, and save the model.

    The linear model learns how fast volatility reverts to the series' long-run mean. It is trained only on
    labels that were known ``holdout_days`` before the latest date; rows after that cutoff are returned.
    """
    window = ordered_series_window()
    examples_df = materialize(
        with_volatility_inputs(gold_df).select(
            *SERIES_DAY_KEYS,
            *_VOLATILITY_INPUTS,
            F.lead("volatility_7d", 7).over(window).alias("future_volatility"),
            F.lead("effective_date", 7).over(window).alias("label_date"),
        )
    )
    cutoff = get_latest_date(examples_df) - timedelta(days=holdout_days)
    train_df = examples_df.filter(F.col("label_date") <= cutoff)
    require_training_rows(train_df.count())

    stages = [
        VectorAssembler(inputCols=list(_VOLATILITY_INPUTS), outputCol="features"),
        LinearRegression(labelCol="future_volatility", solver="normal", regParam=0.01),
        SQLTransformer(
            statement="SELECT *, greatest(prediction, 0D) AS predicted_volatility FROM __THIS__"
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(model_path)
    scored_df = model.transform(examples_df.filter(F.col("effective_date") > cutoff))
    return scored_df.select(
        *SERIES_DAY_KEYS, "volatility_7d", "future_volatility", "predicted_volatility"
    )
