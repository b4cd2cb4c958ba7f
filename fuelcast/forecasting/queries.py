"""Forecasting and model monitoring queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting import monitoring, outlook, replay
from fuelcast.forecasting.encoding import Encoding, estimate_medians
from fuelcast.forecasting.explanation import (
    explain_forecasts,
    compute_permutation_importance,
)
from fuelcast.forecasting.inputs import (
    fit_forecaster_from_dir,
    build_gold_from_dir,
    create_registry,
    train_and_register_from_dir,
    build_split_from_dir,
)
from fuelcast.forecasting.market_models import MarketModels
from fuelcast.forecasting.model import QUICK_SETTINGS, ForecasterSettings
from fuelcast.forecasting.registry import load_model
from fuelcast.forecasting.scoring import backfill_forecasts, forecast_with_intervals
from fuelcast.forecasting.serving import reconstruct_served_features
from fuelcast.forecasting.split import select_training_rows
from fuelcast.forecasting.training import tune
from fuelcast.operators.calendar import get_latest_snapshot
from fuelcast.sources.datasets import load, load_all
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import materialize, make_unique_path


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable gold rows, with the earliest 80% marked 'train' and the rest 'validation'."""
    split = build_split_from_dir(spark, data_dir)
    return select_training_rows(split.gold).withColumn("split_name", split.split_name)


def features_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time training features as of each next-morning run, with their training-serving skew."""
    return overwrite_and_reload(
        reconstruct_served_features(load(spark, data_dir, "observations")),
        make_unique_path(spark, "served-features"),
    )


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation value: the mode if categorical, the median if numeric."""
    split = build_split_from_dir(spark, data_dir)
    return Encoding.learn(split.train).fill_report(split.gold)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric features, for training sets too large to sort."""
    return estimate_medians(build_split_from_dir(spark, data_dir).train)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each gold row as four one-hot indices and eight imputed numeric features."""
    split = build_split_from_dir(spark, data_dir)
    return Encoding.learn(split.train).slots(split.gold)


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for the naive baselines: today's price and the moving averages."""
    return monitoring.compute_baseline_errors(
        build_split_from_dir(spark, data_dir).validation
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and validation periods."""
    return monitoring.compute_population_stability(
        build_split_from_dir(spark, data_dir)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's weekly error metrics against actual prices."""
    return monitoring.compute_weekly_accuracy(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's skill score against the no-change baseline, and its directional accuracy."""
    return monitoring.compute_skill_scores(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )


def biased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that a deployed model systematically over- or underestimates."""
    return monitoring.find_biased_series(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed models pairwise on the series and dates that both forecast."""
    return monitoring.compare_models_pairwise(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series scored each day, and the unscored series by reason."""
    return monitoring.compute_daily_coverage(
        *load_all(spark, data_dir, "forecast_log", "observations")
    )


def rescore_history(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and save a model, reload it and backfill its predictions for the full gold history."""
    run = train_and_register_from_dir(spark, data_dir, settings)
    return backfill_forecasts(
        run.split,
        load_model(spark, run.saved.uri),
        make_unique_path(spark, "backfills"),
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Backtest the last three weeks, refitting the model on the data available before each week."""
    return replay.run_walk_forward_backtest(
        build_gold_from_dir(spark, data_dir), settings
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Replay three weekly retraining runs, promoting or archiving each challenger after comparison with production."""
    return replay.replay_retraining(
        build_gold_from_dir(spark, data_dir), create_registry(spark), settings
    )


def tune_forecaster(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return validation errors for four combinations of depth and learning rate, and save the best model."""
    return tune(
        materialize(build_gold_from_dir(spark, data_dir)),
        create_registry(spark),
        settings,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Rank the twelve features by permutation importance on the validation set."""
    split, model = fit_forecaster_from_dir(spark, data_dir, settings)
    return compute_permutation_importance(
        model, split.validation, split.validation_rows, settings.seed
    )


def forecast_explanations(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Decompose each next-day forecast into a base value and twelve contributions, one row per feature."""
    split, model = fit_forecaster_from_dir(spark, data_dir, settings)
    return explain_forecasts(model, get_latest_snapshot(split.gold), seed=settings.seed)


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return next-day forecasts with 90% prediction intervals, and the holdout rows used to calibrate them."""
    return forecast_with_intervals(*fit_forecaster_from_dir(spark, data_dir, settings))


def market_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per country and fuel; return their predictions for the validation set."""
    split = build_split_from_dir(spark, data_dir)
    return MarketModels.fit(
        split.train, make_unique_path(spark, "market-models")
    ).validation_report(split.validation)


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' daily price for the next seven days, and include last week's forecasts with actuals."""
    return outlook.forecast_week_ahead(build_gold_from_dir(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility over the series' next seven reported days, for each row in the last three weeks."""
    return outlook.forecast_volatility(
        build_gold_from_dir(spark, data_dir),
        make_unique_path(spark, "volatility-model"),
    )
