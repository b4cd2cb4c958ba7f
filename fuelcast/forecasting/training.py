"""Forecaster training, evaluation, persistence and hyperparameter tuning."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.concurrency import fit_concurrently
from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.encoding import Encoding
from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    Forecaster,
    ForecasterSettings,
    fit_forecaster,
    fit_forecasters,
    predict,
)
from fuelcast.forecasting.registry import (
    STAGING,
    ModelRegistry,
    ModelVersion,
    validate_stage,
    save_model,
)
from fuelcast.forecasting.split import TimeSplit, split_by_time
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import create_literal_df, sql_literal
from fuelcast.functions.metrics import r2, rmse
from fuelcast.operators.joins import lookup_join
from fuelcast.schemas import (
    COUNT,
    FLAG,
    INTEGER,
    LABEL,
    MARKET_KEYS,
    NUMBER,
    SERIES_DAY_KEYS,
    schema_of,
)
from fuelcast.sources.files import Folder
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import materialize

log = logging.getLogger(__name__)

CANDIDATE_SCHEMA = schema_of(
    candidate=INTEGER,
    max_depth=INTEGER,
    learning_rate=NUMBER,
    trees=INTEGER,
    train_rows=COUNT,
    validation_rows=COUNT,
    rmse=NUMBER,
    baseline_rmse=NUMBER,
    is_best=FLAG,
)

Fitted = tuple[TimeSplit, Forecaster, dict[str, float]]


@dataclass(frozen=True)
class TrainingRun:
    """A saved model and the split used to train and evaluate it."""

    saved: ModelVersion
    pipeline: Forecaster
    split: TimeSplit

    def validation_report(self) -> DataFrame:
        """Return each validation row's label and prediction, along with the overall RMSE and R-squared."""
        metrics = {name: F.lit(self.saved.metrics[name]) for name in ("rmse", "r2")}
        scored_df = predict(self.pipeline, self.split.validation)
        return scored_df.select(
            *SERIES_DAY_KEYS, LABEL, PREDICTION_COLUMN, *to_aliased_columns(**metrics)
        )


def evaluate(pipeline: Transformer, rows: DataFrame) -> dict[str, float]:
    """Compute a model's ``rmse`` and ``r2`` on labelled rows."""
    metrics = to_aliased_columns(
        rmse=rmse(PREDICTION_COLUMN, LABEL), r2=r2(PREDICTION_COLUMN, LABEL)
    )
    return predict(pipeline, rows).agg(*metrics).first().asDict()


def compute_mean_baseline_rmse(split: TimeSplit) -> float:
    """Compute the validation RMSE of predicting each market's mean training label (global mean if unseen)."""
    market_means_df = materialize(
        split.train.groupBy(*MARKET_KEYS).agg(
            *to_aliased_columns(level=f"avg({LABEL})", rows="count(*)")
        )
    )
    (global_mean,) = market_means_df.selectExpr("sum(level * rows) / sum(rows)").first()
    baseline_rmse = rmse(f"coalesce(level, {sql_literal(global_mean)})", LABEL)
    return (
        lookup_join(split.validation, market_means_df, MARKET_KEYS)
        .agg(baseline_rmse)
        .first()[0]
    )


def train_and_register(
    gold: DataFrame,
    registry: ModelRegistry,
    settings: ForecasterSettings,
    stage: str | None = STAGING,
    fitted: Fitted | None = None,
) -> TrainingRun:
    """Fit and evaluate on a chronological split of a stored gold table, then register without refitting.

    If ``fit_and_evaluate`` has already run with this table and these settings, pass its result as ``fitted``.
    """
    if stage is not None:
        validate_stage(stage)
    split, forecaster, metrics = fitted or fit_and_evaluate(gold, settings)
    return TrainingRun(
        registry.register(forecaster, split.train, settings, metrics, stage),
        forecaster,
        split,
    )


def train_unregistered(
    gold: DataFrame, path: str, settings: ForecasterSettings
) -> TrainingRun:
    """Fit and evaluate a model, then save it to a new or empty directory without a version or stage."""
    if Folder(gold.sparkSession, path).names():
        raise ConfigurationError(
            f"{path} is not empty; a model needs a folder of its own."
        )
    split, forecaster, metrics = fit_and_evaluate(gold, settings)
    return TrainingRun(
        save_model(forecaster, path, split.train, settings, metrics), forecaster, split
    )


def tune(
    gold: DataFrame,
    registry: ModelRegistry,
    settings: ForecasterSettings,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Run a grid search over depth and learning rate, and register the model with the lowest validation RMSE.

    Return one row per candidate. These results are also saved alongside the registered model.
    """
    split = split_by_time(gold, settings.validation_share)
    encoding = Encoding.learn(split.train, settings.exact_medians)
    grid = [
        replace(settings, max_depth=d, learning_rate=r)
        for d, r in product(depths, learning_rates)
    ]
    pipelines = fit_forecasters(split.train, split.train_rows, grid, encoding)
    metrics = fit_concurrently(
        gold.sparkSession,
        lambda pipeline: evaluate(pipeline, split.validation),
        pipelines,
    )
    best_index = min(range(len(grid)), key=lambda index: metrics[index]["rmse"])
    model_version = registry.register(
        pipelines[best_index], split.train, grid[best_index], metrics[best_index]
    )
    split_sizes = (split.train_rows, split.validation_rows)
    baseline_rmse = compute_mean_baseline_rmse(split)
    candidates = [
        (
            i + 1,
            params.max_depth,
            params.learning_rate,
            params.trees,
            *split_sizes,
            metrics[i]["rmse"],
            baseline_rmse,
            i == best_index,
        )
        for i, params in enumerate(grid)
    ]
    return overwrite_and_reload(
        create_literal_df(gold.sparkSession, candidates, CANDIDATE_SCHEMA),
        f"{model_version.uri}/candidates",
    )


def fit_and_evaluate(gold: DataFrame, settings: ForecasterSettings) -> Fitted:
    """Train on a stored gold table and return the split, forecaster and validation metrics without saving them."""
    split = split_by_time(gold, settings.validation_share)
    forecaster = fit_forecaster(split.train, split.train_rows, settings)
    metrics = evaluate(forecaster, split.validation)
    log.info(
        "Fitted %d trees on %d rows, with validation metrics %s",
        settings.trees,
        split.train_rows,
        metrics,
    )
    return split, forecaster, metrics
