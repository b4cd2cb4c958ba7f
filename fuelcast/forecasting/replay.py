"""Point-in-time backtesting and simulation of retraining decisions."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.concurrency import fit_concurrently
from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    ForecasterSettings,
    fit_forecaster,
    predict,
)
from fuelcast.forecasting.registry import ARCHIVED, PRODUCTION, ModelRegistry
from fuelcast.forecasting.split import (
    MINIMUM_TRAINING_ROWS,
    is_usable,
    require_training_rows,
    with_label_date,
)
from fuelcast.forecasting.training import (
    Fitted,
    evaluate,
    fit_and_evaluate,
    train_and_register,
)
from fuelcast.functions.literals import create_literal_df
from fuelcast.functions.metrics import rmse
from fuelcast.operators.calendar import get_latest_date
from fuelcast.schemas import (
    COUNT,
    DAY,
    INTEGER,
    LABEL,
    NUMBER,
    SERIES_DAY_KEYS,
    SERIES_TYPES,
    TEXT,
    schema_of,
)
from fuelcast.workspace import materialize

BACKTEST_SCHEMA = schema_of(
    fold=INTEGER,
    effective_date=DAY,
    **SERIES_TYPES,
    train_rows=COUNT,
    target_next_day_price=NUMBER,
    predicted_price=NUMBER,
    fold_rmse=NUMBER,
    naive_rmse=NUMBER,
)

DECISION_SCHEMA = schema_of(
    as_of_date=DAY,
    version=INTEGER,
    train_rows=COUNT,
    validation_rows=COUNT,
    rmse=NUMBER,
    production_version=INTEGER,
    production_rmse=NUMBER,
    decision=TEXT,
    model_uri=TEXT,
    final_stage=TEXT,
)


def run_walk_forward_backtest(
    gold: DataFrame,
    settings: ForecasterSettings,
    num_folds: int = 3,
    fold_days: int = 7,
) -> DataFrame:
    """Refit before each of the last ``num_folds`` test periods and score that period's rows.

    Training rows are filtered by label date to prevent leakage: after a gap in a series, the label date
    can be weeks later than the effective date. Folds with too few training rows are skipped.
    """
    usable_df = materialize(with_label_date(gold).filter(is_usable()))
    usable_count, latest_date = usable_df.selectExpr(
        "count(*)", "max(effective_date)"
    ).first()
    require_training_rows(usable_count)

    def run_fold(fold: int) -> DataFrame | None:
        start_date = latest_date - timedelta(
            days=(num_folds - fold + 1) * fold_days - 1
        )
        train_df = usable_df.filter(F.col("label_date") < start_date)
        train_count = train_df.count()
        if train_count < MINIMUM_TRAINING_ROWS:
            return None
        test_df = usable_df.filter(
            F.col("effective_date").between(
                start_date, start_date + timedelta(fold_days - 1)
            )
        )
        scored_df = predict(fit_forecaster(train_df, train_count, settings), test_df)
        scored_df = materialize(
            scored_df.select(*SERIES_DAY_KEYS, "avg_price", LABEL, PREDICTION_COLUMN)
        )
        fold_rmse, naive_rmse = scored_df.agg(
            rmse(PREDICTION_COLUMN, LABEL), rmse("avg_price", LABEL)
        ).first()
        fold_stats = {
            "fold": fold,
            "train_rows": train_count,
            "fold_rmse": fold_rmse,
            "naive_rmse": naive_rmse,
        }
        return scored_df.withColumns(
            {name: F.lit(value) for name, value in fold_stats.items()}
        ).to(BACKTEST_SCHEMA)

    fold_dfs = fit_concurrently(gold.sparkSession, run_fold, range(1, num_folds + 1))
    empty_df = create_literal_df(gold.sparkSession, [], BACKTEST_SCHEMA)
    return reduce(
        DataFrame.unionByName,
        [fold_df for fold_df in fold_dfs if fold_df is not None],
        empty_df,
    )


def run_champion_challenger(
    gold: DataFrame,
    registry: ModelRegistry,
    settings: ForecasterSettings,
    min_gain: float = 0.0,
    fitted: Fitted | None = None,
) -> dict:
    """Train and stage a challenger, then promote or archive it. Return the decision and supporting metrics.

    Both models are evaluated on the challenger's validation set, which holds the most recent rows and is
    therefore unseen by an older champion too. Promotion requires a relative RMSE reduction above ``min_gain``.
    Pass ``fitted`` to reuse an already fitted challenger.
    """
    run = train_and_register(gold, registry, settings, fitted=fitted)
    champion_version = next(
        (
            version
            for version, stage in registry.stages().items()
            if stage == PRODUCTION
        ),
        None,
    )
    challenger_rmse = run.saved.metrics["rmse"]
    champion_rmse = None
    if champion_version is not None:
        champion_rmse = evaluate(
            registry.load(PRODUCTION).pipeline, run.split.validation
        )["rmse"]
    should_promote = champion_rmse is None or challenger_rmse < champion_rmse * (
        1 - min_gain
    )
    registry.set_stage(run.saved.version, PRODUCTION if should_promote else ARCHIVED)
    return {
        "version": run.saved.version,
        "train_rows": run.split.train_rows,
        "validation_rows": run.split.validation_rows,
        "rmse": challenger_rmse,
        "production_version": champion_version,
        "production_rmse": champion_rmse,
        "decision": "promoted" if should_promote else "archived",
        "model_uri": run.saved.uri,
    }


def replay_retraining(
    gold: DataFrame,
    registry: ModelRegistry,
    settings: ForecasterSettings,
    num_runs: int = 3,
    interval_days: int = 7,
) -> DataFrame:
    """Simulate periodic champion/challenger runs up to the latest date, returning one row per trained version.

    Each run uses a point-in-time snapshot of the gold table. Earlier dates with too little history are skipped.
    Fitting does not depend on prior decisions, so models are fitted concurrently and then compared in date order.
    """
    gold = materialize(with_label_date(gold))
    latest_date = get_latest_date(gold)
    run_dates = [
        latest_date - timedelta(days=runs_left * interval_days)
        for runs_left in reversed(range(num_runs))
    ]

    def fit_as_of(as_of: date) -> Fitted | None:
        snapshot_df = _get_snapshot_as_of(gold, as_of)
        if (
            as_of == latest_date
            or snapshot_df.filter(is_usable()).count() >= MINIMUM_TRAINING_ROWS
        ):
            return fit_and_evaluate(snapshot_df, settings)
        return None

    decisions = [
        {
            "as_of_date": as_of,
            **run_champion_challenger(
                _get_snapshot_as_of(gold, as_of), registry, settings, fitted=fitted
            ),
        }
        for as_of, fitted in zip(
            run_dates, fit_concurrently(gold.sparkSession, fit_as_of, run_dates)
        )
        if fitted is not None
    ]
    stages = registry.stages()
    for decision in decisions:
        decision["final_stage"] = stages[decision["version"]]
    rows = [
        [decision[name] for name in DECISION_SCHEMA.names] for decision in decisions
    ]
    return create_literal_df(gold.sparkSession, rows, DECISION_SCHEMA)


def _get_snapshot_as_of(gold: DataFrame, as_of: date) -> DataFrame:
    known_label = F.when(F.col("label_date") <= as_of, F.col(LABEL))
    return gold.filter(F.col("effective_date") <= as_of).withColumn(LABEL, known_label)
