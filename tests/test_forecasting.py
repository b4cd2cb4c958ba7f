"""Test forecasting models for holdout accuracy, persistence, reproducibility and data leakage."""

import math
import threading
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError, InsufficientDataError
from fuelcast.forecasting import outlook, queries, steps, training
from fuelcast.forecasting.encoding import INPUT_VECTOR, SLOT_COLUMNS, Encoding
from fuelcast.forecasting.explanation import (
    explain_forecasts,
    compute_permutation_importance,
)
from fuelcast.forecasting.inputs import build_gold_from_dir
from fuelcast.forecasting.market_models import MarketModels
from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    ForecasterSettings,
    fit_forecaster,
    compute_learning_curve,
    predict,
)
from fuelcast.forecasting.registry import ModelRegistry, load_model
from fuelcast.forecasting.replay import run_walk_forward_backtest
from fuelcast.forecasting.scoring import backfill_forecasts, build_naive_model
from fuelcast.forecasting.split import split_by_time
from fuelcast.forecasting.training import train_and_register, tune
from fuelcast.operators.features import build_gold_features
from fuelcast.plans.queries import score_latest_snapshot, train_forecaster
from fuelcast.schemas import (
    FEATURES,
    GOLD_SCHEMA,
    LABEL,
    MARKET_KEYS,
    NUMERIC_FEATURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SILVER_SCHEMA,
)
from fuelcast.sources.datasets import load
from fuelcast.workspace import materialize
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    counted_rows,
    day,
    run_reference_query,
    create_df,
    make_observation,
    get_physical_plan,
    project,
    collect_rows,
    session_settings,
)

SMALL_MODEL_SETTINGS = ForecasterSettings(trees=3)
KEY_COLUMNS = list(SERIES_DAY_KEYS)


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return materialize(build_gold_from_dir(spark, data_dir))


@pytest.fixture(scope="module")
def exact_gold(data_dir):
    """Return gold rows and their split assignments from the reference SQL, sorted by date."""
    features = pd.DataFrame(run_reference_query(data_dir, "daily_features"))
    split = pd.DataFrame(run_reference_query(data_dir, "training_split"))[
        [*KEY_COLUMNS, "split_name"]
    ]
    return (
        features.merge(split, "left", KEY_COLUMNS)
        .fillna({"split_name": "unused"})
        .sort_values("effective_date")
    )


@pytest.fixture(scope="module")
def registry_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(spark, gold, registry_path):
    return train_and_register(
        gold, ModelRegistry(spark, registry_path), SMALL_MODEL_SETTINGS
    )


def table(df):
    return pd.DataFrame(collect_rows(df))


def rmse(predicted, actual):
    assert np.isfinite(predicted).all()
    return math.sqrt(((predicted - actual) ** 2).mean())


def compute_baseline_rmse(train, eval_rows):
    market_means = train.groupby(list(MARKET_KEYS))[LABEL].mean().rename("level")
    return rmse(
        eval_rows.join(market_means, on=list(MARKET_KEYS)).level.fillna(
            train[LABEL].mean()
        ),
        eval_rows[LABEL],
    )


def get_split(exact_gold, split_name):
    return exact_gold[exact_gold.split_name == split_name]


def assert_same_keys(actual, expected):
    assert_same_rows(
        actual[KEY_COLUMNS].to_dict("records"), expected[KEY_COLUMNS].to_dict("records")
    )


def gold_rows(spark, *row_overrides):
    defaults = (
        dict.fromkeys(SERIES_KEYS, "x")
        | dict.fromkeys([*NUMERIC_FEATURES, LABEL], 1)
        | {"effective_date": day(0)}
    )
    return create_df(
        spark, [defaults | overrides for overrides in row_overrides], GOLD_SCHEMA
    )


def make_formula_model(formula):
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {formula} AS {PREDICTION_COLUMN} FROM __THIS__"
            )
        ]
    )


@pytest.mark.parametrize(
    ("rows", "share", "train_rows"),
    [(10, 0.2, 8), (11, 0.2, 8), (90, 0.3, 62), (10, 0.0, 9), (10, 1.0, 1)],
)
def test_split_sizes(spark, rows, share, train_rows):
    row_overrides = [
        {"effective_date": day(n // 3), "brand": ["", "z", None][n % 3]}
        for n in range(rows)
    ]
    split = split_by_time(gold_rows(spark, *row_overrides), share)
    assert_same_rows(
        collect_rows(split.train.select("effective_date", "brand")),
        row_overrides[:train_rows],
    )
    assert_same_rows(
        collect_rows(split.validation.select("effective_date", "brand")),
        row_overrides[train_rows:],
    )


def test_split_raises_on_insufficient_usable_rows(spark):
    with pytest.raises(InsufficientDataError, match="found 9"):
        split_by_time(
            gold_rows(spark, *[{}] * 9, {LABEL: None}, {"lag_1d_price": math.nan})
        )


def test_imputation_and_one_hot_encoding(spark):
    train_values = zip(["b'", "", "b'", "", None], [1.0, 2.0, 3.0, 4.0, math.nan])
    encoding = Encoding.learn(
        gold_rows(
            spark,
            *(
                {"brand": b, "lag_1d_price": p, "geohash": None}
                for b, p in train_values
            ),
        )
    )
    assert [encoding.fills[name] for name in ("brand", "lag_1d_price", "geohash")] == [
        "",
        2.5,
        None,
    ]
    df = gold_rows(
        spark,
        {"brand": None, "lag_1d_price": None},
        {"brand": "b'"},
        {"brand": "unseen"},
    )
    vectors = [
        row[INPUT_VECTOR].toArray() for row in encoding.with_vector(df).collect()
    ]
    assert [[*vector[2:4], vector[8]] for vector in vectors] == [
        [1, 0, 2.5],
        [0, 1, 1],
        [0, 0, 1],
    ]


@pytest.mark.parametrize("size", [200_000, 200_001])
def test_exact_medians_avoid_full_shuffle(spark, size):
    formulas = [
        "5 + sin(id)",
        "-3 + cos(id)",
        "1 + id % 1000 * 1e-12",
        "id % 2 * 9",
        "0",
        "id % 7 - 3",
    ]
    formulas += [
        "if(id % 3 = 0, NULL, 2 + sin(id))",
        "if(id % 5 = 0, double('inf'), 7 + cos(id))",
    ]
    numeric_exprs = [
        f"double({formula}) AS {name}"
        for formula, name in zip(formulas, NUMERIC_FEATURES, strict=True)
    ]
    train = spark.range(0, size, 1, 2).selectExpr(
        *(f"'x' AS {name}" for name in SERIES_KEYS), *numeric_exprs
    )
    with counted_rows(spark) as row_counts:
        fill_values = Encoding.learn(train).fills
    train_pdf = train.toArrow().to_pandas()
    assert [fill_values[name] for name in NUMERIC_FEATURES] == [
        train_pdf[name].median() for name in NUMERIC_FEATURES
    ]
    assert row_counts["shuffled"] < size / 5


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_assembled_features_match_reference_encoding(spark, odd_dir, settings):
    expected = []
    for row in run_reference_query(odd_dir, "encode_features"):
        size = row["input_size"]
        entries = [
            (row[slot], 1.0) for slot in SLOT_COLUMNS.values() if row[slot] is not None
        ]
        entries += [
            (size - 8 + offset, row[name])
            for offset, name in enumerate(NUMERIC_FEATURES)
        ]
        key = {name: row[name] for name in [*KEY_COLUMNS, "input_size"]}
        expected += [
            key | {"slot": slot, "value": value}
            for slot, value in entries
            if value > 1e-9
        ]
    with session_settings(spark, settings):
        assert_same_rows(
            collect_rows(steps.assemble_features(spark, odd_dir).where("value > 1e-9")),
            expected,
        )


def test_model_features_include_rare_categories(spark, run, data_dir):
    assert {run.pipeline.trees.numFeatures} == {
        row["input_size"] for row in run_reference_query(data_dir, "encode_features")
    }
    train = gold_rows(spark, *[{}] * 999, {"geohash": "rare", LABEL: 9})
    model = fit_forecaster(
        train, 1000, ForecasterSettings(trees=1, row_share=1.0, feature_share=1.0)
    )
    assert dict(
        predict(model, train).select("geohash", PREDICTION_COLUMN).collect()
    ) == pytest.approx({"x": 1, "rare": 9})


def test_approx_medians_preserve_category_indices(run):
    exact = run.pipeline.encoding
    estimated = Encoding.learn(run.split.train, exact=False)
    assert_same_rows(collect_rows(estimated.categories), collect_rows(exact.categories))
    assert all(
        estimated.fills[name] == pytest.approx(exact.fills[name], rel=0.01)
        for name in NUMERIC_FEATURES
    )
    assert all(estimated.fills[name] == exact.fills[name] for name in SERIES_KEYS)


def test_default_and_overridden_hyperparameters(run):
    gbt_model = run.pipeline.trees
    assert (
        ForecasterSettings().trees == 300
        and gbt_model.getNumTrees == SMALL_MODEL_SETTINGS.trees
    )
    assert (
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
        gbt_model.getSubsamplingRate(),
    ) == (6, 0.05, 0.9)
    assert (
        gbt_model.getFeatureSubsetStrategy(),
        gbt_model.getSeed(),
        gbt_model.getLossType(),
    ) == ("0.8", 42, "squared")
    assert (
        gbt_model.getMinWeightFractionPerNode(),
        gbt_model.getMinInstancesPerNode(),
    ) == (0.0, 1)


def test_forecaster_beats_baseline_and_reports_correct_metrics(
    spark, data_dir, run, exact_gold
):
    report = table(train_forecaster(spark, data_dir, SMALL_MODEL_SETTINGS))
    assert_same_keys(report, get_split(exact_gold, "validation"))
    validation_rmse = rmse(report[PREDICTION_COLUMN], report[LABEL])
    assert (
        validation_rmse
        < compute_baseline_rmse(get_split(exact_gold, "train"), report) / 2
    )
    assert list(report.rmse.unique()) == pytest.approx([validation_rmse])
    assert list(report.r2.unique()) == pytest.approx(
        [1 - validation_rmse**2 / report[LABEL].var(ddof=0)]
    )
    curve = compute_learning_curve(run.pipeline, run.split.validation).collect()
    assert [row.tree for row in curve] == [1, 2, 3] and curve[-1].rmse == pytest.approx(
        validation_rmse
    )


def test_model_is_independent_of_validation_labels_and_partitioning(run):
    perturbed = run.split.gold.withColumn(
        LABEL, F.col(LABEL) * F.when(run.split.is_early, 1).otherwise(9)
    )
    split = split_by_time(perturbed.repartition(7))
    refitted = fit_forecaster(split.train, split.train_rows, SMALL_MODEL_SETTINGS)
    predictions = table(
        predict(refitted, predict(run.pipeline, run.split.gold, "original"), "refitted")
    )
    assert list(predictions.refitted) == pytest.approx(
        list(predictions.original), abs=1e-9
    )


def test_registered_version_includes_metadata_and_artifacts(
    spark, run, registry_path, data_dir
):
    registry = ModelRegistry(spark, registry_path)
    card = registry.card(1)
    assert registry.stages() == {1: "Staging"}
    assert (card["run_id"], card["metrics"], card["settings"]["trees"]) == (
        run.saved.run_id,
        run.saved.metrics,
        3,
    )
    assert (
        card["features"]
        == list(card["fills"])
        == [field["name"] for field in card["input_schema"]["fields"]]
    )
    assert table(spark.read.parquet(f"{run.saved.uri}/examples")).shape == (5, 12)
    categories = project(
        run_reference_query(data_dir, "train_categories"),
        "feature",
        "category",
        "train_rows",
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{run.saved.uri}/categories").drop("slot")),
        categories,
    )
    for missing in ("Production", "2"):
        with pytest.raises(ConfigurationError):
            load_model(spark, f"{registry_path}/{missing}")


def test_save_load_round_trip_preserves_predictions(spark, odd_dir):
    predictions = table(steps.model_save_load(spark, odd_dir, SMALL_MODEL_SETTINGS))
    assert len(predictions) == len(run_reference_query(odd_dir, "daily_features"))
    assert np.isfinite(predictions.as_loaded).all() and predictions.as_loaded.equals(
        predictions.as_fitted
    )


def test_latest_snapshot_forecasts_are_complete_and_plausible(
    spark, data_dir, exact_gold
):
    forecasts = table(score_latest_snapshot(spark, data_dir, SMALL_MODEL_SETTINGS))
    latest_date = exact_gold.effective_date.max()
    assert_same_keys(forecasts, exact_gold[exact_gold.effective_date == latest_date])
    assert set(forecasts.prediction_for_date) == {latest_date + timedelta(1)}
    joined = forecasts.merge(exact_gold, on=KEY_COLUMNS)
    assert (
        abs(joined.predicted_price_next_day / joined.avg_price - 1) > 0.15
    ).mean() <= 0.1


def test_backfill_scores_every_row(spark, data_dir, exact_gold):
    scored = table(queries.rescore_history(spark, data_dir, SMALL_MODEL_SETTINGS))
    for split_name in ("train", "validation", "unused"):
        rows = get_split(scored, split_name)
        assert_same_keys(rows, get_split(exact_gold, split_name))
        assert rmse(rows.predicted_price_next_day, rows[LABEL]) < compute_baseline_rmse(
            get_split(exact_gold, "train"), rows
        )


def test_backfill_overwrites_only_rows_from_same_model(spark, run, tmp_path):
    models = [load_model(spark, run.saved.uri), build_naive_model()]
    for model in (*models, models[0]):
        assert (
            backfill_forecasts(run.split, model, str(tmp_path)).count()
            == run.split.gold.count()
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2 * run.split.gold.count()


def test_backfill_does_not_shuffle_scored_rows(spark, run, tmp_path):
    with counted_rows(spark) as row_counts:
        backfill_forecasts(run.split, load_model(spark, run.saved.uri), str(tmp_path))
    assert (
        row_counts["written"] == run.split.gold.count() and row_counts["shuffled"] < 10
    )


def test_prediction_intervals_are_narrowest_with_90_percent_coverage(
    spark, data_dir, exact_gold
):
    intervals = table(queries.forecast_intervals(spark, data_dir, SMALL_MODEL_SETTINGS))
    latest_snapshot = exact_gold[
        exact_gold.effective_date == exact_gold.effective_date.max()
    ]
    assert_same_keys(intervals[intervals.row_role == "forecast"], latest_snapshot)
    assert_same_keys(
        intervals[intervals.row_role == "calibration"],
        get_split(exact_gold, "validation"),
    )
    for _, market in intervals.groupby(list(MARKET_KEYS)):
        abs_errors = sorted((market[PREDICTION_COLUMN] - market[LABEL]).dropna().abs())
        margin = abs_errors[math.ceil(9 * len(abs_errors) / 10) - 1]
        assert set(market.calibration_rows) == {len(abs_errors)}
        assert np.allclose(
            [
                market.upper_price - market[PREDICTION_COLUMN],
                market[PREDICTION_COLUMN] - market.lower_price,
            ],
            margin,
        )


def test_backtest_folds_have_no_label_leakage(spark, data_dir, exact_gold):
    usable = exact_gold.assign(
        label_date=exact_gold.groupby(
            list(SERIES_KEYS), dropna=False
        ).effective_date.shift(-1)
    )
    usable = usable[usable.split_name != "unused"]
    folds = table(
        queries.walk_forward_backtest(spark, data_dir, SMALL_MODEL_SETTINGS)
    ).groupby("fold")
    assert list(folds.groups) == [1, 2, 3]
    for fold_number, fold in folds:
        fold_start = usable.effective_date.max() - timedelta(27 - 7 * fold_number)
        train = usable[usable.label_date < fold_start]
        validation = usable[
            usable.effective_date.between(fold_start, fold_start + timedelta(6))
        ]
        assert_same_keys(fold, validation)
        fold_rmse = rmse(fold[PREDICTION_COLUMN], fold[LABEL])
        expected_metrics = [
            len(train),
            fold_rmse,
            rmse(validation.avg_price, validation[LABEL]),
        ]
        assert np.allclose(
            fold[["train_rows", "fold_rmse", "naive_rmse"]], expected_metrics
        )
        assert fold_rmse < compute_baseline_rmse(train, validation)


def test_backtest_skips_folds_with_insufficient_history(spark):
    observations = create_df(
        spark,
        [make_observation(str(i), i, 5 + i / 100) for i in range(22)],
        SILVER_SCHEMA,
    )
    folds = (
        run_walk_forward_backtest(
            build_gold_features(observations), ForecasterSettings(trees=1)
        )
        .groupBy("fold", "train_rows")
        .count()
    )
    assert folds.collect() == [(3, 12, 7)]


def test_tuning_registers_best_candidate(spark, gold, exact_gold, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    trials = table(tune(gold, registry, SMALL_MODEL_SETTINGS)).sort_values("candidate")
    assert list(zip(trials.max_depth, trials.learning_rate)) == [
        (3, 0.05),
        (3, 0.1),
        (6, 0.05),
        (6, 0.1),
    ]
    (best,) = trials[trials.is_best].itertuples()
    assert best.baseline_rmse == pytest.approx(
        compute_baseline_rmse(
            get_split(exact_gold, "train"), get_split(exact_gold, "validation")
        )
    )
    assert (
        best.rmse
        == trials.rmse.min()
        == registry.card(1)["metrics"]["rmse"]
        < best.baseline_rmse
    )


def test_prediction_tuning_and_volatility_queries_end_to_end(spark, tiny_dir):
    settings = ForecasterSettings(trees=1)
    gold = pd.DataFrame(run_reference_query(tiny_dir, "daily_features"))
    predictions = table(steps.predict(spark, tiny_dir, settings))
    assert_same_keys(predictions, gold)
    validation = predictions.merge(
        get_split(
            pd.DataFrame(run_reference_query(tiny_dir, "training_split")), "validation"
        )[KEY_COLUMNS]
    )
    validation_rmse = rmse(validation[PREDICTION_COLUMN], validation[LABEL])
    (tree,) = steps.fit_boosted_trees(spark, tiny_dir, settings).collect()
    assert tree.depth <= 6 and tree.rmse == pytest.approx(validation_rmse)

    trials = table(queries.tune_forecaster(spark, tiny_dir, settings)).set_index(
        "candidate"
    )
    assert trials.rmse[3] == pytest.approx(validation_rmse) and list(
        trials.rmse[trials.is_best]
    ) == [trials.rmse.min()]

    volatility = table(queries.volatility_forecast(spark, tiny_dir))
    assert_same_keys(
        volatility,
        gold[gold.effective_date > gold.effective_date.max() - timedelta(21)],
    )
    assert (
        np.isfinite(volatility.predicted_volatility).all()
        and volatility.predicted_volatility.min() >= 0
    )


def test_production_version_is_replaced_only_when_rmse_improves(spark, tiny_dir):
    decisions = queries.retrain_and_promote(
        spark, tiny_dir, ForecasterSettings(trees=1)
    ).collect()
    assert [row.version for row in decisions] == [1, 2, 3]
    assert decisions[0].train_rows < decisions[1].train_rows < decisions[2].train_rows
    production_version = None
    for row in decisions:
        assert row.production_version == production_version
        assert (row.decision == "promoted") == (
            production_version is None or row.rmse < row.production_rmse
        )
        production_version = (
            row.version if row.decision == "promoted" else production_version
        )
    assert [row.final_stage for row in decisions] == [
        "Production" if n == production_version else "Archived" for n in (1, 2, 3)
    ]


def test_retraining_replay_fits_concurrently_and_assigns_versions_by_date(
    spark, tiny_dir, monkeypatch
):
    barrier = threading.Barrier(3, timeout=120)

    def fit_after_barrier(*args):
        barrier.wait()
        return fit_forecaster(*args)

    monkeypatch.setattr(training, "fit_forecaster", fit_after_barrier)
    decisions = queries.retrain_and_promote(
        spark, tiny_dir, ForecasterSettings(trees=1, max_depth=1)
    )
    assert [row.version for row in decisions.orderBy("as_of_date").collect()] == [
        1,
        2,
        3,
    ]


def test_recent_prices_have_highest_feature_importance(spark, data_dir, run):
    ranked = table(
        queries.feature_importance(spark, data_dir, SMALL_MODEL_SETTINGS)
    ).sort_values("importance_rank")
    assert sorted(ranked.feature) == sorted(FEATURES) and list(
        ranked.importance_rank
    ) == list(range(1, 13))
    assert (
        ranked.feature.iloc[0] in ("avg_price", "moving_avg_7d")
        and ranked.importance.is_monotonic_decreasing
    )
    assert set(ranked.validation_rows) == {run.split.validation_rows}
    assert (
        np.allclose(ranked.importance, ranked.shuffled_rmse - ranked.base_rmse)
        and ranked.importance.iloc[0] > 0
    )


def test_permutation_importance_permutes_one_feature_across_all_rows(run, exact_gold):
    validation = run.split.validation.withColumn(LABEL, F.col("avg_price"))
    result = compute_permutation_importance(
        make_formula_model("avg_price"), validation, run.split.validation_rows
    )
    rmse_by_feature = {row.feature: row.shuffled_rmse for row in result.collect()}
    random_pair_rmse = math.sqrt(
        2 * get_split(exact_gold, "validation").avg_price.var()
    )
    assert rmse_by_feature.pop("avg_price") == pytest.approx(random_pair_rmse, rel=0.05)
    assert set(rmse_by_feature.values()) == {0.0}


def test_permutation_importance_avoids_per_row_array_construction(run):
    plan = get_physical_plan(
        compute_permutation_importance(
            run.pipeline, run.split.validation, run.split.validation_rows
        )
    )
    assert (
        "ArrowEvalPython" in plan
        and "lambdafunction" not in plan
        and "array_repeat" not in plan
    )


def test_base_value_and_contributions_sum_to_forecast(spark, data_dir, exact_gold):
    contributions = table(
        queries.forecast_explanations(spark, data_dir, SMALL_MODEL_SETTINGS)
    )
    totals = contributions.groupby(
        [*KEY_COLUMNS, "base_value", "predicted_price_next_day"],
        dropna=False,
        as_index=False,
    )
    totals = totals.contribution.agg(["sum", "count"])
    assert (
        len(totals)
        == (exact_gold.effective_date == exact_gold.effective_date.max()).sum()
    )
    assert set(totals["count"]) == {12} and totals.base_value.nunique() == 1
    assert np.allclose(
        totals.base_value + totals["sum"], totals.predicted_price_next_day
    )


def test_contributions_match_known_shapley_values(spark):
    model = make_formula_model(
        "1 + 2 * coalesce(avg_price, 0) + coalesce(volatility_7d, 0) * coalesce(lag_1d_price, 0)"
    )
    df = gold_rows(spark, {"avg_price": 5.0, "volatility_7d": 2.0, "lag_1d_price": 3.0})
    contributions = {
        row.feature: row.contribution for row in explain_forecasts(model, df).collect()
    }
    assert contributions == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {"avg_price": 10, "volatility_7d": 3, "lag_1d_price": 3}
    )


def test_market_models_beat_baseline(spark, data_dir, exact_gold):
    predictions = table(queries.market_forecasters(spark, data_dir))
    train = get_split(exact_gold, "train")
    assert_same_keys(predictions, get_split(exact_gold, "validation"))
    for market, market_rows in predictions.groupby(list(MARKET_KEYS)):
        assert set(market_rows.train_rows) == {
            len(train.groupby(list(MARKET_KEYS)).get_group(market))
        }
        assert np.allclose(
            market_rows.market_rmse,
            rmse(market_rows[PREDICTION_COLUMN], market_rows[LABEL]),
        )
        assert market_rows.market_rmse.max() < compute_baseline_rmse(train, market_rows)


def test_market_models_are_independent_and_small_markets_use_naive_forecast(
    spark, run, tmp_path
):
    train = run.split.train
    diesel_filter = "country_code = 'BR' AND fuel_type = 'DIESEL'"
    small_market = gold_rows(spark, *[{LABEL: 50.0}] * 9).select(*train.columns)
    MarketModels.fit(train.union(small_market), str(tmp_path / "all"))
    all_market_models = MarketModels.load(spark, str(tmp_path / "all"))
    diesel_model = MarketModels.fit(train.where(diesel_filter), str(tmp_path / "one"))
    validation = run.split.validation.where(diesel_filter)
    assert_same_rows(
        collect_rows(all_market_models.predict(validation)),
        collect_rows(diesel_model.predict(validation)),
    )
    assert all_market_models.predict(small_market).select(
        "train_rows", PREDICTION_COLUMN
    ).distinct().collect() == [(9, 1.0)]


def test_week_ahead_forecast_beats_baseline_without_leakage(
    spark, data_dir, exact_gold
):
    forecasts = table(queries.week_ahead_forecast(spark, data_dir))
    cutoff_date = exact_gold.effective_date.max() - timedelta(7)
    origins = exact_gold[
        exact_gold.effective_date.isin([cutoff_date, cutoff_date + timedelta(7)])
    ]
    for horizon in range(1, 8):
        assert_same_keys(forecasts[forecasts.horizon_days == horizon], origins)
    with_actuals = forecasts.merge(
        exact_gold.rename(columns={"effective_date": "prediction_for_date"}), "left"
    )
    assert np.allclose(
        with_actuals.actual_price, with_actuals.avg_price, equal_nan=True
    )
    history = exact_gold[exact_gold.effective_date <= cutoff_date]
    baseline_rmse = compute_baseline_rmse(
        history.assign(**{LABEL: history.avg_price}),
        forecasts.assign(**{LABEL: forecasts.actual_price}),
    )
    assert (
        rmse(forecasts[PREDICTION_COLUMN], forecasts.actual_price) < baseline_rmse / 2
    )

    future_factor = F.when(F.col("effective_date") > cutoff_date, 3).otherwise(1)
    perturbed = load(spark, data_dir, "observations").withColumn(
        "price", F.col("price") * future_factor
    )
    joined = forecasts.merge(
        table(outlook.forecast_week_ahead(build_gold_features(perturbed))),
        on=[*KEY_COLUMNS, "horizon_days"],
    )
    joined = joined[joined.effective_date == cutoff_date]
    assert np.allclose(joined.predicted_price_x, joined.predicted_price_y)


def test_volatility_forecast_beats_naive_baseline(spark, gold, exact_gold, tmp_path):
    forecasts = table(outlook.forecast_volatility(gold, str(tmp_path / "model")))
    labelled = exact_gold.assign(
        label=exact_gold.groupby(list(SERIES_KEYS), dropna=False).volatility_7d.shift(
            -7
        )
    )
    recent = labelled[
        labelled.effective_date > labelled.effective_date.max() - timedelta(21)
    ]
    assert_same_keys(forecasts, recent)
    with_actuals = forecasts.merge(recent, on=KEY_COLUMNS)
    assert np.allclose(
        with_actuals.future_volatility, with_actuals.label, equal_nan=True
    )
    assert forecasts.predicted_volatility.min() >= 0
    assert rmse(forecasts.predicted_volatility, forecasts.future_volatility) < rmse(
        forecasts.volatility_7d, forecasts.future_volatility
    )
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(
        outlook.with_volatility_inputs(gold)
    )
    joined = forecasts.merge(
        table(rescored.select(*KEY_COLUMNS, "predicted_volatility")), on=KEY_COLUMNS
    )
    assert np.allclose(joined.predicted_volatility_x, joined.predicted_volatility_y)
