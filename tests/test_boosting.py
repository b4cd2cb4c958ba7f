"""Tests that sparse training yields the same trees as dense Spark ML, at a cost independent of category count."""

import gc
import random
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from fuelcast.forecasting import boosting
from fuelcast.forecasting.encoding import INPUT_VECTOR, Encoding
from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    Forecaster,
    ForecasterSettings,
    fit_forecaster,
    predict,
)
from fuelcast.forecasting.registry import ModelRegistry
from fuelcast.forecasting.split import split_by_time
from fuelcast.forecasting.training import evaluate, tune
from fuelcast.schemas import GOLD_SCHEMA, LABEL, NUMERIC_FEATURES
from fuelcast.sources.tables import overwrite_and_reload
from tests.helpers import counted_rows, day, create_df, collect_rows, session_settings

NO_SUBSAMPLING_SETTINGS = ForecasterSettings(
    trees=4, max_depth=4, row_share=1.0, feature_share=1.0
)
NUM_ROWS = 1500


@pytest.fixture(scope="module")
def train(spark):
    rng, rows = random.Random(1), []
    cell_effects = {f"cell{i}": rng.gauss(0, 1) ** 3 for i in range(40)}
    brand_effects = {"solar": 0, "lunar": 2, "polar": -1, None: 1}
    for i in range(NUM_ROWS):
        row = {name: rng.randrange(20) for name in NUMERIC_FEATURES}
        row |= {
            "geohash": rng.choice([*cell_effects]),
            "brand": rng.choice([*brand_effects]),
            "fuel_type": rng.choice("ab"),
        }
        price_change = (
            cell_effects[row["geohash"]]
            + brand_effects[row["brand"]]
            + row["lag_1d_price"] / 4
            + rng.random()
        )
        rows.append(
            row | {"effective_date": day(i), LABEL: row["avg_price"] + price_change}
        )
    return create_df(spark, rows, GOLD_SCHEMA)


def predictions(df, first_model, second_model):
    scored_rows = collect_rows(
        predict(second_model, predict(first_model, df, "one"), "other")
    )
    return [row["one"] for row in scored_rows], [row["other"] for row in scored_rows]


def test_trees_match_spark_ml_without_subsampling(train):
    model = fit_forecaster(train, NUM_ROWS, NO_SUBSAMPLING_SETTINGS)
    labeled_df = model.encoding.with_vector(train).withColumn(
        "label", F.col(LABEL) - F.col("avg_price")
    )
    dense_gbt = GBTRegressor(
        featuresCol=INPUT_VECTOR,
        predictionCol="predicted_change",
        maxIter=4,
        maxDepth=4,
    )
    actual, expected = predictions(
        train,
        model,
        Forecaster(model.encoding, dense_gbt.setStepSize(0.05).fit(labeled_df)),
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_finds_the_predictive_one_hot_feature_among_100k(spark):
    numeric_exprs = [f"1D AS {name}" for name in NUMERIC_FEATURES]
    series_key_exprs = [
        "'x' AS country_code",
        "'x' AS fuel_type",
        "'x' AS brand",
        "string(id) AS geohash",
    ]
    label_expr = f"if(id = 54321, 9D, 1D) AS {LABEL}"
    df = spark.range(100_000).selectExpr(
        "DATE '2026-04-01' AS effective_date",
        *series_key_exprs,
        *numeric_exprs,
        label_expr,
    )
    model = fit_forecaster(df, 100_000, replace(NO_SUBSAMPLING_SETTINGS, trees=1))
    assert model.trees.numFeatures == 100_011
    assert predict(model, df).filter(F.col(PREDICTION_COLUMN) != F.col(LABEL)).isEmpty()


def test_tasks_blocks_and_checkpoints_do_not_change_the_trees(
    spark, train, monkeypatch
):
    settings = ForecasterSettings(trees=5)
    baseline_model = fit_forecaster(train, NUM_ROWS, settings)
    for name, value in {
        "_FEWEST_TASK_ROWS": 200,
        "_TASKS_MERGED_AT_ONCE": 3,
        "_TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "12"}
    ):
        multi_task_model = fit_forecaster(
            train, NUM_ROWS, settings, baseline_model.encoding
        )
    expected, actual = predictions(train, baseline_model, multi_task_model)
    assert expected == actual


def test_training_truncates_lineage_and_freezes_worker_imports_for_gc(
    train, monkeypatch
):
    original_summed = boosting._summed
    original_task_sums = boosting.task_sums
    lineages = []

    def summed_spy(blocks, level):
        lineages.append(blocks.toDebugString())
        return original_summed(blocks, level)

    def task_sums_with_gc_check(blocks, level):
        sums = original_task_sums(blocks, level)
        if gc.get_freeze_count() < 10_000:
            raise RuntimeError("The worker's imports are not frozen.")
        return sums

    monkeypatch.setattr(boosting, "_summed", summed_spy)
    monkeypatch.setattr(boosting, "task_sums", task_sums_with_gc_check)
    fit_forecaster(train, NUM_ROWS, ForecasterSettings(trees=2, max_depth=2))
    assert len(lineages) == 4 and not any(
        b"ShuffledRowRDD" in lineage for lineage in lineages[1:]
    )


def test_bins_at_most_half_of_the_rows_below_the_root(train, monkeypatch):
    original_summed = boosting._summed
    binned_counts = []

    def summed_spy(blocks, level):
        sums = original_summed(blocks, level)
        binned_counts.append(sums.by_bin[0, :, 0].sum())
        return sums

    monkeypatch.setattr(boosting, "_summed", summed_spy)
    fit_forecaster(train, NUM_ROWS, replace(NO_SUBSAMPLING_SETTINGS, trees=1))
    assert (
        len(binned_counts) == 4
        and binned_counts[0] == NUM_ROWS
        and max(binned_counts[1:]) <= NUM_ROWS / 2
    )


def test_tuning_bins_rows_once_and_matches_rmse_of_separate_fits(
    spark, train, tmp_path
):
    settings = ForecasterSettings(trees=3, max_depth=2)
    split = split_by_time(train)
    with mock.patch.object(boosting, "_blocks", wraps=boosting._blocks) as blocks_spy:
        trials = tune(
            train, ModelRegistry(spark, str(tmp_path)), settings, depths=[2]
        ).collect()
    assert blocks_spy.call_count == 1 and len(trials) == 2
    for trial in trials:
        reference_model = fit_forecaster(
            split.train,
            split.train_rows,
            replace(settings, learning_rate=trial.learning_rate),
        )
        assert trial.rmse == pytest.approx(
            evaluate(reference_model, split.validation)["rmse"], abs=1e-12
        )


def test_fit_scans_once_for_statistics_and_once_for_binning(spark, train, tmp_path):
    stored_df = overwrite_and_reload(train, str(tmp_path))
    encoding = Encoding.learn(stored_df)
    with counted_rows(spark) as row_counts:
        fit_forecaster(
            stored_df, NUM_ROWS, ForecasterSettings(trees=1, max_depth=1), encoding
        )
    assert row_counts["read"] // NUM_ROWS == 2
