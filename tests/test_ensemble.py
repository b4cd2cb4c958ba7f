"""Tests that batch scoring matches Spark ML's prediction for each feature vector."""

import math
import random

import pytest

from fuelcast.forecasting.model import (
    PREDICTION_COLUMN,
    ForecasterSettings,
    fit_forecaster,
    predict,
)
from fuelcast.schemas import GOLD_SCHEMA, LABEL, NUMERIC_FEATURES, SERIES_KEYS
from tests.helpers import day, create_df, get_physical_plan

CATEGORY_EFFECTS = {"": 3, "são": -2, "b'": 1, "x": 0, None: 0}


def gold_rows(spark, categories, lag_values):
    rng, rows = random.Random(1), []
    for i in range(600):
        row = {name: rng.choice(categories) for name in SERIES_KEYS} | {
            name: rng.randrange(9) for name in NUMERIC_FEATURES
        }
        price_change = (
            sum(CATEGORY_EFFECTS.get(row[name], 0) for name in SERIES_KEYS)
            + row["is_weekend"] / 2
        )
        row |= {
            "effective_date": day(i),
            "lag_1d_price": (lag := rng.choice(lag_values)),
        }
        rows.append(row | {LABEL: row["avg_price"] + price_change + 4 * (lag == 2)})
    return create_df(spark, rows, GOLD_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_forecaster(
        gold_rows(spark, [*CATEGORY_EFFECTS], [1, 2, 3]),
        600,
        ForecasterSettings(trees=2),
    )


def test_predictions_match_spark_ml_including_edge_cases(spark, model):
    df = gold_rows(
        spark,
        [*CATEGORY_EFFECTS, "unseen"],
        [1, 1.5, 2, 2.5, None, math.nan, math.inf, -math.inf],
    )
    scored_rows = model.trees.transform(
        model.encoding.with_vector(predict(model, df))
    ).collect()
    expected = [row.avg_price + row.predicted_change for row in scored_rows]
    assert len(scored_rows) == 600 and [
        row[PREDICTION_COLUMN] for row in scored_rows
    ] == pytest.approx(expected, abs=1e-12)


def test_scoring_twice_uses_one_arrow_eval_and_no_join(spark, model):
    plan = get_physical_plan(
        predict(model, predict(model, gold_rows(spark, ["x"], [1]), "one"), "other")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
