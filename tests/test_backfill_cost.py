"""Tests that building features and fitting a model minimize shuffles and scans without changing the results."""

import math
import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fuelcast.forecasting import boosting
from fuelcast.forecasting.encoding import Encoding
from fuelcast.forecasting.inputs import materialize_gold_from_dir
from fuelcast.forecasting.model import ForecasterSettings, fit_forecaster
from fuelcast.operators.features import build_gold_features
from fuelcast.operators.ordering import get_nth_row
from fuelcast.operators.skew import HOT_ROWS_SETTING
from fuelcast.schemas import GOLD_SCHEMA, LABEL, NUMERIC_FEATURES, SILVER_SCHEMA
from fuelcast.sources.tables import overwrite_and_reload
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    counted_rows,
    day,
    create_df,
    make_observation,
    get_physical_plan,
    collect_rows,
    session_settings,
)

NUM_ROWS = 6000
SETTINGS = ForecasterSettings(trees=2, max_depth=3)


def train_rows(spark, path, cells=40, lags=(1, 2, 4, 8)):
    rng, rows = random.Random(1), []
    for i in range(NUM_ROWS):
        row = {name: rng.randrange(20) for name in NUMERIC_FEATURES} | {
            "effective_date": day(i)
        }
        row |= {
            "geohash": f"cell{i % cells}",
            "brand": rng.choice("abc"),
            "lag_1d_price": lags[i % 4],
        }
        price_change = 9 * (i % cells == 17) + 3 * (i % 4 == 1) + rng.random()
        rows.append(row | {LABEL: row["avg_price"] + price_change})
    return overwrite_and_reload(create_df(spark, rows, GOLD_SCHEMA), str(path))


def nodes(model):
    return model.trees.toDebugString.splitlines()[1:]


def test_materializing_gold_shuffles_each_observation_once(spark, tmp_path):
    add_parquet_file(
        tmp_path, "observations", [make_observation(str(i), i) for i in range(200)]
    )
    with counted_rows(spark) as row_counts:
        materialize_gold_from_dir(spark, str(tmp_path))
    assert row_counts["written"] == 200 and row_counts["shuffled"] // 200 == 1


@pytest.mark.parametrize(("hot_rows", "shuffles"), [("100000", 1), ("100", 4)])
def test_preaggregates_only_hot_series_without_changing_gold(spark, hot_rows, shuffles):
    rng, rows = random.Random(1), []
    for i in range(400):
        edge_case_values = {
            "brand": rng.choice(["", "x", None]),
            "latitude": rng.choice([1.0, 99.0, math.nan, None]),
        }
        overrides = {"station_id": rng.choice(["a", "b", "c", None])} | (
            edge_case_values if i % 2 else {}
        )
        rows.append(
            make_observation(str(i), rng.randrange(45), 5 + rng.random(), **overrides)
        )
    observations = create_df(spark, rows + rows[:50], SILVER_SCHEMA)
    with session_settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        gold = build_gold_features(observations, stored=True)
    assert len(re.findall(r"\bExchange ", get_physical_plan(gold))) == shuffles
    assert_same_rows(
        collect_rows(gold), collect_rows(build_gold_features(observations)), 1e-12
    )


def test_empty_input_returns_no_gold_rows(spark):
    assert (
        build_gold_features(create_df(spark, [], SILVER_SCHEMA), stored=True).collect()
        == []
    )


def test_get_nth_row_finds_rows_across_partitions(spark):
    df = spark.range(20).selectExpr("nullif(id * 7 % 10, 9) AS value")
    expected = [*sorted([*range(9)] * 2), None, None]
    order = [F.asc_nulls_last("value")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for row_number in (1, 4, 5, 11, 18, 20):
            assert get_nth_row(df, order, row_number).asDict() == {
                "value": expected[row_number - 1]
            }
        with pytest.raises(IndexError):
            get_nth_row(df, order, 21)


@pytest.mark.parametrize(
    ("lags", "scans"), [((1, 2, 4, 8), 4), ((1, None, math.nan, 8), 5)]
)
def test_medians_and_bins_share_histograms_unless_values_are_imputed(
    spark, tmp_path, lags, scans
):
    train = train_rows(spark, tmp_path, lags=lags)
    with counted_rows(spark) as row_counts:
        model = fit_forecaster(train, NUM_ROWS, SETTINGS)
    assert row_counts["read"] // NUM_ROWS == scans
    reference_model = fit_forecaster(train, NUM_ROWS, SETTINGS, Encoding.learn(train))
    assert model.encoding.fills == reference_model.encoding.fills and nodes(
        model
    ) == nodes(reference_model)


@pytest.mark.parametrize(("cells", "scans"), [(40, 2), (1, 3)])
def test_samples_for_range_partitioning_only_when_geohashes_are_skewed(
    spark, tmp_path, monkeypatch, cells, scans
):
    train = train_rows(spark, tmp_path, cells)
    single_task_model = fit_forecaster(train, NUM_ROWS, SETTINGS)
    monkeypatch.setattr(boosting, "_MOST_TASK_ROWS", NUM_ROWS // 4)
    with mock.patch.object(
        boosting, "_summed", wraps=boosting._summed
    ) as summed_spy, counted_rows(spark) as row_counts:
        multi_task_model = fit_forecaster(
            train, NUM_ROWS, SETTINGS, single_task_model.encoding
        )
    block_sizes = (
        summed_spy.call_args_list[0]
        .args[0]
        .map(lambda block: len(block.keys))
        .collect()
    )
    assert (
        row_counts["read"] // NUM_ROWS == scans
        and len(block_sizes) == 4
        and max(block_sizes) < NUM_ROWS / 3
    )
    assert nodes(multi_task_model) == nodes(single_task_model)
