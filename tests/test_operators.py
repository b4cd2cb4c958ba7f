"""Test the general-purpose operators against brute-force Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.functions.geo import EARTH_RADIUS_M
from fuelcast.operators.components import connected_components
from fuelcast.operators.joins import fits_broadcast, lookup_join
from fuelcast.operators.ordering import (
    OrderedGroups,
    lead,
    group_min,
    row_number,
    lag,
    running_max,
    running_sum,
)
from fuelcast.operators.proximity import find_neighbourhoods
from fuelcast.operators.quantiles import median, quantile, rank_distinct_values
from fuelcast.operators.ridge import fit_ridge
from fuelcast.operators.skew import HOT_ROWS_SETTING, detect_hot_keys
from fuelcast.operators.smoothing import with_ewma
from fuelcast.workspace import make_unique_path, get_shared_dir
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    counted_rows,
    create_df,
    collect_rows,
    session_settings,
)

KEYED_SCHEMA = "key string, place long, value long"


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def both_plans(request, spark):
    with session_settings(spark, request.param):
        yield


def generate_skewed_rows(num_rows=600):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", None, f"k{n // 4}"]),
            "place": n,
            "value": rng.choice([None, *range(-9, 30)]),
        }
        for n in range(num_rows)
    ]
    return rng.sample(rows, num_rows)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["place"]):
        groups[row["key"]].append(row)
    return groups


def test_ordered_groups_window_functions_match_reference(spark, both_plans):
    rows, expected = generate_skewed_rows(), []
    for group in group_by_key(rows).values():
        values = [row["value"] for row in group]
        cumulative_sums = list(accumulate(value or 0 for value in values))
        for index, row in enumerate(group):
            window_values = {
                "rank": index + 1,
                "before": [None, *values][index],
                "after": [*values, None][index + 1],
                "so_far": cumulative_sums[index],
                "peak": max(
                    (value for value in values[: index + 1] if value is not None),
                    default=None,
                ),
                "least": min(
                    (value for value in values if value is not None), default=None
                ),
            }
            expected.append(row | window_values)
    result = OrderedGroups.of(create_df(spark, rows, KEYED_SCHEMA), ["key"], ["place"])
    result = result.add(rank=row_number(), before=lag("value"), after=lead("value"))
    result = result.add(
        so_far=running_sum("value"), peak=running_max("value"), least=group_min("value")
    )
    assert_same_rows(collect_rows(result.rows()), expected)


def test_hot_key_is_detected_and_split_into_slices(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id div 50) AS key", "id AS place"
    )
    assert df.filter(detect_hot_keys(df, ["key"])).select(
        "key"
    ).distinct().collect() == [(-1,)]
    assert detect_hot_keys(df.filter("key >= 0"), ["key"]) is None
    slice_counts_df = (
        OrderedGroups.of(df, ["key"], ["place"]).sliced.groupBy("_slice").count()
    )
    assert max(size for _, size in slice_counts_df.collect()) < 300_000 / 4


def test_hot_and_non_hot_keys_take_one_scan_each_after_sampling(spark, tmp_path):
    path, num_rows = str(tmp_path / "rows"), 90_000
    spark.range(num_rows).selectExpr(
        "if(id % 10 = 0, -1, id div 50) AS key", "id AS place"
    ).write.parquet(path)
    with session_settings(spark, {HOT_ROWS_SETTING: "2000"}), counted_rows(
        spark
    ) as metrics:
        groups = OrderedGroups.of(spark.read.parquet(path), ["key"], ["place"])
        assert (
            groups.add(rank=row_number()).rows().agg(F.max("rank")).first()[0]
            == num_rows // 10
        )
    # The bound also allows for two reads of the materialized slices (10% of the table).
    assert groups.sliced is not None and metrics["read"] < 3.5 * num_rows


def test_detects_all_oversized_groups_as_hot_regardless_of_top_k_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("fuelcast.operators.skew._LARGEST_GROUPS", 2)
    df = spark.range(1_500_000).selectExpr("id % 6 AS key")
    assert df.filter(~detect_hot_keys(df, ["key"])).isEmpty()


def test_quantiles_are_exact(spark, both_plans):
    rows = generate_skewed_rows() + [
        {"key": "hundred", "place": n, "value": n} for n in range(1, 101)
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        if values := sorted(row["value"] for row in group if row["value"] is not None):
            p07 = values[math.ceil(7 * len(values) / 100) - 1]
            expected.append(
                {"key": key, "middle": float(statistics.median(values)), "low": p07}
            )
    ranked_df = rank_distinct_values(
        create_df(spark, rows, KEYED_SCHEMA), ["key"], "value"
    )
    result_df = ranked_df.groupBy("key").agg(
        median("value").alias("middle"), quantile("value", 0.07).alias("low")
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_is_null_safe_and_does_not_duplicate_rows(spark, both_plans, how):
    rows = generate_skewed_rows()
    notes = {None: "no key", "k3": "three", "unused": "x"}
    lookup_df = create_df(
        spark,
        [{"key": key, "note": note} for key, note in notes.items()],
        "key string, note string",
    )
    expected = {
        "left": [row | {"note": notes.get(row["key"])} for row in rows],
        "inner": [
            row | {"note": notes[row["key"]]} for row in rows if row["key"] in notes
        ],
        "left_anti": [row for row in rows if row["key"] not in notes],
    }
    assert_same_rows(
        collect_rows(
            lookup_join(create_df(spark, rows, KEYED_SCHEMA), lookup_df, ["key"], how)
        ),
        expected[how],
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 1000000) AS text")
    )


@pytest.mark.parametrize("ordered_passes", [0, 2])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, ordered_passes
):
    chain = random.Random(2).sample(range(500), 500)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("b", 0, leaf) for leaf in range(1, 300)
    ]
    rows = [{"graph": graph, "node": src, "other": dst} for graph, src, dst in edges]
    edges_df = create_df(spark, rows, "graph string, node long, other long")
    nodes_df = create_df(
        spark,
        [{"graph": graph, "node": n} for graph in "ab" for n in range(501)],
        "graph string, node long",
    )
    components_df = connected_components(nodes_df, edges_df, ["graph"], ordered_passes)
    members_df = components_df.groupBy("graph", "component").agg(F.collect_set("node"))
    actual = sorted(
        (graph, sorted(members)) for graph, _, members in members_df.collect()
    )
    singletons = [("b", [n]) for n in range(300, 501)]
    assert actual == [
        ("a", list(range(500))),
        ("a", [500]),
        ("b", list(range(300))),
        *singletons,
    ]


def test_dense_cluster_is_covered_by_blocks_instead_of_pairs(spark):
    coordinate_exprs = [
        "10 + rand(1) / 500 AS latitude",
        "20 + rand(2) / 500 AS longitude",
    ]
    points_df = spark.range(3000).selectExpr("'k' AS key", "id", *coordinate_exprs)
    cover_df = find_neighbourhoods(
        points_df, points_df, ["key"], "id", radius_m=2000
    ).cover
    assert cover_df.count() <= 8 * 3000
    neighbour_counts_df = cover_df.groupBy("latitude", "longitude").agg(
        F.sum("block_points").alias("points")
    )
    assert neighbour_counts_df.groupBy("points").count().collect() == [(3000, 3000)]


def test_cover_size_scales_with_boundary_when_cluster_exceeds_radius(spark):
    def count_cover_rows_and_pairs(num_stations):
        coords = np.random.default_rng(num_stations).uniform(
            (-20, -45), (-19.91, -44.904), (num_stations, 2)
        )
        latitude, longitude = np.radians(coords).T
        unit_vectors = np.c_[
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
        chord = 2 * math.sin(3000 / EARTH_RADIUS_M / 2)
        neighbour_counts = [
            int((np.linalg.norm(unit_vectors - point, axis=1) <= chord).sum())
            for point in unit_vectors
        ]
        rows = [
            {"key": "k", "id": n, "latitude": lat, "longitude": lon}
            for n, (lat, lon) in enumerate(coords.tolist())
        ]
        stations_df = create_df(
            spark, rows, "key string, id long, latitude double, longitude double"
        )
        cover_df = find_neighbourhoods(
            stations_df, stations_df, ["key"], "id", radius_m=3000
        ).cover
        actual = (
            cover_df.groupBy("latitude")
            .agg(F.sum("block_points"), F.count("*"))
            .collect()
        )
        assert {lat: num_points for lat, num_points, _ in actual} == dict(
            zip(coords[:, 0], neighbour_counts)
        )
        return sum(num_blocks for _, _, num_blocks in actual), sum(neighbour_counts)

    (small_cover_size, _), (large_cover_size, num_pairs) = count_cover_rows_and_pairs(
        4000
    ), count_cover_rows_and_pairs(16_000)
    # 4x the stations gives 16x the pairs, but only 2x the blocks along each station's search boundary.
    assert large_cover_size < 10 * small_cover_size and large_cover_size < num_pairs / 8


@pytest.mark.parametrize("weight", [0.06, 0.25, 0.9])
def test_ewma_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(3)
    values = [None, None] + [
        None if rng.random() < 0.02 else rng.uniform(1, 9) for _ in range(12_000)
    ]
    expected, level = [], None
    for value in values:
        if value is not None:
            level = value if level is None else weight * value + (1 - weight) * level
        expected.append(level)
    rows = [
        {"key": "k", "place": index, "value": value}
        for index, value in enumerate(values)
    ]
    df = create_df(spark, rows, "key string, place long, value double")
    result_df = with_ewma(df, ["key"], "place", "value", weight, "level").orderBy(
        "place"
    )
    levels = [row.level for row in result_df.collect()]
    assert levels[:2] == [None, None] and levels[2:] == pytest.approx(
        expected[2:], rel=1e-11
    )


def test_unregularized_ridge_matches_least_squares_per_group(spark):
    rng = np.random.default_rng(4)
    samples = {
        key: rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + 5 for key in "ab"
    }
    rows = [
        {"key": key, "u": u, "v": v, "y": y}
        for key, sample in samples.items()
        for u, v, y in sample.tolist()
    ]
    df = create_df(spark, rows, "key string, u double, v double, y double")
    for fit in fit_ridge(df, ["key"], ["u", "v", "7"], "y", prior_rows=0.0).collect():
        sample = samples[fit.key]
        expected = np.linalg.lstsq(np.c_[np.ones(200), sample[:, :2]], sample[:, 2])[0]
        assert [fit.intercept + 7 * fit.weights[2], *fit.weights[:2]] == pytest.approx(
            expected, abs=1e-5
        )


def test_scratch_space_requires_shared_directory_on_cluster():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert make_unique_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(ConfigurationError):
        get_shared_dir(mock_cluster_session({}))
