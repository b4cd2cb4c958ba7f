"""Test nearest-neighbour search against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from fuelcast.llm import queries
from fuelcast.llm.kdtree import KdTree
from fuelcast.llm.neighbours import IndexSettings, ProjectionIndex, chi_square_quantile
from tests.helpers import create_df
from tests.llm.corpus import EMBEDDINGS_SCHEMA, read_table_rows, with_clashing_columns


def compute_recall(result_df, rows):
    """Return recall@10 after asserting that scores are exact distances in ascending order."""
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    result_rows = sorted(result_df.collect())
    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        distances = {
            other_id: math.dist(vectors[query_id], vector)
            for other_id, vector in vectors.items()
            if other_id != query_id
        }
        neighbours = [
            (row.score, row.vec_id) for row in result_rows if row.query_id == query_id
        ]
        assert [row.rank for row in result_rows if row.query_id == query_id] == list(
            range(1, 11)
        ) and neighbours == sorted(set(neighbours))
        assert [score for score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id in neighbours], abs=1e-12
        )
        expected_ids = sorted(
            distances, key=lambda other_id: (distances[other_id], other_id)
        )[:10]
        hits += [vec_id in expected_ids for _, vec_id in neighbours]
    return np.mean(hits)


def test_nearest_vectors_query_recall(spark, data_dir):
    assert (
        compute_recall(
            queries.nearest_vectors(spark, data_dir),
            read_table_rows(data_dir, "embeddings"),
        )
        >= 0.95
    )


def test_recall_on_clustered_data_with_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 3, (30, 32))[rng.integers(30, size=4500)] + rng.normal(
        size=(4500, 32)
    )
    vectors[::3] = vectors[0]
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    index = ProjectionIndex(
        embeddings_df, IndexSettings(sample_size=500, part_size=200, leaf_size=16)
    )
    result_df = index.search(embeddings_df.filter("vec_id % 100 = 0"))
    assert compute_recall(result_df, rows) >= 0.97
    assert [
        row.vec_id
        for row in result_df.filter("query_id = 300").orderBy("rank").collect()
    ] == list(range(0, 30, 3))


def test_batch_search_is_numerically_stable_far_from_origin(spark):
    offsets = np.random.default_rng(3).integers(12, size=(1500, 4))
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate((offsets + 1e9).tolist())
    ]
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    index = ProjectionIndex(
        embeddings_df, IndexSettings(confidence=1 - 1e-12, leaf_size=32)
    )
    neighbour_ids = [
        row.vec_id for row in sorted(index.search(embeddings_df, 3).collect())
    ]
    distances = np.square(offsets[:, None] - offsets).sum(axis=2) + np.diag(
        [math.inf] * len(offsets)
    )
    assert neighbour_ids == distances.argsort(kind="stable")[:, :3].ravel().tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    cases = [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 2)] + [
        (None, [1.0, 1.0])
    ]
    cases += (
        [(0, [1.0, 1.0])] * 2
        + [(5, [1.0, 2.0]), (3, [2.0, 1.0]), (100, [1.0, 1.0, 1.0])]
        + [(7, [4.0, 5.0])] * 2
    )
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in cases]
    embeddings_df = with_clashing_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), "projection", "cell", "query"
    )
    result_df = ProjectionIndex(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 7, 5.0),
        (0, 4, 7, 5.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    query_df = create_df(spark, [{"vec_id": 0, "embedding": [1.0]}], EMBEDDINGS_SCHEMA)
    assert (
        ProjectionIndex(create_df(spark, [], EMBEDDINGS_SCHEMA))
        .search(query_df)
        .collect()
        == []
    )


def test_kdtree_leaves_are_ordered_by_valid_distance_lower_bounds():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 4))
    query_point = rng.normal(size=4)
    tree = KdTree(points, 50)
    bounds, leaves = map(np.array, zip(*tree.nearest_leaves(query_point)))
    assert (
        sorted(leaves) == list(range(64))
        and (np.diff(bounds) >= 0).all()
        and bounds[1] > 0
    )
    assert (
        np.square(points - query_point).sum(axis=1)
        >= bounds[np.argsort(leaves)][tree.locate(points)]
    ).all()


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(2, 0.95), (6, 0.5), (12, 0.99)]]
    assert actual == pytest.approx([5.991, 5.348, 26.217], abs=1e-3)
