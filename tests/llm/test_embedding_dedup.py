"""Test forest-based embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from fuelcast.llm import queries
from fuelcast.llm.direction_codes import encode_directions, may_have_neighbour
from fuelcast.llm.embedding_dedup import ForestSettings, group_similar_vectors
from fuelcast.llm.groups import find_local_roots
from fuelcast.llm.vectors import l2_normalize
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    counted_rows,
    create_df,
    collect_rows,
    session_settings,
)
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    read_table_rows,
    with_clashing_columns,
)


def result_row(vec_id, links, least):
    return {
        "vec_id": vec_id,
        "n_links": links,
        "component_id": least,
        "kept": vec_id == least,
    }


def brute_force_dedup(rows):
    ids = [row["vec_id"] for row in rows]
    labels = np.array([row["label"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels == labels[:, None])
    return list(
        map(
            result_row,
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            find_connected_components(ids, adjacency),
        )
    )


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_pairs_chains_duplicates_and_clusters_match_brute_force(spark, plans):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(900, 24))
    near_duplicates = background[:200] * 3 + rng.normal(0, 0.55, (200, 24))
    chain = [
        background[300] * math.cos(step / 8) + background[302] * math.sin(step / 8)
        for step in range(12)
    ]
    cluster = background[400] + rng.normal(0, 0.13, (500, 24))
    vectors = np.vstack(
        [
            background,
            near_duplicates,
            np.repeat(chain, 2, axis=0),
            cluster,
            [cluster[0]] * 60,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        {"vec_id": ids[n], "embedding": vector, "label": n % 2}
        for n, vector in enumerate(vectors.tolist())
    ]
    settings = ForestSettings(trees=12, leaf_size=40, tile_size=90)
    with session_settings(spark, plans):
        assert_same_rows(
            collect_rows(
                group_similar_vectors(
                    create_df(spark, rows, EMBEDDINGS_SCHEMA), settings
                )
            ),
            brute_force_dedup(rows),
        )


def test_dense_cluster_has_exact_link_counts_without_per_tile_shuffle(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=24)
    offset = rng.normal(0, 0.12, 24)
    clusters = [(centre, 0.002, 3000), (centre + offset, 0.002, 8), (centre, 0.16, 6)]
    vectors = np.vstack(
        [mean + rng.normal(0, stddev, (count, 24)) for mean, stddev, count in clusters]
    ).tolist()
    rows = [
        {"vec_id": n, "embedding": vector, "label": 0}
        for n, vector in enumerate(vectors + vectors[:5])
    ]
    with counted_rows(spark) as counts:
        settings = ForestSettings(trees=6, leaf_size=20, tile_size=20)
        actual = collect_rows(
            group_similar_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA), settings)
        )
    assert_same_rows(actual, brute_force_dedup(rows))
    # A tiled comparison of the cluster would replicate each vector to 150 tiles per tree.
    assert counts["shuffled"] < 50 * len(rows)


def test_embedding_groups_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_dedup(read_table_rows(tiny_dir, "embeddings"))
    assert_same_rows(collect_rows(queries.embedding_groups(spark, tiny_dir)), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = (
        [(vector, 0) for vector in invalid_vectors]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0], 1), ([1.0, 1.0, 0.0], 0)]
    )
    cases = [
        (100 + n, vector, label, 0, 100 + n)
        for n, (vector, label) in enumerate(singletons)
    ]
    cases += [
        (vec_id, [scale, scale], 0, 3, 7)
        for vec_id, scale in [(7, 1.0), (7, 1.0), (8, 1e200), (None, 1e-200)]
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, vector, label, _, _ in cases
    ]
    expected = [
        result_row(vec_id, links, component_id)
        for vec_id, _, _, links, component_id in cases
    ]
    embeddings_df = with_clashing_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), "branch", "kept"
    )
    assert_same_rows(collect_rows(group_similar_vectors(embeddings_df)), expected)


def test_handles_empty_input(spark):
    assert group_similar_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 33, 64, 768])
def test_direction_codes_never_prune_pairs_at_distance_threshold(length):
    rng = np.random.default_rng(length)
    for vector in rng.standard_cauchy((300, length)):
        pair = l2_normalize(
            l2_normalize(vector[None])
            + rng.normal(0, 0.2 * rng.random() / math.sqrt(length), (2, length))
        )
        assert may_have_neighbour(encode_directions(pair), math.dist(*pair)).all()


def test_direction_codes_prune_dissimilar_vectors():
    codes = encode_directions(np.random.default_rng(3).normal(size=(500, 64)))
    assert len(codes[0].as_py()) == 33 and not may_have_neighbour(codes, 0.2).any()


@pytest.mark.parametrize("links", [0, 60, 150, 900])
def test_local_roots_match_connected_components(links):
    left, right = np.random.default_rng(links).integers(200, size=(2, links))
    adjacency = np.zeros((200, 200), bool)
    adjacency[left, right] = adjacency[right, left] = True
    assert find_local_roots(200, left, right).tolist() == find_connected_components(
        range(200), adjacency
    )
