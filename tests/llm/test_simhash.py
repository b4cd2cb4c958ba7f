"""Tests SimHash against a bitwise reference implementation and brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from fuelcast.llm import queries
from fuelcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    find_connected_components,
    generate_text,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_hamming_distances(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints ^ fingerprints[:, None])


def test_fingerprints_and_groups_match_reference(spark, tmp_path):
    rng = random.Random(1)
    originals = [generate_text(rng, 250) for _ in range(12)]
    edited = [
        f"{text} {generate_text(rng, rng.randint(0, 6))}"
        for text in originals
        for _ in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *edited,
        originals[0].upper().replace(" ", "\n "),
        generate_text(rng, 40_000),
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    fingerprints = [reference_simhash(text) for text in texts]
    assert {1, 2, 3, 4} <= set(compute_hamming_distances(fingerprints).ravel().tolist())
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{value:016x}", "component_id": component_id}
        for doc_id, value, component_id in zip(
            ids,
            fingerprints,
            find_connected_components(
                ids, compute_hamming_distances(fingerprints) <= 3
            ),
        )
    ]
    data_dir = write_documents_dir(
        tmp_path, [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]
    )
    assert_same_rows(collect_rows(queries.simhash_groups(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("distance", "held"),
    [(0, 50), (1, 10**6), (2, 500), (3, 10**6), (3, 9000), (4, 10**6)],
)
def test_connected_components_match_brute_force(spark, distance, held):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    dense_cluster = [flip_random_bits(seeds[2], rng.randint(1, 4)) for _ in range(300)]
    fingerprints = sorted(
        {
            *seeds,
            *dense_cluster,
            *(flip_random_bits(seed, i % 6) for i, seed in enumerate(seeds)),
        }
    )
    node_index = {
        node: i
        for i, node in enumerate(
            np.array(fingerprints, np.uint64).view(np.int64).tolist()
        )
    }
    nodes = create_df(spark, [{"node": node} for node in node_index] * 2, "node long")
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in link_fingerprints(
        nodes, SimHashSettings(max_distance=distance, cell_variants=held)
    ).collect():
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = True
    indices = range(len(fingerprints))
    assert find_connected_components(indices, adjacency) == find_connected_components(
        indices, compute_hamming_distances(fingerprints) <= distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected = [
        (1, "said three times"),
        (1, "another text, same id"),
        (2, None),
        (4, "a b c d"),
        (None, "only nulls"),
    ]
    duplicates = [
        expected[0],
        expected[0],
        expected[4],
        (3, " "),
        (5, "A  B C D"),
        (None, "a b c d"),
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in duplicates + expected
            ],
        )
    )
    rows = collect_rows(drop_near_duplicates(docs))
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert list(rows[0]) == docs.columns
    assert_clashing_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
