"""Test that source mixing meets its targets, matches its plan and is independent of partitioning."""

import random
from collections import Counter, defaultdict

import pytest

from fuelcast.llm import queries
from fuelcast.llm.mixing import (
    MixSettings,
    build_mix,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    generate_text,
    with_clashing_columns,
)

SOURCES = ["", "B", "a", "hot", "é", "～", "🙂", None]


def generate_corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(600)),
    ]
    return [
        {"doc_id": n, "text": text, "source": rng.choice(SOURCES + ["hot"] * 3)}
        for n, text in enumerate(texts)
    ]


def compute_redistributed_targets(sizes):
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(SOURCES)}
    capped = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: weight * words_per_weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in sizes
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, tmp_path):
    rows = generate_corpus()
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in rows
    }
    rows_by_source = defaultdict(list)
    for row in collect_rows(
        queries.source_mix(spark, write_documents_dir(tmp_path, rows))
    ):
        assert row["size"] == word_counts.pop(row["doc_id"])
        rows_by_source[row["source"]].append(row)
    assert not word_counts

    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in source_rows
            if row["size"]
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = create_documents_df(spark, generate_corpus())
    weighting = weight_round_robin([5, 2, 1])
    planned_copies = {
        row["doc_id"]: row["copies"]
        for row in collect_rows(plan_mix(docs_df, weighting))
        if row["copies"]
    }
    with session_settings(spark, LARGE_SCALE_CONF):
        mixed_rows = collect_rows(
            build_mix(with_clashing_columns(docs_df.repartition(5)), weighting)
        )
    assert Counter(row["doc_id"] for row in mixed_rows) == planned_copies
    assert all(row["copy"] < planned_copies[row["doc_id"]] for row in mixed_rows)
    assert_clashing_columns_unchanged(mixed_rows)


def test_handles_edge_case_rows(spark):
    duplicate_row = {"doc_id": 1, "text": "said twice", "source": "s"}
    included_rows = [
        duplicate_row,
        duplicate_row | {"text": "same id"},
        {"doc_id": None, "text": "word " * 200_000, "source": None},
    ]
    excluded_rows = [
        {"doc_id": 2, "text": None, "source": "s"},
        {"doc_id": 3, "text": "no weight", "source": "t"},
    ]
    docs_df = create_documents_df(
        spark, [duplicate_row, *included_rows, *excluded_rows]
    )
    mixed_df = build_mix(
        docs_df, weight_by_name({"s": 1, None: 1}), MixSettings(total_share=9)
    )
    expected = [
        row | {"copy": copy}
        for row in included_rows
        for copy in range(4 if row is duplicate_row else 2)
    ]
    assert_same_rows(
        collect_rows(mixed_df.select("doc_id", "text", "source", "copy")), expected
    )


def test_duplicates_count_towards_source_size_and_copies_span_partitions(spark):
    rows = [{"doc_id": 1, "text": "again", "source": "s"}] * 9000 + [
        {"doc_id": 2, "text": "once", "source": "s"}
    ]
    docs_df = create_documents_df(spark, rows)
    weighting = weight_round_robin([1])
    plan = collect_rows(plan_mix(docs_df, weighting))
    assert len(plan) == 9001 and {
        (row["source_size"], row["target"]) for row in plan
    } == {(9001, 13501.5)}
    assert {row["copies"] for row in plan} == {1, 2}

    mixed_rows = (
        build_mix(docs_df, weighting)
        .filter("doc_id = 1")
        .selectExpr("copy", "spark_partition_id()")
        .collect()
    )
    copy_indices, partition_ids = zip(*mixed_rows)
    assert sorted(copy_indices) == list(
        range(sum(row["copies"] for row in plan if row["doc_id"] == 1))
    )
    assert len(set(partition_ids)) > 1


def test_handles_empty_input(spark):
    assert (
        build_mix(create_documents_df(spark, []), weight_round_robin([1])).count() == 0
    )
