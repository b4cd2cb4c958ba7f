"""Tests that shards stay balanced and contiguous while linked documents are co-located."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fuelcast.llm import queries
from fuelcast.llm.prefix_sums import with_prefix_sum
from fuelcast.llm.sharding import (
    ShardSettings,
    assign_shards,
    link_equal_texts,
    write_shards,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    ) and sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def create_edges_df(spark, pairs):
    return create_df(
        spark,
        [{"doc_id": src, "other_id": dst} for src, dst in pairs],
        "doc_id long, other_id long",
    )


def test_duplicate_texts_share_a_shard_unless_they_exceed_its_capacity(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *["hot"] * 300,
        *(f"single {i}" for i in range(450)),
    ]
    texts += [f"group {i}" for i in range(50) for _ in range(2 + i % 3)]
    random.Random(1).shuffle(texts)
    data_dir = write_documents_dir(
        tmp_path, [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    rows = collect_rows(queries.document_shards(spark, data_dir))
    shards_by_text = defaultdict(set)
    for row in rows:
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    assert_shards_balanced_and_contiguous(rows, 24)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]


def test_swaps_colocate_communities_when_every_document_is_linked(spark):
    rng = random.Random(2)
    pairs = [
        (node, node // 40 * 40 + rng.randrange(40))
        for node in range(160)
        for _ in range(5)
    ]
    docs = create_documents_df(spark, ["text"] * 160)
    rows = collect_rows(
        assign_shards(
            docs, create_edges_df(spark, pairs), ShardSettings(4, max_passes=5)
        )
    )
    shard_by_id = {row["doc_id"]: row["shard"] for row in rows}
    assert_shards_balanced_and_contiguous(rows, 4)
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in pairs) < 0.4 * len(
        pairs
    )


def test_handles_irregular_ids_and_edges_and_writes_in_slot_order(spark, tmp_path):
    ids = [None, None, 1, 1, 1, *range(2, 12)]
    docs = with_clashing_columns(
        create_documents_df(spark, [{"doc_id": doc_id} for doc_id in ids]),
        "shard",
        "turn",
    )
    edges_df = create_edges_df(
        spark, [(2, 3), (3, 2), (2, 3), (4, 4), (1, 5), (6, 99), (None, 7)]
    )
    sharded_df = assign_shards(docs, edges_df, ShardSettings(4))
    rows = collect_rows(sharded_df)
    assert_shards_balanced_and_contiguous(rows, 4)
    assert (
        len(rows) == len(ids)
        and len({row["shard"] for row in rows if row["doc_id"] in (2, 3)}) == 1
    )
    assert_clashing_columns_unchanged(rows, "turn")
    assert_same_rows(
        collect_rows(assign_shards(docs.repartition(3), edges_df, ShardSettings(4))),
        rows,
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [0, 1, 2, 3]


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert assign_shards(docs, link_equal_texts(docs)).collect() == []


def test_prefix_sums_span_partitions_for_hot_and_null_keys(spark):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 40 END AS key"
    )
    rows_by_key = defaultdict(list)
    for value, key, prefix_sum in sorted(
        with_prefix_sum(df, ["key"], ["id"], F.col("id"), "before").collect()
    ):
        rows_by_key[key].append((value, prefix_sum))
    for group in rows_by_key.values():
        assert [prefix_sum for _, prefix_sum in group] == [
            0,
            *accumulate(value for value, _ in group[:-1]),
        ]
