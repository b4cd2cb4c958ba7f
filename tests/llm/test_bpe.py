"""Test byte-level BPE against tiktoken and a naive reference implementation, and check round trips."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fuelcast.errors import ConfigurationError
from fuelcast.llm import bpe, queries
from fuelcast.llm.merging import PieceMerger
from fuelcast.llm.tables import tokenizer_path
from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.tuples(st.text("abc", max_size=20), st.integers(1, 14)), max_size=8),
)
def test_both_trees_merge_leftmost_lowest_rank_pair(tokens, repeats):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [text.encode() * count for text, count in repeats]
    merged = PieceMerger(ranks).encode(pa.array(pieces, pa.binary()))
    assert merged.to_pylist() == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=300)) for _ in range(50)
    ]
    long_pieces = [
        "a" * 30_001,
        generate_text(rng, 4000, "cc").replace(" ", ""),
        " " * 5000 + "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        *long_pieces,
        generate_text(rng, 100_000),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, texts), "token_ids")
    rows = collect_rows(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert [row["token_ids"] for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert_clashing_columns_unchanged(rows)


def test_round_trip_query_matches_tiktoken_without_shuffle(spark, data_dir, library):
    def build_expected_row(row):
        ids = library.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": digests[0],
            "decoded_sha256": digests[1],
        }

    result_df = queries.token_round_trip(spark, data_dir)
    assert_same_rows(
        collect_rows(result_df),
        [build_expected_row(row) for row in read_table_rows(data_dir, "documents")],
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("EvalPython") == 1
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[], [0xC3], None, [97, None], [97, 256], [-1]]
    tokens_df = create_df(
        spark, [{"token_ids": ids} for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row["decoded"]
        for row in collect_rows(bpe.decode(tokens_df, bpe.Vocabulary(BYTE_RANKS)))
    ]
    assert decoded == [b"", b"\xc3", None, None, None, None]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    encoded_df = bpe.encode(
        spark.sql("SELECT string(X'61ff') AS text"), bpe.Vocabulary(BYTE_RANKS)
    )
    assert bytes(encoded_df.select("token_ids").first().token_ids) == "a�".encode()


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), bpe.Vocabulary(BYTE_RANKS)),
            bpe.Vocabulary(BYTE_RANKS),
        ).collect()
        == []
    )
    with pytest.raises(ConfigurationError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
