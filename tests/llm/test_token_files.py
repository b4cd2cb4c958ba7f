"""Tests token files against the reference tokenizer run on unsplit texts, and checks their ORC metadata."""

import random
import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from fuelcast.llm import queries
from fuelcast.llm.tables import tokenizer_path
from fuelcast.llm.token_files import OrcLayout, read_token_files, write_token_files
from fuelcast.llm.tokenizing import tokenize
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def encode_with_reference_tokenizer(texts, file_name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file_name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file_name):
    rng = random.Random(1)
    alphabet = [*"".join(EDGE_CASE_TEXTS[1:]), *"    ", "'s", "'ll", "  "]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(alphabet, k=i % 90)) for i in range(3000)),
    ]
    texts += [generate_text(rng, 30_000), "z" * 5000]
    rows = collect_rows(
        tokenize(
            with_clashing_columns(create_documents_df(spark, texts)),
            tokenizer_path(file_name),
        )
    )
    assert [row["token_ids"] for row in rows] == encode_with_reference_tokenizer(
        texts, file_name
    )
    assert_clashing_columns_unchanged(rows)


def test_documents_round_trip_in_id_order(spark, tiny_dir, tmp_path):
    rows = read_table_rows(tiny_dir, "documents") + [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        {"doc_id": None, "text": "no id"},
        *sorted(rows + rows[:1] * 3, key=lambda row: row["doc_id"]),
    ]
    expected, offset = [], 0
    for row, ids in zip(
        rows, encode_with_reference_tokenizer(row["text"] for row in rows)
    ):
        checksum = zlib.crc32(np.array([*ids, 0], "<u4"))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": offset,
                "n_tokens": len(ids) + 1,
                "ids_crc32": checksum,
            }
        )
        offset += len(ids) + 1
    random.Random(2).shuffle(rows)
    assert_same_rows(
        collect_rows(queries.stored_tokens(spark, write_documents_dir(tmp_path, rows))),
        expected,
    )


def test_files_are_sorted_striped_and_indexed(spark, tmp_path):
    docs = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 * 2 AS doc_id", "md5(string(id)) AS text", "0 AS split"
    )
    path = tmp_path / "tokens"
    layout = OrcLayout(files=2, stripe_bytes=2**16)
    write_token_files(
        docs, str(path), tokenizer_path(queries.TOKENIZER_FILE), 50256, layout
    )
    files = sorted(path.glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == list(range(0, 40_000, 2))

    java = spark._jvm.org.apache
    options = java.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = java.orc.OrcFile.createReader(java.hadoop.fs.Path(str(files[0])), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    assert (
        len(reader.getStripes()) > 1
        and reader.getRowIndexStride() == layout.row_group_documents
    )
    id_streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= id_streams and footer.getColumns(
        4
    ).getKind().name() == "DIRECT_V2"

    filtered_df = read_token_files(spark, str(path), [8, 9, 30_000])
    assert sorted((row.doc_id, row.token_ids[-1]) for row in filtered_df.collect()) == [
        (8, 50256),
        (30_000, 50256),
    ]
    assert "PushedFilters: [In(doc_id" in get_physical_plan(filtered_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.stored_tokens(spark, write_documents_dir(tmp_path, [])).collect() == []
    )
