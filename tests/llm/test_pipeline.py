"""Test each corpus pipeline stage on injected bad records, edge cases and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fuelcast.sources.tables import overwrite_and_reload
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    generate_text,
    with_clashing_columns,
)

BOILERPLATE_LINE = "kaki tuna mani"
INTERNAL_COLUMNS = ("language", "removed_lines", "copy", "token_ids", "decoded")


def make_document(doc_id, text, lang="aa"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": f"s{doc_id % 6}",
        "n_chars": len(text),
    }


def test_removes_bad_records_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 300) for doc_id in range(60)}
    rows = [
        make_document(doc_id, f"{BOILERPLATE_LINE}\n{text}" if doc_id < 20 else text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        make_document(100, "12 34 !!"),
        make_document(101, generate_text(rng, 50, "cc"), None),
        make_document(102, BOILERPLATE_LINE),
    ]
    rows += [
        make_document(103, clean_texts[3]),
        make_document(104, clean_texts[30].upper()),
    ]

    docs_df = create_documents_df(spark, rows)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = overwrite_and_reload(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        outputs.append(collect_rows(docs_df))
    language_filtered, stripped, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )
    assert language_filtered == Counter(
        [*clean_texts, 102, 103, 104]
    ) and stripped == Counter([*clean_texts, 103, 104])
    assert deduplicated == Counter(list(clean_texts)) and encoded == mixed
    assert mixed.total() == pytest.approx(90, abs=4) and set(mixed.values()) == {1, 2}
    assert all(
        row == make_document(row["doc_id"], clean_texts[row["doc_id"]])
        for row in outputs[3]
    )
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 300
        for row in outputs[4]
    )


@pytest.mark.parametrize(("number", "rows_left"), list(enumerate([4, 7, 4, 8, 7])))
def test_each_stage_handles_edge_case_rows(spark, number, rows_left):
    rng = random.Random(2)
    duplicate_row = make_document(1, generate_text(rng, 3))
    rows = [
        duplicate_row,
        duplicate_row,
        make_document(1, generate_text(rng, 3)),
        make_document(2, ""),
        make_document(3, " \n"),
        {},
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*rows, {"text": generate_text(rng, 50_000), "lang": "aa"}]
        ),
        *INTERNAL_COLUMNS,
    )
    _, stage = corpus_pipeline.STAGES[number]
    result = collect_rows(stage(spark, docs_df, "unused"))
    # Source mixing may sample the long document once or twice.
    assert len(result) in (
        rows_left,
        rows_left - (stage is corpus_pipeline.mix_sources),
    )
    if stage is not corpus_pipeline.encode_tokens:
        assert list(result[0]) == docs_df.columns
        assert_clashing_columns_unchanged(result, *INTERNAL_COLUMNS)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents_dir(tmp_path, [])).collect() == []
