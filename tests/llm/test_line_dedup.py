"""Test boilerplate removal against exact counts."""

import re

import duckdb
import pytest

from fuelcast.definitions import render_sql_definition
from fuelcast.llm import queries
from fuelcast.llm.line_dedup import BoilerplateSettings, remove_boilerplate
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    project,
    collect_rows,
    session_settings,
)
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    create_documents_df,
    with_clashing_columns,
)


def test_query_matches_sql_definition_without_python_udfs(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(
            render_sql_definition("texts_without_boilerplate")
        ).fetchall()
    result_df = queries.texts_without_boilerplate(spark, data_dir)
    assert sorted(result_df.collect()) == sorted(expected) and any(
        removed for _, _, removed in expected
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_removal_is_exact_near_threshold_with_low_precision_sketch(spark):
    site_counts = [2, *range(285, 316), 900]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if (site + 7 * n) % 900 < n)
        for site in range(900)
    ]
    docs_df = create_documents_df(
        spark,
        [
            {"doc_id": n, "text": text, "source": f"site{n}"}
            for n, text in enumerate(texts)
        ],
    )
    cleaned_rows = collect_rows(
        remove_boilerplate(docs_df, BoilerplateSettings(min_sites=300, sketch_bits=7))
    )
    remaining_lines = {
        line for row in cleaned_rows for line in row["text"].splitlines()
    }
    assert remaining_lines == {
        f"on {site_count} sites" for site_count in site_counts if site_count < 300
    }


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_handles_edge_case_rows(spark, settings):
    unique_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (1, "a", "menu\nown\n\n menu\t\r\nend\n", "own\n\nend\n", 2),
        (1, "b", "same id\nmenu", "same id", 1),
        (None, None, "menu", "", 1),
        (2, "a", "\nmenu\n".join(unique_lines), "\n".join(unique_lines), 29_999),
        *[(3, "a", "motto\nmenu\nMenu", "motto\nMenu", 1)] * 9,
        (4, "", "motto\n\n ", "motto\n\n ", 0),
        (5, "b", None, None, 0),
        (6, "c", "", "", 0),
    ]
    docs_df = create_documents_df(
        spark,
        [
            {"doc_id": doc_id, "source": site, "text": text}
            for doc_id, site, text, _, _ in cases
        ],
    )
    with session_settings(spark, settings):
        cleaned_rows = collect_rows(
            remove_boilerplate(
                with_clashing_columns(docs_df), BoilerplateSettings(min_sites=3)
            )
        )
    expected = [
        {"doc_id": doc_id, "text": text, "removed_lines": removed}
        for doc_id, _, _, text, removed in cases
    ]
    assert_same_rows(project(cleaned_rows, "doc_id", "text", "removed_lines"), expected)
    assert_clashing_columns_unchanged(cleaned_rows)


def test_handles_empty_input(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).count() == 0
