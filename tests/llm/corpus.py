"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import Rows, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Column names that the operators use internally, plus some that require quoting.
CLASHING_COLUMNS = [
    *"key fact node size copies repeats row group order value slice line site rate count component".split(),
    *["row_key", "cut_numbers", "planned_copies", "Weight", "a.b", "two words"],
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two WORDS",
    "it's they'll I'M 'd ''s",
    "a  b   c \n d\n\n e  f  g\x85 h\x1c i　",
    "Ünïcödé İß é 漢字かな 🙂🙂 ١٢٣ ½ x²",
    "<|endoftext|> \x00 100,000.5 !!! ...",
]

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma".split(),
    "bb": "sch ber ung ein der ver lich keit pf".split(),
    "cc": "да не по ст ов ен ра ко ли".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Create a documents DataFrame. A string or None becomes a row with its index as ``doc_id``."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": index, "text": row}
        for index, row in enumerate(rows)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CLASHING_COLUMNS, *extra_columns])
    )


def assert_clashing_columns_unchanged(rows: Rows, *extra_columns: str) -> None:
    """Assert that the columns added by ``with_clashing_columns`` kept their values."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in [*CLASHING_COLUMNS, *extra_columns]
    )


def read_table_rows(data_dir: str, table_name: str) -> Rows:
    """Read a Parquet table from ``data_dir`` as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_documents_dir(data_dir: Path, rows: Rows) -> str:
    """Write ``rows`` as the documents table in ``data_dir`` and return the directory path."""
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(column_types)),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def find_connected_components(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given an adjacency matrix."""
    min_ids = np.array(ids)
    while (
        min_ids
        != (
            next_ids := np.where(adjacency, min_ids, min_ids[:, None])
            .min(axis=1)
            .clip(max=min_ids)
        )
    ).any():
        min_ids = next_ids
    return min_ids.tolist()
