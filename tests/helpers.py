"""Helpers for building test data and comparing results."""

import io
import math
import pkgutil
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fuelcast.definitions import render_sql_definition
from fuelcast.operators.joins import BROADCAST_BYTES_SETTING
from fuelcast.operators.skew import HOT_ROWS_SETTING
from fuelcast.sources.datasets import INPUT_SCHEMAS, input_path

Rows = list[dict]

FIRST_DAY = date(2026, 4, 1)

# Force large-scale query plans on small data: most keys are treated as skewed and broadcast joins are disabled.
LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=day_offset)


def make_timestamp(day_offset: int, hours: float = 8) -> datetime:
    """Return the UTC timestamp ``hours`` after midnight on the given test day."""
    return datetime.combine(day(day_offset), datetime.min.time(), UTC) + timedelta(
        hours=hours
    )


def report(event_id: str | None = "e", **changes) -> dict:
    """Build a valid raw price report for a synthetic station."""
    return {
        "event_id": event_id,
        "country_code": "br",
        "region_code": "xa",
        "city": "porto claro",
        "station_id": "br-1",
        "brand": "solar",
        "fuel_type": "gasoline",
        "currency": "brl",
        "price": 6.0,
        "tax_percent": 20.0,
        "latitude": -12.5,
        "longitude": -45.25,
        "effective_date": "2026-04-01",
        "collected_at": "2026-04-01T10:00:00",
        "source_api": "feed",
    } | changes


def make_observation(
    event_id: str, day_offset: int = 0, price: float = 6.0, hours: float = 8, **changes
) -> dict:
    """Build a silver-layer row for a synthetic station on the given test day."""
    return {
        "event_id": event_id,
        "country_code": "BR",
        "region_code": "XA",
        "city": "Porto Claro",
        "station_id": "BR-1",
        "brand": "SOLAR",
        "fuel_type": "GASOLINE",
        "currency": "BRL",
        "price": price,
        "tax_percent": 20.0,
        "latitude": -12.5,
        "longitude": -45.25,
        "effective_date": day(day_offset),
        "collected_at_ts": make_timestamp(day_offset, hours),
        "source_api": "FEED",
        "ingested_at": make_timestamp(day_offset + 1, 4.5),
    } | changes


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Append one Parquet file to an input table in ``data_dir``."""
    table_dir = Path(input_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])),
        file_path,
    )


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir: str | Path, statement: str) -> Rows:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name, schema in INPUT_SCHEMAS.items():
            path = Path(input_path(str(data_dir), table_name))
            table = (
                pq.read_table(path)
                if path.exists()
                else to_arrow_schema(schema).empty_table()
            )
            conn.from_arrow(table).create(table_name)
        cursor = conn.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_query(data_dir: str | Path, name: str) -> Rows:
    """Run the named SQL definition against ``data_dir`` and return its rows."""
    return run_sql(data_dir, render_sql_definition(name))


def project(rows: Rows, *columns: str) -> Rows:
    """Select the given columns from each row."""
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-7) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. Keys are unset on exit, so use only keys the session has not already set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files, ``shuffled`` and ``written`` by stages run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


class Interrupted(Exception):
    """Raised to simulate an external job interruption."""


@contextmanager
def interrupted_after(function_path: str) -> Iterator[None]:
    """Patch the named function to raise ``Interrupted`` once its first call completes."""
    original_func = pkgutil.resolve_name(function_path)

    def call_then_interrupt(*args, **kwargs):
        original_func(*args, **kwargs)
        raise Interrupted

    with mock.patch(function_path, call_then_interrupt):
        yield


def _sort_key(row: dict) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row.values()
        if not isinstance(v, float)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.6f}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
