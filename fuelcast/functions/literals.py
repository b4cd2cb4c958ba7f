"""Helpers for embedding Python values in a query plan as SQL literals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Value = str | float | int | bool | date | None


def sql_literal(value: Value) -> str:
    """Format a value as a Spark SQL literal. Strings are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE'{value}'"
    return str(value)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Value]], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    values = ", ".join(
        f"({', '.join(map(sql_literal, row))})"
        for row in rows or [[None] * len(schema)]
    )
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS t({', '.join(schema.names)}) LIMIT {len(rows)}"
    )
