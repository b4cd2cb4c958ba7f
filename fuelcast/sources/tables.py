"""Read and write tables by path, in any format for which the session has a data source.

Quoted values in ``csv`` may span lines, so its files are not splittable. ``csv-lines`` is CSV with exactly one
record per line, which Spark can split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_LINES = "csv-lines"

# By default, text formats truncate timestamps to milliseconds, and CSV trims strings and reads empty ones as null.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "json": {"allowSingleQuotes": "false", "mode": "PERMISSIVE"},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false"},
    CSV_LINES: {**_CSV_OPTIONS, "enforceSchema": "false"},
}
_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    CSV_LINES: _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
}
_FORMAT_ALIASES = {CSV_LINES: "csv"}


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    text_schema: StructType | None = None,
) -> DataFrame:
    """Read a table. ``text_schema`` applies only to JSON and CSV; other formats use their own schema."""
    reader = spark.read.format(_FORMAT_ALIASES.get(file_format, file_format)).options(
        **_READ_OPTIONS.get(file_format, {})
    )
    if text_schema is not None and file_format in _READ_OPTIONS:
        reader = reader.schema(text_schema)
    return reader.load(path)


def create_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` as a new table, failing if ``path`` already exists."""
    _build_writer(df, file_format, ()).mode("errorifexists").save(path)


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the entire table at ``path`` with ``df``."""
    _build_writer(df, file_format, partition_by).option(
        "partitionOverwriteMode", "static"
    ).save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _build_writer(df, file_format, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)


def overwrite_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_writer(
    df: DataFrame, file_format: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    if file_format == CSV_LINES:
        df = df.withColumns(
            {
                name: _require_single_line(name)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer = writer.mode("overwrite").format(
        _FORMAT_ALIASES.get(file_format, file_format)
    )
    return writer.options(**_WRITE_OPTIONS.get(file_format, {}))


def _require_single_line(column: str) -> Column:
    error = F.raise_error(
        f"A value of {column} has a line break, which {CSV_LINES} cannot hold; use csv."
    )
    return F.when(F.col(column).rlike(r"[\r\n]"), error).otherwise(F.col(column))
