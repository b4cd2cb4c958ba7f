"""The bronze layer: raw reports, normally JSON Lines in one ``effective_date=...`` folder per day."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.functions.jsontext import is_blank, is_json_object
from fuelcast.functions.times import iso_date
from fuelcast.schemas import BRONZE_SCHEMA, TEXT
from fuelcast.sources.tables import read_table, replace_partitions, replace_table

log = logging.getLogger(__name__)


def read_bronze(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read raw reports as the 15 bronze columns, without cleaning them.

    For JSON, unknown fields are ignored, mistyped values become null, malformed lines become rows of nulls
    and blank lines are skipped. A partition's date overrides the date in its records and supports partition pruning.
    """
    if file_format != "json":
        return read_table(spark, path, file_format, BRONZE_SCHEMA).select(
            *BRONZE_SCHEMA.names
        )
    records = read_table(
        spark,
        path,
        "json",
        StructType(list(BRONZE_SCHEMA)).add("_corrupt_record", TEXT),
    )
    partition_cols = records.columns[records.columns.index("_corrupt_record") + 1 :]
    # Spark returns partial results after a type mismatch, but sometimes also after a syntax error.
    is_json = F.isnull("_corrupt_record") | is_json_object("_corrupt_record")
    # Spark disallows reading only the corrupt record column, as a plain count would, so reference event_id too.
    is_non_blank = (
        F.isnotnull("event_id")
        | F.isnull("_corrupt_record")
        | ~is_blank("_corrupt_record")
    )
    exprs = [
        name if name in partition_cols else f"if(is_json, {name}, NULL) AS {name}"
        for name in BRONZE_SCHEMA.names
    ]
    return (
        records.filter(is_non_blank).withColumn("is_json", is_json).selectExpr(*exprs)
    )


def replace_bronze_days(reports: DataFrame, path: str) -> int:
    """Write raw reports as JSON Lines, overwriting only the date partitions they cover.

    Reports without a parseable date cannot be partitioned and are skipped. Returns the number skipped.
    """
    parsed = reports.withColumn("effective_date", iso_date("effective_date"))
    replace_partitions(
        parsed.filter("effective_date IS NOT NULL"), path, ["effective_date"], "json"
    )
    skipped_count = parsed.filter("effective_date IS NULL").count()
    log.info(
        "Stored raw reports in %s; left out %d without a readable date",
        path,
        skipped_count,
    )
    return skipped_count


def restore_landing_folders(lines: DataFrame, path: str) -> None:
    """Restore archived landing lines to their date partitions, byte for byte, for reprocessing."""
    dated_lines = lines.select("raw_line", F.col("folder_date").alias("effective_date"))
    replace_table(dated_lines, path, "text", ["effective_date"])
