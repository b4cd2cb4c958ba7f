"""Read and write queries over the input tables in a data directory. Output goes to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.sources.bronze import (
    read_bronze,
    replace_bronze_days,
    restore_landing_folders,
)
from fuelcast.sources.datasets import load, load_all
from fuelcast.sources.tables import read_table, replace_table
from fuelcast.workspace import make_unique_path


def read_bronze_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed JSON Lines as one bronze table, taking each row's date from its partition."""
    path = make_unique_path(spark, "bronze")
    restore_landing_folders(load(spark, data_dir, "landing_lines"), path)
    return read_bronze(spark, path)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines as unpartitioned JSON Lines, taking each row's date from the record itself."""
    path = make_unique_path(spark, "bronze")
    replace_table(
        load(spark, data_dir, "landing_lines").select("raw_line"), path, "text"
    )
    return read_bronze(spark, path)


def scan_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with a non-null price in each landed date partition."""
    by_date = read_bronze_json(spark, data_dir).groupBy("effective_date")
    return by_date.agg(
        *to_aliased_columns(row_count="count(*)", priced_rows="count(price)")
    )


def scan_format(
    spark: SparkSession, data_dir: str, file_format: str = "orc"
) -> DataFrame:
    """Write the observations in ``file_format`` and read them back."""
    observations = load(spark, data_dir, "observations")
    path = make_unique_path(spark, "silver")
    replace_table(observations, path, file_format)
    return read_table(spark, path, file_format, observations.schema)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw batch to a table, fully overwrite it with the replayed batch and return the result."""
    path = make_unique_path(spark, "bronze")
    for batch in load_all(spark, data_dir, "price_reports", "replayed_reports"):
        replace_table(batch, path)
    return read_table(spark, path)


def sink_json_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw batch as date-partitioned JSON Lines and read it back."""
    path = make_unique_path(spark, "bronze")
    replace_bronze_days(load(spark, data_dir, "price_reports"), path)
    return read_bronze(spark, path)


def replace_bronze_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw batch, overwrite the date partitions covered by the replayed batch and return the result."""
    path = make_unique_path(spark, "bronze")
    for batch in load_all(spark, data_dir, "price_reports", "replayed_reports"):
        replace_bronze_days(batch, path)
    return read_bronze(spark, path)
