"""Loaders for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast import schemas

INPUT_SCHEMAS = {
    "observations": schemas.SILVER_SCHEMA,
    "price_reports": schemas.BRONZE_SCHEMA,
    "replayed_reports": schemas.BRONZE_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "price_rules": schemas.PRICE_RULES_SCHEMA,
    "station_profiles": schemas.STATION_PROFILES_SCHEMA,
    "forecast_log": schemas.FORECAST_LOG_SCHEMA,
}

# Approximate micro-batch size in bytes when a stream processes a backlog.
BATCH_BYTES = 256 * 2**30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))
