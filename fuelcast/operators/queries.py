"""Standalone queries for inspecting each cleaning, counting and feature step on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import calendar, cleaning, counters, features
from fuelcast.schemas import POSITION_COLUMNS, SERIES_DAY_KEYS
from fuelcast.sources.datasets import load, load_all


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the codes in the raw price reports."""
    return cleaning.normalize_codes(load(spark, data_dir, "price_reports"))


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and capitalize the city names in the raw price reports."""
    return cleaning.normalize_city(load(spark, data_dir, "price_reports"))


def trim_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the event IDs in the raw price reports."""
    return cleaning.trim_event_id(load(spark, data_dir, "price_reports"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price dates in the raw price reports."""
    return cleaning.parse_date(load(spark, data_dir, "price_reports"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed collection timestamp to the raw price reports, keeping the original value."""
    return cleaning.parse_timestamp(load(spark, data_dir, "price_reports"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw price reports and drop incomplete rows, without deduplicating."""
    return cleaning.drop_incomplete(
        cleaning.normalize(load(spark, data_dir, "price_reports"))
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete version of each event, without validating its price."""
    return cleaning.deduplicate_events(load(spark, data_dir, "price_reports"))


def filter_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete raw rows that satisfy the price rules, without deduplicating."""
    return cleaning.filter_valid_prices(
        drop_incomplete(spark, data_dir), load(spark, data_dir, "price_rules")
    )


def stamp_and_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the complete raw rows to the silver schema, adding the load timestamp."""
    return cleaning.project_to_silver(drop_incomplete(spark, data_dir))


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows from the raw price reports, without applying the quality gate or writing them."""
    return cleaning.curate(*load_all(spark, data_dir, "price_reports", "price_rules"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return counters.compute_row_counts(load(spark, data_dir, "price_reports")).select(
        "total_rows"
    )


def count_null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with a null price."""
    return counters.compute_row_counts(load(spark, data_dir, "price_reports")).select(
        "null_price_rows"
    )


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw event IDs that occur more than once."""
    key_counts_df = counters.compute_key_counts(
        load(spark, data_dir, "price_reports"), "event_id"
    )
    return key_counts_df.selectExpr("repeated_values AS duplicate_event_ids")


def count_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw station IDs, including null."""
    key_counts_df = counters.compute_key_counts(
        load(spark, data_dir, "price_reports"), "station_id"
    )
    return key_counts_df.selectExpr("distinct_values AS distinct_stations")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four data quality counts for the raw price reports."""
    return counters.compute_quality_counts(load(spark, data_dir, "price_reports"))


def min_rows_gate(
    spark: SparkSession, data_dir: str, minimum_rows: int = 1
) -> DataFrame:
    """Return the stored observations, raising an error if there are fewer than ``minimum_rows``."""
    return counters.require_rows(load(spark, data_dir, "observations"), minimum_rows)


def geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geohash of each observation."""
    return features.with_geohash(
        load(spark, data_dir, "observations").select("event_id", *POSITION_COLUMNS)
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold features from the stored observations, without writing them."""
    return features.build_gold_features(load(spark, data_dir, "observations"))


def daily_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per series and day."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "avg_price")


def daily_price_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population standard deviation of prices per series and day."""
    return daily_features(spark, data_dir).select(
        *SERIES_DAY_KEYS, "station_price_stddev"
    )


def daily_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stations with a non-null ID per series and day."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "stations_count")


def moving_avg_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average over each series' last 7 reported days."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "moving_avg_7d")


def moving_avg_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average over each series' last 30 reported days."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "moving_avg_30d")


def volatility_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling population standard deviation over each series' last 7 reported days."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "volatility_7d")


def lag_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price on each series' previous reported day."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "lag_1d_price")


def next_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training label: the mean price on each series' next reported day."""
    return daily_features(spark, data_dir).select(
        *SERIES_DAY_KEYS, "target_next_day_price"
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week for each gold row (1 = Sunday)."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "day_of_week")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend flag for each gold row."""
    return daily_features(spark, data_dir).select(*SERIES_DAY_KEYS, "is_weekend")


def fill_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dispersion features per series and day. Neither is ever null."""
    return daily_features(spark, data_dir).select(
        *SERIES_DAY_KEYS, "station_price_stddev", "volatility_7d"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows for the latest date, which are used for scoring."""
    return calendar.get_latest_snapshot(daily_features(spark, data_dir))
