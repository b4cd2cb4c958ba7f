"""Normalize, deduplicate and validate raw reports into one row per event.

The order of the steps matters. Completeness is checked first, so an older complete version takes precedence
over a newer incomplete one. Prices are validated last, so an invalid price in the latest version drops
the event instead of falling back to an older version.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.literals import create_literal_df
from fuelcast.functions.times import iso_date, iso_instant
from fuelcast.operators.joins import lookup_join
from fuelcast.schemas import INSTANT, MARKET_KEYS, PRICE_RULES_SCHEMA, REPORT_COLUMNS

CODE_COLUMNS = (
    "country_code",
    "region_code",
    "station_id",
    "brand",
    "fuel_type",
    "currency",
    "source_api",
)

TIE_BREAKERS = tuple(
    name for name in REPORT_COLUMNS if name not in ("event_id", "collected_at_ts")
)

# Minimum and maximum valid price per country and fuel type, in local currency.
DEFAULT_PRICE_RULES = (
    ("BR", "GASOLINE", 3.0, 10.0),
    ("BR", "DIESEL", 3.0, 9.0),
    ("BR", "ETHANOL", 2.0, 8.0),
    ("US", "GASOLINE", 2.0, 7.0),
    ("US", "DIESEL", 2.0, 8.0),
)

# Predicates that flag a normalized report as incomplete, in order of reporting priority.
COMPLETENESS_CHECKS = {
    "missing_event_id": "event_id IS NULL",
    "bad_date": "effective_date IS NULL",
    "bad_timestamp": "collected_at_ts IS NULL",
    "missing_price": "price IS NULL OR isnan(price)",
    "missing_position": "latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)",
}


def default_price_rules(spark: SparkSession) -> DataFrame:
    """Return the price rules used when a job does not supply its own."""
    return create_literal_df(spark, DEFAULT_PRICE_RULES, PRICE_RULES_SCHEMA)


def normalize_codes(
    reports: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Trim and uppercase the code columns."""
    return reports.withColumns(
        {name: F.expr(f"upper(trim({name}))") for name in columns}
    )


def normalize_city(reports: DataFrame) -> DataFrame:
    """Trim city names and capitalize each word. Only spaces count as word delimiters."""
    return reports.withColumn("city", F.expr("initcap(trim(city))"))


def trim_event_id(reports: DataFrame) -> DataFrame:
    """Trim event ids. They are case-sensitive, so case is preserved."""
    return reports.withColumn("event_id", F.trim("event_id"))


def parse_date(reports: DataFrame) -> DataFrame:
    """Parse ``effective_date`` as a date; malformed values become null."""
    return reports.withColumn("effective_date", iso_date("effective_date"))


def parse_timestamp(reports: DataFrame) -> DataFrame:
    """Parse ``collected_at`` into the timestamp column ``collected_at_ts``; malformed values become null."""
    is_timestamp = reports.schema["collected_at"].dataType == INSTANT
    timestamp = F.col("collected_at") if is_timestamp else iso_instant("collected_at")
    return reports.withColumn("collected_at_ts", timestamp)


def normalize(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert bronze rows to silver formats and types without dropping any. Columns in ``keep`` pass through."""
    for step in (
        trim_event_id,
        normalize_codes,
        normalize_city,
        parse_date,
        parse_timestamp,
    ):
        reports = step(reports)
    return reports.select(*REPORT_COLUMNS, *keep)


def is_incomplete() -> Column:
    """Return a predicate that is true when a normalized report is missing a field required by silver."""
    return F.expr(" OR ".join(COMPLETENESS_CHECKS.values()))


def first_failed_check() -> Column:
    """Return the name of the first completeness check a normalized report fails, or null if all pass."""
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN '{name}'"
            for name, predicate in COMPLETENESS_CHECKS.items()
        )
        + " END"
    )


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Drop normalized reports with a missing event id, date, timestamp, price or coordinate."""
    return reports.filter(~is_incomplete())


def latest_version_order() -> list[Column]:
    """Return the version sort order: complete first, then latest. Ties break on column values, not arrival order."""
    return [
        is_incomplete(),
        F.desc("collected_at_ts"),
        *(F.asc_nulls_last(name) for name in TIE_BREAKERS),
    ]


def deduplicate_events(bronze_df: DataFrame) -> DataFrame:
    """Return the latest complete version of each event, normalized but without price validation.

    Spark applies the rank filter within each task before the shuffle, so even a heavily skewed event id
    shuffles only one row per task. Incomplete rows are ranked last rather than filtered out first,
    because that filter would parse every date and timestamp twice.
    """
    rank = F.row_number().over(
        Window.partitionBy("event_id").orderBy(*latest_version_order())
    )
    return drop_incomplete(
        normalize(bronze_df).withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    )


def with_price_problem(reports: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``price_problem``: 'no_price_rule', 'price_out_of_range', or null for a valid price."""
    problem_sql = """CASE
        WHEN min_price IS NULL THEN 'no_price_rule'
        WHEN price < min_price OR price > max_price THEN 'price_out_of_range'
    END"""
    joined_df = lookup_join(
        reports, rules_df.select(*PRICE_RULES_SCHEMA.names), MARKET_KEYS
    )
    return joined_df.withColumn("price_problem", F.expr(problem_sql)).drop(
        "min_price", "max_price"
    )


def filter_valid_prices(reports: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Keep reports whose market has a price rule and whose price is within its inclusive bounds."""
    flagged_df = with_price_problem(reports, rules_df)
    return flagged_df.filter("price IS NOT NULL AND price_problem IS NULL").drop(
        "price_problem"
    )


def project_to_silver(
    reports: DataFrame, ingested_at: datetime | Column | None = None
) -> DataFrame:
    """Select the silver columns and add ``ingested_at``, which defaults to the current timestamp."""
    load_time = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return reports.select(*REPORT_COLUMNS, load_time.alias("ingested_at"))


def curate(
    bronze_df: DataFrame, rules_df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Transform raw reports into silver rows, one per event that passes all checks."""
    return project_to_silver(
        filter_valid_prices(deduplicate_events(bronze_df), rules_df), ingested_at
    )
