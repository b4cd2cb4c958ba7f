"""Keep the station register table in sync with station reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.geo import is_valid_coordinate
from fuelcast.operators.joins import lookup_join
from fuelcast.schemas import (
    DAY,
    INTEGER,
    POSITION_COLUMNS,
    PUMP,
    PUMP_DAY_KEYS,
    STATION_PROFILES_SCHEMA,
    TEXT,
)
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.sources.updates import PartitionedTable, Rewrite, commit_once
from fuelcast.workspace import materialize

REVISED_PROFILES_SCHEMA = (
    StructType(list(STATION_PROFILES_SCHEMA))
    .add("last_report_date", DAY)
    .add("change_type", TEXT)
)

_NUM_BUCKETS = 16
_CODE_COLUMNS = ("country_code", "region_code", "city", "brand", "currency")
_REPORTED_COLUMNS = (*_CODE_COLUMNS, *POSITION_COLUMNS, "tax_percent")


def write_register(profiles_df: DataFrame, path: str) -> None:
    """Write the station register as a hash-partitioned table that supports in-place updates."""
    _register_table(profiles_df.sparkSession, path).create(_with_bucket(profiles_df))


def refresh_register(
    observations_df: DataFrame, path: str, journal_path: str
) -> DataFrame:
    """Upsert the changes from ``revise_profiles`` into the register and return it with each row's change type.

    To resume an interrupted refresh, rerun it with the same journal directory.
    """
    spark = observations_df.sparkSession
    revision_path = f"{journal_path}/revision"
    register = _register_table(spark, path)

    def plan_rewrites() -> list[Rewrite]:
        revised_df = overwrite_and_reload(
            revise_profiles(register.read(), observations_df), revision_path
        )
        return [
            register.upsert(
                _with_bucket(revised_df.filter("change_type != 'kept'")), PUMP
            )
        ]

    commit_once(spark, journal_path, plan_rewrites)
    revised_df = spark.read.schema(REVISED_PROFILES_SCHEMA).parquet(revision_path)
    change_types_df = revised_df.select(*PUMP, "last_report_date", "change_type")
    return (
        register.read()
        .join(change_types_df, list(PUMP))
        .select(*REVISED_PROFILES_SCHEMA.names)
    )


def revise_profiles(
    profiles_df: DataFrame,
    observations_df: DataFrame,
    lookback_days: int = 28,
    min_days: int = 3,
) -> DataFrame:
    """Return the profiles updated from the reports, with each row labeled 'added', 'updated' or 'kept'.

    Each pump gets its most frequently reported location, brand, currency, coordinates and tax rate over the
    ``lookback_days`` ending at its own last report. Unreported attributes keep their existing values. A new pump is
    added once it has reported on ``min_days`` days, with its first day's mean price as its base price.
    """
    reports_df = observations_df.filter("station_id IS NOT NULL")
    daily_prices_df = reports_df.groupBy(*PUMP_DAY_KEYS).agg(
        *to_aliased_columns(price="avg(price)")
    )
    history_aggs = to_aliased_columns(
        last_report_date="max(effective_date)",
        first_price="min_by(price, effective_date)",
    )
    pump_stats_df = materialize(
        daily_prices_df.groupBy(*PUMP).agg(
            *history_aggs, *to_aliased_columns(days="count(*)")
        )
    )
    enriched_df = lookup_join(
        reports_df, pump_stats_df.select(*PUMP, "last_report_date"), PUMP
    )
    modes_df = _most_frequent_values(
        enriched_df.filter(
            F.datediff("last_report_date", "effective_date") < lookback_days
        )
    )

    existing_df = profiles_df.select(
        *PUMP, F.struct(*_REPORTED_COLUMNS, "base_price").alias("listed")
    )
    is_unchanged = " AND ".join(
        f"{name} <=> listed.{name}" for name in _REPORTED_COLUMNS
    )
    return (
        existing_df.join(
            pump_stats_df.join(modes_df, list(PUMP), "left"), list(PUMP), "full"
        )
        .filter(f"listed IS NOT NULL OR days >= {min_days:d}")
        .withColumns(
            {name: F.coalesce(name, f"listed.{name}") for name in _REPORTED_COLUMNS}
        )
        .withColumn(
            "base_price", F.expr("if(listed IS NULL, first_price, listed.base_price)")
        )
        .withColumn(
            "change_type",
            F.expr(
                f"if(listed IS NULL, 'added', if({is_unchanged}, 'kept', 'updated'))"
            ),
        )
        .select(*REVISED_PROFILES_SCHEMA.names)
    )


def _most_frequent_values(reports_df: DataFrame) -> DataFrame:
    """Return the mode of each reported column per pump; ties go to the lowest value. Coordinates count as a pair."""

    def build_entry(
        attribute: str,
        is_valid: Column,
        text: str = "NULL",
        first: str = "NULL",
        second: str = "NULL",
    ) -> Column:
        value = F.struct(
            *to_aliased_columns(
                text=f"string({text})",
                first=f"double({first})",
                second=f"double({second})",
            )
        )
        return F.when(
            is_valid, F.struct(F.lit(attribute).alias("subject"), value.alias("value"))
        )

    def get_mode(attribute: str, field_name: str) -> Column:
        return F.expr(
            f"min_by(value, struct(-count, value)) FILTER (WHERE subject = '{attribute}')"
        )[field_name]

    entries = F.array(
        *(build_entry(name, F.isnotnull(name), text=name) for name in _CODE_COLUMNS),
        build_entry(
            "position", is_valid_coordinate(), first="latitude", second="longitude"
        ),
        build_entry(
            "tax",
            F.isnotnull("tax_percent") & ~F.isnan("tax_percent"),
            first="tax_percent",
        ),
    )
    unpivoted_df = reports_df.select(*PUMP, F.inline(entries)).filter(
        "subject IS NOT NULL"
    )
    counts_df = unpivoted_df.groupBy(*PUMP, "subject", "value").count()
    return counts_df.groupBy(*PUMP).agg(
        *to_aliased_columns(
            **{name: get_mode(name, "text") for name in _CODE_COLUMNS},
            latitude=get_mode("position", "first"),
            longitude=get_mode("position", "second"),
            tax_percent=get_mode("tax", "first"),
        )
    )


def _register_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        StructType(list(STATION_PROFILES_SCHEMA)).add("bucket", INTEGER),
        "bucket",
    )


def _with_bucket(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(station_id), {_NUM_BUCKETS}))")
    )
