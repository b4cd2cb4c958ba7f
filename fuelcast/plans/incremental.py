"""Incrementally apply a batch to the existing silver and gold tables without a full rebuild.

Both tables are partitioned by ``effective_date``, and only changed partitions are rewritten. Each batch has its
own journal directory; rerunning a step with that directory resumes it, or is a no-op if it already completed.
"""

import logging
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import create_literal_df
from fuelcast.operators.cleaning import (
    project_to_silver,
    trim_event_id,
    deduplicate_events,
    with_price_problem,
)
from fuelcast.operators.features import (
    ordered_series_window,
    aggregate_daily_prices,
    with_gold_features,
    build_gold_features,
    with_geohash,
)
from fuelcast.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    null_safe_join,
    lookup_join,
    bloom_prefilter,
    anti_join,
)
from fuelcast.plans.jobs import rules_or_default
from fuelcast.schemas import (
    GOLD_SCHEMA,
    MARKET_KEYS,
    POSITION_COLUMNS,
    REPORT_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SILVER_SCHEMA,
    TEXT,
    schema_of,
)
from fuelcast.sources.files import Folder
from fuelcast.sources.updates import (
    PartitionedTable,
    Rewrite,
    commit_once,
    write_low_cardinality_partitions,
)
from fuelcast.workspace import materialize

log = logging.getLogger(__name__)

# Columns that determine which series and day an event is aggregated into.
_PLACEMENT_COLUMNS = ("effective_date", *MARKET_KEYS, "brand", *POSITION_COLUMNS)
# Writes of up to this many new rows are repartitioned into a few files. Larger writes skip the shuffle.
_GATHERED_ROWS = 500_000

CHANGE_LOG_SCHEMA = schema_of(
    event_id=TEXT,
    change_type=TEXT,
    before=StructType([SILVER_SCHEMA[name] for name in _PLACEMENT_COLUMNS]),
    after=StructType([SILVER_SCHEMA[name] for name in REPORT_COLUMNS]),
    ingested_at=SILVER_SCHEMA["ingested_at"].dataType,
)


@dataclass(frozen=True)
class MergeCounts:
    """Number of events inserted, updated and removed by a merge."""

    inserted: int = 0
    updated: int = 0
    removed: int = 0


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a handle to the silver table that supports in-place updates."""
    return PartitionedTable(spark, path, SILVER_SCHEMA, "effective_date")


def gold_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a handle to the gold table that supports in-place updates."""
    return PartitionedTable(spark, path, GOLD_SCHEMA, "effective_date")


def plan_changes(stored: DataFrame, batch_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one ``CHANGE_LOG_SCHEMA`` row per event that a raw batch inserts, updates or removes.

    The latest incoming version of an event applies if the event is new or the version is strictly newer than
    the stored one. If it fails the price rules, the event is deleted. Both sides of the join have one row per
    event, and the stored side is Bloom-filtered by the incoming IDs before the shuffle.
    """
    incoming_df = with_price_problem(deduplicate_events(batch_df), rules).select(
        "event_id",
        *to_aliased_columns(
            delivered_at="collected_at_ts",
            after=F.when(F.col("price_problem").isNull(), F.struct(*REPORT_COLUMNS)),
        ),
    )
    existing_df = stored.select(
        "event_id",
        *to_aliased_columns(
            stored_at="collected_at_ts", before=F.struct(*_PLACEMENT_COLUMNS)
        ),
    )
    existing_df = bloom_prefilter(existing_df, trim_event_id(batch_df), ["event_id"])
    change_type = "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'removed' ELSE 'updated' END"
    return (
        incoming_df.join(existing_df, "event_id", "left")
        .filter("if(before IS NULL, after IS NOT NULL, delivered_at > stored_at)")
        .select(
            "event_id",
            *to_aliased_columns(change_type=change_type),
            "before",
            "after",
            *to_aliased_columns(ingested_at=F.now()),
        )
    )


def read_changes(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read the change log that ``merge_delivery`` wrote to a journal. Filters on ``change_type`` prune partitions."""
    return (
        spark.read.schema(CHANGE_LOG_SCHEMA)
        .parquet(f"{journal_path}/changes")
        .select(*CHANGE_LOG_SCHEMA.names)
    )


def merge_delivery(
    batch_df: DataFrame,
    silver_path: str,
    journal_path: str,
    rules: DataFrame | None = None,
) -> MergeCounts:
    """Merge raw reports into the existing silver table, applying corrections and late-arriving reports."""
    spark = batch_df.sparkSession
    silver = silver_table(spark, silver_path)
    journal = Folder(spark, journal_path)
    changed_dates_df = None
    # Persist the change log before modifying the table; it cannot be recomputed afterwards.
    if journal.read_record("counts.json") is None:
        planned_changes_df = plan_changes(
            silver.read(), batch_df, rules_or_default(spark, rules)
        )
        planned_counts, changed_dates_df = _write_changes(
            planned_changes_df, journal / "changes"
        )
        journal.write_record("counts.json", asdict(planned_counts))
    counts = MergeCounts(**journal.read_record("counts.json"))

    def plan_rewrites() -> list[Rewrite]:
        changes_df = read_changes(spark, journal_path)
        # Change logs written by earlier releases have no ingestion timestamp.
        ingested_at = F.coalesce("ingested_at", F.now())
        upserts_df = project_to_silver(
            changes_df.filter("after IS NOT NULL").select("after.*", "ingested_at"),
            ingested_at,
        )
        stale_keys_df = _explode_placements(
            changes_df.filter("change_type != 'inserted'")
        ).select("event_id", "effective_date")
        # Only a resumed merge needs to read the changed dates back from the change log.
        partitions_df = (
            _explode_placements(changes_df)
            if changed_dates_df is None
            else changed_dates_df
        )
        is_small_write = counts.inserted + counts.updated <= _GATHERED_ROWS
        return [
            silver.upsert(
                upserts_df,
                ["event_id"],
                partitions_df,
                materialize(stale_keys_df),
                gather=is_small_write,
            )
        ]

    commit_once(spark, journal / "silver", plan_rewrites)
    log.info("Merged a delivery into %s: %s", silver_path, counts)
    return counts


def get_affected_days(changes_df: DataFrame) -> DataFrame:
    """Return the distinct series-day keys of changed events, both before and after the change."""
    return (
        with_geohash(_explode_placements(changes_df))
        .select(*SERIES_DAY_KEYS)
        .distinct()
    )


def refresh_gold(
    spark: SparkSession, silver_path: str, gold_path: str, journal_path: str
) -> DataFrame | None:
    """Incrementally refresh gold from the merge recorded in ``journal_path``.

    Only affected days are re-aggregated from silver. The other days of an affected series are read from
    gold, and its rows are replaced starting at the row preceding the first affected day.
    If the gold table does not exist yet, it is built in full.

    Returns the affected series if this call computed them, for reuse by ``with_series_touched``.
    """
    silver, gold = silver_table(spark, silver_path), gold_table(spark, gold_path)
    series_df = None

    def plan_rewrites() -> list[Rewrite]:
        nonlocal series_df
        existing_dates = gold.stored_partitions()
        if not existing_dates:
            return [Rewrite(gold, build_gold_features(silver.read()))]
        days_df = materialize(get_affected_days(read_changes(spark, journal_path)))
        series_df = materialize(
            days_df.groupBy(*SERIES_KEYS).agg(
                *to_aliased_columns(first_touched="min(effective_date)")
            )
        )
        observations_df, day_keys_df = with_geohash(
            silver.read(silver.partitions_of(days_df))
        ), broadcast_if_small(days_df)
        recomputed_df = null_safe_join(
            aggregate_daily_prices(
                bloom_prefilter(observations_df, days_df, SERIES_DAY_KEYS)
            ),
            day_keys_df,
            SERIES_DAY_KEYS,
            "left_semi",
        )
        # Bloom filter false positives are dropped by the join with the affected series below.
        history_df = bloom_prefilter(
            gold.read().select(*recomputed_df.columns), series_df, SERIES_KEYS
        )
        restated_days_df = days_df.filter(
            F.col("effective_date").cast("string").isin(sorted(existing_dates))
        )
        features_df = with_gold_features(
            _replace_days(history_df, restated_days_df, recomputed_df)
        )
        features_df = features_df.withColumn(
            "next_date", F.lead("effective_date").over(ordered_series_window())
        )
        affected_df = null_safe_join(
            features_df, broadcast_if_small(series_df), SERIES_KEYS
        )
        upserts_df = materialize(
            affected_df.filter(
                "next_date IS NULL OR next_date >= first_touched"
            ).select(*GOLD_SCHEMA.names)
        )
        replaced_keys_df = upserts_df.select(*SERIES_DAY_KEYS).unionByName(days_df)
        # The replaced range is contiguous, so one start date per series identifies the rows to delete.
        dates_df = upserts_df.select(*SERIES_DAY_KEYS).unionByName(
            series_df.withColumnRenamed("first_touched", "effective_date")
        )
        start_dates_df = materialize(
            dates_df.groupBy(*SERIES_KEYS).agg(
                *to_aliased_columns(effective_date="min(effective_date)")
            )
        )
        return [
            gold.upsert(
                upserts_df,
                SERIES_KEYS,
                replaced_keys_df,
                start_dates_df,
                gather=upserts_df.count() <= _GATHERED_ROWS,
                onwards=True,
            )
        ]

    commit_once(spark, f"{journal_path}/gold", plan_rewrites)
    return None if series_df is None else series_df.select(*SERIES_KEYS)


def with_change_type(silver: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Label each row of a merged silver table as 'inserted', 'updated' or 'kept'.

    All rows written by a merge share one ingestion timestamp, so inserts need no lookup. If the remaining
    changes are still too large to broadcast, rows ingested before the merge bypass the join to avoid a shuffle.
    """
    ingested_at = F.unix_micros("ingested_at")
    (merged_at,) = changes_df.select(ingested_at).first() or (None,)
    revisions_df = (
        changes_df
        if merged_at is None
        else changes_df.filter("change_type != 'inserted'")
    )
    change_types_df = materialize(revisions_df.select("event_id", "change_type"))
    if fits_broadcast(change_types_df):
        joined_df = silver.join(F.broadcast(change_types_df), "event_id", "left")
    else:
        is_before_merge = F.coalesce(ingested_at < F.lit(merged_at), F.lit(False))
        joined_df = silver.filter(~is_before_merge).join(
            change_types_df, "event_id", "left"
        )
        joined_df = joined_df.unionByName(
            silver.filter(is_before_merge), allowMissingColumns=True
        )
    default_change_type = F.when(ingested_at == F.lit(merged_at), "inserted").otherwise(
        "kept"
    )
    return joined_df.withColumn(
        "change_type", F.coalesce("change_type", default_change_type)
    )


def with_series_touched(
    gold: DataFrame, changes_df: DataFrame, series_df: DataFrame | None = None
) -> DataFrame:
    """Flag the rows of a refreshed gold table whose series was affected by the merge.

    Pass the result of ``refresh_gold`` as ``series_df`` to avoid rereading the change log.
    """
    if series_df is None:
        series_df = materialize(
            with_geohash(_explode_placements(changes_df))
            .select(*SERIES_KEYS)
            .distinct()
        )
    flagged_df = lookup_join(
        gold, series_df.withColumn("series_touched", F.lit(True)), SERIES_KEYS
    )
    return flagged_df.na.fill(False, ["series_touched"])


def _write_changes(changes_df: DataFrame, path: str) -> tuple[MergeCounts, DataFrame]:
    """Write a change log and return its counts and changed dates, collected as observed metrics during the write."""
    observation = Observation()
    change_types = [field.name for field in fields(MergeCounts)]
    count_exprs = {
        change_type: f"count_if(change_type = '{change_type}')"
        for change_type in change_types
    }
    dates_expr = "array_union(collect_set(string(before.effective_date)), collect_set(string(after.effective_date)))"
    write_low_cardinality_partitions(
        changes_df.observe(
            observation, *to_aliased_columns(**count_exprs, days=dates_expr)
        ),
        path,
        "change_type",
        len(change_types),
    )
    metrics = observation.get
    dates_df = create_literal_df(
        changes_df.sparkSession,
        [[day] for day in metrics["days"]],
        StructType([SILVER_SCHEMA["effective_date"]]),
    )
    return (
        MergeCounts(
            **{change_type: metrics[change_type] for change_type in change_types}
        ),
        dates_df,
    )


def _replace_days(
    history_df: DataFrame, days: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Drop ``days`` from the daily prices in ``history_df`` and add the rows of ``recomputed_df``."""
    prices_df = history_df.withColumn("stored", F.lit(True)).unionByName(
        recomputed_df.withColumn("stored", F.lit(False))
    )
    stale_keys_df = days.withColumn("stored", F.lit(True))
    # Group in the same key order as the series windows so that they need no extra shuffle or sort.
    return anti_join(
        prices_df,
        stale_keys_df,
        [*SERIES_DAY_KEYS, "stored"],
        grouped_by=SERIES_KEYS[::-1],
    ).drop("stored")


def _explode_placements(changes_df: DataFrame) -> DataFrame:
    """Explode each change into one or two rows holding the before and after values of ``_PLACEMENT_COLUMNS``."""
    after_fields = ", ".join(f"after.{name}" for name in _PLACEMENT_COLUMNS)
    exploded_df = changes_df.selectExpr(
        "event_id", f"inline(array(before, struct({after_fields})))"
    )
    return exploded_df.filter("effective_date IS NOT NULL")
