"""Audit the curation of a raw batch: rejected rows, rejection reasons and versions dropped by deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators import cleaning
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.joins import broadcast_if_small
from fuelcast.operators.ordering import OrderedGroups, lead, row_number
from fuelcast.operators.quantiles import quantile, rank_distinct_values
from fuelcast.operators.skew import detect_hot_keys
from fuelcast.schemas import BRONZE_SCHEMA, MARKET_KEYS, REPORT_COLUMNS
from fuelcast.workspace import materialize
from fuelcast.workspace import materialize

# Salt for the final ranking, which selects each event's latest version. All other salts are input partition IDs.
_FINAL_ROUND = -1


def find_rejected_reports(bronze_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every raw row that curation rejects, unchanged, with the first ``reason`` that applies.

    Hot event IDs are salted by input partition (the ``heat`` column), and only the top row per salt enters the final
    ranking. The other rows keep their salt, so even exact duplicates are not all shuffled to a single task.
    """
    tiebreakers = [F.asc_nulls_last(f"raw.{name}") for name in BRONZE_SCHEMA.names]
    sort_order = [*cleaning.latest_version_order(), *tiebreakers]
    is_top_ranked = (
        F.row_number().over(Window.partitionBy("event_id", "heat").orderBy(*sort_order))
        == 1
    )

    reports_df = cleaning.normalize(
        bronze_df.withColumn("raw", F.struct(*BRONZE_SCHEMA.names)), keep=["raw"]
    )
    reports_df = reports_df.withColumns(
        {"defect": cleaning.first_failed_check(), "heat": F.lit(_FINAL_ROUND)}
    )
    is_hot_key = detect_hot_keys(cleaning.trim_event_id(bronze_df), ["event_id"])
    if is_hot_key is not None:
        salted_df = reports_df.filter(is_hot_key).withColumn(
            "heat", F.spark_partition_id()
        )
        reports_df = reports_df.filter(~is_hot_key).union(
            salted_df.withColumn(
                "heat", F.when(is_top_ranked, _FINAL_ROUND).otherwise(F.col("heat"))
            )
        )
    return (
        cleaning.with_price_problem(
            reports_df.withColumn(
                "wins", is_top_ranked & (F.col("heat") == _FINAL_ROUND)
            ),
            rules,
        )
        .selectExpr(
            "raw.*", "coalesce(defect, if(wins, price_problem, 'superseded')) AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def compute_curation_funnel(bronze_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the raw rows per feed and day, and how many each curation step dropped or kept.

    Superseded versions are never ranked: their count is the complete rows minus the rows left after deduplication.
    """
    group_keys = ["source_api", "effective_date"]
    completeness_status = F.when(cleaning.is_incomplete(), "incomplete").otherwise(
        "complete"
    )
    raw_status_df = cleaning.normalize(bronze_df).select(
        *group_keys, completeness_status.alias("fate")
    )
    deduplicated_df = cleaning.with_price_problem(
        cleaning.deduplicate_events(bronze_df), rules
    )
    final_status_df = deduplicated_df.selectExpr(
        *group_keys, "coalesce(price_problem, 'kept') AS fate"
    )
    is_raw_row = "fate IN ('complete', 'incomplete')"
    return (
        raw_status_df.union(final_status_df)
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                raw_rows=f"count_if({is_raw_row})",
                incomplete_rows="count_if(fate = 'incomplete')",
                superseded_rows=f"count_if(fate = 'complete') - count_if(NOT {is_raw_row})",
                no_rule_rows="count_if(fate = 'no_price_rule')",
                out_of_range_rows="count_if(fate = 'price_out_of_range')",
                kept_rows="count_if(fate = 'kept')",
            )
        )
    )


def build_revision_history(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct versions of each event that has several, ranked latest first, with the changed columns."""
    versions_df = cleaning.drop_incomplete(cleaning.normalize(bronze_df)).distinct()
    changed_columns_sql = ", ".join(
        f"if({name} <=> older.{name}, NULL, '{name}')" for name in REPORT_COLUMNS
    )
    return (
        OrderedGroups.of(
            versions_df,
            ["event_id"],
            cleaning.latest_version_order(),
            sized_by=cleaning.trim_event_id(bronze_df),
        )
        .add(
            version_rank=row_number(),
            older=lead(f"struct({', '.join(REPORT_COLUMNS)})"),
        )
        .rows()
        .filter("version_rank > 1 OR older IS NOT NULL")
        .selectExpr(
            "event_id",
            "int(version_rank) AS version_rank",
            "collected_at_ts",
            "price",
            "older.price AS previous_price",
            f"if(older IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )


def reconcile_replay(
    original_df: DataFrame, replayed_df: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the events that would be added, lost or changed if a replayed batch overwrote the dates it covers."""
    replayed_dates_df = materialize(
        cleaning.parse_date(replayed_df).select("effective_date").distinct()
    )
    old_df = cleaning.curate(original_df, rules).join(
        broadcast_if_small(replayed_dates_df), "effective_date", "left_semi"
    )
    new_df = cleaning.curate(replayed_df, rules)
    report_struct = F.struct(*REPORT_COLUMNS)
    return (
        old_df.select("event_id", report_struct.alias("old"))
        .join(new_df.select("event_id", report_struct.alias("new")), "event_id", "full")
        .filter("NOT old <=> new")
        .select(
            "event_id",
            *to_aliased_columns(
                difference="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'missing' ELSE 'changed' END",
                old_date="old.effective_date",
                old_price="old.price",
                new_date="new.effective_date",
                new_price="new.price",
            ),
        )
    )


def evaluate_price_rules(bronze_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare reported prices with the allowed range per market, including markets with no reports or no rule."""
    deduplicated_df = cleaning.deduplicate_events(bronze_df)
    price_counts_df = materialize(
        deduplicated_df.groupBy(*MARKET_KEYS, "price").count()
    )
    ranked_prices_df = lookup_join(
        rank_distinct_values(price_counts_df, MARKET_KEYS, "price", weight="count"),
        rules,
        MARKET_KEYS,
    )

    def count_events_where(condition: str) -> str:
        return f"if(min_price IS NULL, NULL, coalesce(sum(copies) FILTER (WHERE {condition}), 0))"

    return (
        ranked_prices_df.unionByName(rules, allowMissingColumns=True)
        .groupBy(*MARKET_KEYS, "min_price", "max_price")
        .agg(
            *to_aliased_columns(
                event_count="coalesce(sum(copies), 0)",
                below_rule=count_events_where("price < min_price"),
                above_rule=count_events_where("price > max_price"),
                p01=quantile("price", 0.01),
                p50=quantile("price", 0.5),
                p99=quantile("price", 0.99),
            )
        )
    )
