"""Price responses to tax changes and to price changes by competing brands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators.features import (
    ordered_series_window,
    aggregate_daily_means,
    series_window,
)
from fuelcast.operators.joins import broadcast_if_small, lookup_join
from fuelcast.schemas import MARKET_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import materialize

_REGION_KEYS = (*MARKET_KEYS, "region_code")
_CELL_DAY_KEYS = (*MARKET_KEYS, "geohash", "effective_date")
# Minimum standard deviation of price changes for a correlation to be meaningful.
_MIN_SPREAD = 1e-6


def detect_tax_changes(observations: DataFrame) -> DataFrame:
    """Find the dates on which a region's tax rate, the daily mode of its finite rates, differs from the previous one."""
    return (
        observations.filter(
            "region_code IS NOT NULL AND abs(tax_percent) < double('infinity')"
        )
        .groupBy(*_REGION_KEYS, "effective_date", "tax_percent")
        .count()
        .groupBy(*_REGION_KEYS, *to_aliased_columns(change_date="effective_date"))
        .agg(
            *to_aliased_columns(
                new_rate="min_by(tax_percent, struct(-count, tax_percent))"
            )
        )
        .withColumn(
            "old_rate",
            F.lag("new_rate").over(
                Window.partitionBy(*_REGION_KEYS).orderBy("change_date")
            ),
        )
        .filter("new_rate != old_rate")
    )


def estimate_tax_effects(observations: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate the price effect of each regional tax change using difference-in-differences.

    A station's price change compares its mean over the ``window_days`` starting on the change date with the
    ``window_days`` before. The control group is all stations in the market's regions with no tax change in that
    period. Price changes are computed once per market and date, even if several regions changed on that date.
    """
    tax_changes = materialize(detect_tax_changes(observations))
    event_keys = [*MARKET_KEYS, "change_date"]
    region_event_keys = [*_REGION_KEYS, "change_date"]
    window_dates_sql = f"explode(sequence(change_date - {window_days:d}, change_date + {window_days - 1:d})) AS effective_date"
    event_windows = broadcast_if_small(
        tax_changes.select(*event_keys)
        .distinct()
        .selectExpr(*event_keys, window_dates_sql)
    )
    is_post_change = "effective_date >= change_date"
    price_changes = materialize(
        observations.filter("region_code IS NOT NULL AND station_id IS NOT NULL")
        .groupBy(*_REGION_KEYS, "station_id", "effective_date")
        .agg(*to_aliased_columns(reports="count(*)", price_sum="sum(price)"))
        .join(event_windows, [*MARKET_KEYS, "effective_date"])
        .groupBy(*region_event_keys, "station_id")
        .agg(
            *to_aliased_columns(
                move=f"{_mean_price_sql(is_post_change)} / {_mean_price_sql(f'NOT {is_post_change}')} - 1"
            )
        )
        .groupBy(*region_event_keys)
        .agg(*to_aliased_columns(stations="count(move)", move_sum="sum(move)"))
    )
    overlap_dates_sql = f"explode(sequence(change_date - {window_days - 1:d}, change_date + {window_days:d})) AS change_date"
    control_aggs = to_aliased_columns(
        control_stations="sum(stations)",
        control_move="try_divide(sum(move_sum), sum(stations))",
    )
    control_regions = price_changes.join(
        tax_changes.selectExpr(*_REGION_KEYS, overlap_dates_sql),
        region_event_keys,
        "left_anti",
    )
    return (
        lookup_join(
            tax_changes.join(price_changes, region_event_keys, "left"),
            materialize(control_regions.groupBy(*event_keys).agg(*control_aggs)),
            event_keys,
        )
        .withColumn("region_move", F.try_divide("move_sum", "stations"))
        .selectExpr(
            *region_event_keys,
            "old_rate",
            "new_rate",
            "coalesce(stations, 0) AS region_stations",
            "region_move",
            "coalesce(control_stations, 0) AS control_stations",
            "control_move",
            "region_move - control_move AS price_effect",
        )
    )


def compute_price_leadership(
    observations: DataFrame, max_lead_days: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Cross-correlate each brand's daily log price changes with the mean change of its competitors in the same cell.

    A positive ``lead_days`` means that the brand moves first. The competitor mean is derived from the cell total
    minus the brand's own change, which avoids a pairwise join between brands.
    """
    window = ordered_series_window()
    is_consecutive_day = (
        F.datediff("effective_date", F.lag("effective_date").over(window)) == 1
    )
    log_change = F.when(
        is_consecutive_day, F.log(F.col("avg_price") / F.lag("avg_price").over(window))
    )
    changes = aggregate_daily_means(observations.filter("brand IS NOT NULL")).select(
        *SERIES_DAY_KEYS, log_change.alias("change")
    )
    lead_lag_window = (
        series_window()
        .orderBy(F.unix_date("effective_date"))
        .rangeBetween(-max_lead_days, max_lead_days)
    )
    own_changes = F.map_from_entries(
        F.collect_list(F.struct("effective_date", "change")).over(lead_lag_window)
    )
    changes = materialize(
        changes.filter("change IS NOT NULL").withColumn("own_changes", own_changes)
    )
    cell_totals = materialize(
        changes.groupBy(*_CELL_DAY_KEYS).agg(
            *to_aliased_columns(brands="count(*)", change_sum="sum(change)")
        )
    )

    changes_by_lead = changes.withColumn(
        "lead_days", F.expr(f"explode(sequence({-max_lead_days:d}, {max_lead_days:d}))")
    )
    shifted_changes = changes_by_lead.withColumn(
        "effective_date", F.date_add("effective_date", "lead_days")
    )
    stddevs = "stddev_pop(change)", "stddev_pop(rival_change)"
    can_correlate = (
        f"count(*) >= {min_pairs:d} AND least({', '.join(stddevs)}) >= {_MIN_SPREAD}"
    )
    return (
        lookup_join(shifted_changes, cell_totals, _CELL_DAY_KEYS, "inner")
        .withColumn("own", F.expr("try_element_at(own_changes, effective_date)"))
        .withColumn(
            "rival_change",
            F.expr("try_divide(change_sum - nvl(own, 0), brands - nvl2(own, 1, 0))"),
        )
        .filter("rival_change IS NOT NULL")
        .groupBy(*MARKET_KEYS, "brand", "lead_days")
        .agg(
            *to_aliased_columns(
                pairs="count(*)",
                cells="count(DISTINCT geohash)",
                correlation=f"if({can_correlate}, try_divide(covar_pop(change, rival_change), {' * '.join(stddevs)}), NULL)",
            )
        )
    )


def _mean_price_sql(condition: str) -> str:
    return f"(sum(price_sum) FILTER (WHERE {condition}) / sum(reports) FILTER (WHERE {condition}))"
