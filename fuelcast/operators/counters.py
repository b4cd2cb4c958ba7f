"""The quality counters and the row gate that guard a layer before it is published."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fuelcast.errors import DataQualityError
from fuelcast.functions.columns import to_aliased_columns


@dataclass(frozen=True)
class QualitySummary:
    """The four counters of a table of reports; see ``quality_counters``."""

    total_rows: int
    null_price_rows: int
    duplicate_event_ids: int
    distinct_stations: int

    @classmethod
    def of(cls, reports: DataFrame) -> "QualitySummary":
        """Count a table now."""
        return cls(**compute_quality_counts(reports).first().asDict())


def compute_row_counts(reports: DataFrame) -> DataFrame:
    """One row: how many reports there are, and how many have a null price. NaN is not null."""
    return reports.agg(
        *to_aliased_columns(
            total_rows="count(*)", null_price_rows="count_if(price IS NULL)"
        )
    )


def compute_key_counts(rows: DataFrame, key: str) -> DataFrame:
    """One row: how many values ``key`` takes, and how many of them repeat. Null is one value."""
    per_value = rows.groupBy(key).count()
    return per_value.agg(
        *to_aliased_columns(
            distinct_values="count(*)", repeated_values="count_if(count > 1)"
        )
    )


def compute_quality_counts(reports: DataFrame) -> DataFrame:
    """One row with all rows, null prices, repeated event ids and distinct stations, from one scan."""
    ids = reports.selectExpr(
        "price IS NULL AS unpriced", "posexplode(array(event_id, station_id))"
    )
    per_id = ids.groupBy(*to_aliased_columns(is_event="pos = 0", id="col")).agg(
        *to_aliased_columns(copies="count(*)", unpriced="count_if(unpriced)")
    )
    return per_id.agg(
        *to_aliased_columns(
            total_rows="coalesce(sum(copies) FILTER (WHERE is_event), 0)",
            null_price_rows="coalesce(sum(unpriced) FILTER (WHERE is_event), 0)",
            duplicate_event_ids="count_if(is_event AND copies > 1)",
            distinct_stations="count_if(NOT is_event)",
        )
    )


def require_row_count(actual_rows: int, minimum_rows: int) -> None:
    """Fail unless a table that was already counted is large enough."""
    if actual_rows < minimum_rows:
        raise DataQualityError(
            f"Too few rows: expected at least {minimum_rows}, found {actual_rows}."
        )


def require_rows(rows: DataFrame, minimum_rows: int = 1) -> DataFrame:
    """Pass ``rows`` on unchanged, or fail if there are too few. Counting stops at the minimum."""
    require_row_count(rows.limit(minimum_rows).count(), minimum_rows)
    return rows
