"""Training row selection and chronological train/validation splitting for the gold table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fuelcast.errors import InsufficientDataError
from fuelcast.functions.literals import sql_literal
from fuelcast.operators.features import ordered_series_window
from fuelcast.operators.ordering import get_nth_row
from fuelcast.schemas import FEATURES, LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import materialize

MINIMUM_TRAINING_ROWS = 10
TRAINING_COLUMNS = ("effective_date", *FEATURES, LABEL)

_REQUIRED_COLUMNS = (
    "avg_price",
    "moving_avg_7d",
    "moving_avg_30d",
    "lag_1d_price",
    LABEL,
)


def is_usable() -> Column:
    """Return whether a gold row has its date, price features and label. False for a series' first and last rows."""
    numeric_checks = (
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in _REQUIRED_COLUMNS
    )
    return F.expr(" AND ".join(["effective_date IS NOT NULL", *numeric_checks]))


def select_training_rows(gold: DataFrame) -> DataFrame:
    """Select the date, features and label from the usable gold rows."""
    return gold.filter(is_usable()).select(*TRAINING_COLUMNS)


def with_label_date(gold: DataFrame) -> DataFrame:
    """Add ``label_date``, the date on which a row's label became available."""
    return gold.withColumn(
        "label_date", F.lead("effective_date").over(ordered_series_window())
    )


def require_training_rows(row_count: int) -> None:
    """Raise ``InsufficientDataError`` if there are too few rows to fit a model."""
    if row_count < MINIMUM_TRAINING_ROWS:
        raise InsufficientDataError(
            f"Training needs {MINIMUM_TRAINING_ROWS} usable rows, found {row_count}."
        )


@dataclass(frozen=True)
class TimeSplit:
    """A chronological train/validation split of a gold table's usable rows. Both sets are filters on that table."""

    gold: DataFrame
    is_early: Column
    train_rows: int
    validation_rows: int

    @property
    def train(self) -> DataFrame:
        return select_training_rows(self.gold).filter(self.is_early)

    @property
    def validation(self) -> DataFrame:
        return select_training_rows(self.gold).filter(~self.is_early)

    @property
    def split_name(self) -> Column:
        """An expression that tags each gold row as 'train', 'validation' or 'unused'."""
        return (
            F.when(~is_usable(), "unused")
            .when(self.is_early, "train")
            .otherwise("validation")
        )


def split_by_time(gold: DataFrame, validation_share: float = 0.2) -> TimeSplit:
    """Hold out the last ``validation_share`` of the usable rows, ordered by date and then by series.

    To avoid a global sort, the cutoff date is found from per-date row counts and only that date's rows
    are ranked. Each set gets at least one row. ``gold`` is scanned twice.
    """
    if not 0 <= validation_share <= 1:
        raise ValueError(
            f"validation_share must lie between 0 and 1, not {validation_share}."
        )
    usable_df = select_training_rows(gold).select(*SERIES_DAY_KEYS)
    counts_by_date = sorted(usable_df.groupBy("effective_date").count().collect())
    total_count = sum(row_count for _, row_count in counts_by_date)
    require_training_rows(total_count)
    train_count = min(
        max(int(total_count * (1 - validation_share)), 1), total_count - 1
    )

    cutoff_rank = train_count
    for cutoff_date, row_count in counts_by_date:
        if cutoff_rank <= row_count:
            break
        cutoff_rank -= row_count
    cutoff_df = materialize(usable_df.filter(F.col("effective_date") == cutoff_date))
    last_train_row = get_nth_row(
        cutoff_df, [F.asc_nulls_last(key) for key in SERIES_KEYS], cutoff_rank
    )
    return TimeSplit(
        gold, _is_at_or_before(last_train_row), train_count, total_count - train_count
    )


def _is_at_or_before(row: Row) -> Column:
    """Return whether a row sorts at or before ``row``. The separate date predicate enables partition pruning."""

    def build_nulls_last_key(values: list[str]) -> str:
        return (
            "array("
            + ", ".join(f"coalesce('a' || {value}, 'b')" for value in values)
            + ")"
        )

    date_sql = sql_literal(row.effective_date)
    key_predicate = f"{build_nulls_last_key(list(SERIES_KEYS))} <= {build_nulls_last_key([sql_literal(row[key]) for key in SERIES_KEYS])}"
    return F.expr(
        f"effective_date <= {date_sql} AND (effective_date < {date_sql} OR {key_predicate})"
    )
