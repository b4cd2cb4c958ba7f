"""Date and timestamp expressions. Dates use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Matches an ISO 8601 date with an optional time. A plain cast would also accept year-only or time-only strings.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)?\z"


def iso_date(column: str) -> Column:
    """Trim and parse an ISO 8601 string as a date. Malformed strings and invalid dates become null."""
    trimmed = f"trim({column})"
    return F.expr(
        f"CASE WHEN {trimmed} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({trimmed} AS date) END"
    )


def iso_instant(column: str) -> Column:
    """Trim and parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid values become null."""
    trimmed = f"trim({column})"
    return F.expr(f"""try_cast(CASE
            WHEN {trimmed} NOT RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
            WHEN octet_length({trimmed}) <= length('yyyy-MM-dd') THEN {trimmed} || 'T00:00:00Z'
            WHEN octet_length({trimmed}) <= length('yyyy-MM-dd HH:mm') THEN {trimmed} || ':00Z'
            WHEN endswith({trimmed}, 'Z') OR substring({trimmed}, -6, 1) IN ('+', '-') THEN {trimmed}
            ELSE {trimmed} || 'Z'
        END AS timestamp_ltz)""")


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_micros = f"unix_micros({instant})"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({epoch_days}))")


def micros_since_midnight(date_col: str, instant: str) -> Column:
    """Return the microseconds from midnight UTC on ``date_col`` to ``instant``; negative if ``instant`` is earlier."""
    return F.expr(f"unix_micros({instant}) - unix_date({date_col}) * {MICROS_PER_DAY}")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def month_start(date_col: str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date_col, "month")


def weekend_flag(day_of_week: str) -> Column:
    """Return 1 for Sunday (day 1) and Saturday (day 7), otherwise 0."""
    return F.expr(f"if({day_of_week} IN (1, 7), 1, 0)")
