"""Date and time expressions. Source timestamps have no time zone, so all are ``timestamp_ntz``."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import quoted

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
SECONDS_PER_DAY = 86_400

# Padded width of month and day names in the item star's date dimension.
PADDED_NAME_WIDTH = 9

# Southern-hemisphere seasons and their months.
SEASONS = {
    "Verano": (12, 1, 2),
    "Otoño": (3, 4, 5),
    "Invierno": (6, 7, 8),
    "Primavera": (9, 10, 11),
}


def timestamp(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit(datetime)`` would use the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def parse_time(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input.

    The pattern rejects the looser formats that a cast would accept, and the cast rejects
    impossible values such as 30 February.
    """
    is_well_formed = f"{text} RLIKE {quoted(TIMESTAMP_PATTERN)}"
    return F.expr(
        f"CASE WHEN {is_well_formed} THEN try_cast({text} AS timestamp_ntz) END"
    )


def elapsed_days(start: str, end: str) -> Column:
    """Return the elapsed time floored to days: 23 hours gives 0 and minus one hour gives -1."""
    return F.expr(f"int(floor(bigint({end} - {start}) / {SECONDS_PER_DAY}))")


def elapsed_minutes(start: str, end: str) -> Column:
    return F.expr(f"double(CAST({end} - {start} AS decimal(20,6))) / 60")


def month_key(date_col: str) -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return F.expr(f"100 * year({date_col}) + month({date_col})")


def to_date_key(date_col: str) -> Column:
    """Return the ``yyyyMMdd`` integer date key used by the item star."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def to_month_index(date_col: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_index_to_date(month_index: str) -> Column:
    """Convert a :func:`to_month_index` value to the first day of that month."""
    return F.expr(f"make_date(int({month_index} DIV 12), {month_index} % 12 + 1, 1)")


def month_name(month: str) -> Column:
    """Return the English name for a month number (1-12)."""
    return F.expr(f"date_format(make_date(2000, {month}, 1), 'MMMM')")


def day_name(day: str) -> Column:
    return F.expr(f"date_format({day}, 'EEEE')")


def pad_name(name: Column) -> Column:
    return F.rpad(name, PADDED_NAME_WIDTH, " ")


def weekday_from_sunday(day: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.expr(f"dayofweek({day}) - 1")


def is_weekend(day: str) -> Column:
    return F.expr(f"weekday({day}) >= 5")


def season(day: str) -> Column:
    cases = (
        f"WHEN month({day}) IN {months} THEN '{name}'"
        for name, months in SEASONS.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")
