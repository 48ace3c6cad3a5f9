"""Sums, means and percentages that are deterministic regardless of partitioning.

Every measure is an integer or has two decimal places, so all are summed as integer hundredths. This
is exact and much cheaper than Spark's decimal sums, which widen beyond 64 bits. Rounding never uses
floating point, so a value exactly halfway between two cents always rounds away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
SCORE_TYPE = "decimal(3,2)"
PERCENT_TYPE = "decimal(5,2)"


def to_hundredths_sql(value: str) -> str:
    """Build SQL that scales a value with up to two decimals to integer hundredths, e.g. cents."""
    return f"bigint(({value}) * 100L)"


def to_money(amount: str) -> Column:
    return F.expr(f"CAST({amount} AS {MONEY_TYPE})")


def to_money_or_zero(amount: str) -> Column:
    return to_money(f"coalesce({amount}, 0)")


def sum_money(amount: str) -> Column:
    return to_money(f"sum({to_hundredths_sql(amount)}) * 0.01")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.expr(f"try_divide(CAST({numerator} AS double), {denominator})")


def mean(value: str) -> Column:
    """Return the unrounded mean of non-null values. ``avg`` would limit decimals to six places."""
    return safe_divide(f"sum({to_hundredths_sql(value)})", f"100 * count({value})")


def rounded_divide_sql(numerator: str, count: str) -> str:
    """Build SQL for integer division that rounds half away from zero; null if the count is 0."""
    rounding_offset = f"if({numerator} < 0, -1, 1) * ({count})"
    return f"((2 * ({numerator}) + {rounding_offset}) DIV if({count} = 0, NULL, 2 * ({count})))"


def rounded_ratio(numerator: str, count: str, result_type: str = MONEY_TYPE) -> Column:
    """Divide by a count and round to two decimal places, returning null if the count is 0."""
    return _from_hundredths(
        rounded_divide_sql(to_hundredths_sql(numerator), count), result_type
    )


def rounded_mean(value: str, result_type: str = MONEY_TYPE) -> Column:
    return _from_hundredths(
        rounded_divide_sql(f"sum({to_hundredths_sql(value)})", f"count({value})"),
        result_type,
    )


def percent(part: str, whole: str) -> Column:
    return rounded_ratio(f"100 * ({part})", whole, PERCENT_TYPE)


def percent_of_rows(condition: str) -> Column:
    """Return an aggregate for the percentage of rows in a group that match the condition."""
    return percent(f"count_if({condition})", "count(*)")


def percent_of_total(count: str) -> Column:
    """Return each row's percentage of the column total. Intended for small, aggregated results."""
    return percent(count, f"sum({count}) OVER ()")


def strip_leading_zero(number_text: Column) -> Column:
    """Format ``0.50`` as ``.50`` to match how the dashboard displays amounts and ratings."""
    return F.regexp_replace(number_text, r"^0\.", ".")


def _from_hundredths(hundredths: str, result_type: str) -> Column:
    return F.expr(f"CAST({hundredths} * 0.01 AS {result_type})")
