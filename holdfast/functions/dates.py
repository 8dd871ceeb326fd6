"""Date expressions. Months are first-of-month dates; periods are ``YYYYMM`` integers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast is too lenient: it also accepts "2024", "2024-1-5", padded strings and a trailing time.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in strict ``YYYY-MM-DD`` format."""
    date_str = F.col(col_name)
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(col_name: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``. ``date_format`` would shift times in the session zone's DST gap."""
    return F.substring(F.col(col_name).cast("string"), 1, 19)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def to_period(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a ``YYYYMM`` period."""
    return F.year(date_col) * 100 + F.month(date_col)


def period_before(date_col: Column | str, months: int) -> Column:
    """Return the period ``months`` calendar months before a date or timestamp."""
    return to_period(F.add_months(date_col, -months))


def validate_period(col_name: str = "period_int") -> Column:
    """Return a period column unchanged, failing the query if a value is not a valid ``YYYYMM`` month."""
    period = F.col(col_name)
    is_valid = (period % 100).between(1, 12) & period.between(101, 999912)
    error_message = F.format_string(f"{col_name} %s is not a real YYYYMM month", period)
    return F.when(is_valid, period).otherwise(F.raise_error(error_message))


def period_to_date(col_name: str = "period_int") -> Column:
    """Convert a period column to the first day of its month."""
    period = F.col(col_name)
    return F.make_date((period / 100).cast("int"), period % 100, F.lit(1))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def months_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return :func:`calendar_months_between`, or null if ``start`` is in a later month than ``end``."""
    months = calendar_months_between(start, end)
    return F.when(months >= 0, months)
