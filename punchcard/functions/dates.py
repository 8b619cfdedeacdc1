"""Calendar arithmetic. Period filters use plain date ranges to allow Parquet predicate pushdown."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit, timestamp_add, trunc, unix_micros

from punchcard.functions import ColumnOrName, as_column


def shift_months(day: date, months: int) -> date:
    """Shift a date by a number of months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def quarter_start(day: date) -> date:
    """Return the first day of a date's calendar quarter."""
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def in_months(date_col: ColumnOrName, start: date, months: int = 1) -> Column:
    """Check whether a date is in the ``months`` calendar months from the month of ``start``."""
    first_day = start.replace(day=1)
    return (as_column(date_col) >= first_day) & (
        as_column(date_col) < shift_months(first_day, months)
    )


def in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether a date is in the given calendar year."""
    return in_months(date_col, date(year, 1, 1), 12)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return trunc(date_col, "month")


def period_start(date_col: ColumnOrName, grain: str) -> Column:
    """Truncate a date to its day, week (starting Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return as_column(date_col) if grain == "day" else trunc(date_col, grain)


def days_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Count the days from a date to ``as_of``; negative for dates after ``as_of``."""
    return datediff(lit(as_of), date_col)


def month_boundaries_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Count the month boundaries crossed between a date and ``as_of``."""
    return (as_of.year - F.year(date_col)) * 12 + as_of.month - F.month(date_col)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    utc = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return utc.cast("date")
