"""Sums, ratios and shares with a defined result for empty groups and zero denominators."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from punchcard.functions import ColumnOrName, as_column

_WIDE_INTEGER = "decimal(38,0)"


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def only(value: ColumnOrName, condition: Column | None) -> Column:
    """Return the value where the condition holds and null elsewhere, which aggregates ignore."""
    return as_column(value) if condition is None else when(condition, as_column(value))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the value over rows matching the condition, returning 0 if there are no values."""
    return or_zero(F.sum(only(value, condition)))


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return or_zero(try_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the numerator as a percentage of the denominator, or 0 if undefined."""
    return ratio(as_column(numerator) * 100.0, denominator)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return try_divide((as_column(current) - as_column(previous)) * 100.0, previous)


def window_sum(value: ColumnOrName, *partition_by: ColumnOrName) -> Column:
    """Sum the value over its window partition.

    Each window partition is processed by a single task, so use this on pre-aggregated rows.
    """
    return F.sum(value).over(Window.partitionBy(*partition_by))


def share(value: ColumnOrName, *partition_by: ColumnOrName) -> Column:
    """Return the value as a percentage of its :func:`window_sum`."""
    return percent(value, window_sum(value, *partition_by))


def precise_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers to 19 decimal places, for ranking rates that doubles cannot distinguish."""
    return ratio(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", numerator, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers to ``scale`` decimal places, rounding half away from zero; 0 if undefined.

    Uses integer arithmetic so that values on a threshold always round the same way.
    """
    num, denom = (
        as_column(operand).cast(_WIDE_INTEGER) for operand in (numerator, denominator)
    )
    divisor = when(denom != 0, F.abs(denom))
    magnitude = integer_divide(F.abs(num) * (2 * 10**scale) + divisor, divisor * 2)
    signed = magnitude * when((num < 0) != (denom < 0), -1).otherwise(1)
    return (or_zero(signed).cast("decimal(19,0)") / 10**scale).cast(
        f"decimal(24,{scale})"
    )


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage from integers, rounded to one decimal as in :func:`rounded_ratio`."""
    return rounded_ratio(as_column(numerator).cast(_WIDE_INTEGER) * 100, denominator, 1)
