"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles with cent precision. Floating-point sums depend on row order, so
amounts are summed as integer cents and converted back at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

from punchcard.functions import ColumnOrName, as_column
from punchcard.functions.arithmetic import only, total


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents; null if it is null or not finite."""
    return rint(as_column(amount) * 100).try_cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount."""
    return as_column(cents) / 100.0


def sum_cents(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the sum of the amounts in cents, or 0 if there are no values."""
    return total(to_cents(amount), condition)


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no values."""
    return from_cents(sum_cents(amount, condition))


def avg_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return mean_from_cents(only(to_cents(amount), condition))


def mean_from_cents(cents: ColumnOrName) -> Column:
    """Return the mean of the non-null cent values as an amount, or null if there are none."""
    return try_divide(from_cents(F.sum(cents)), count(cents))
