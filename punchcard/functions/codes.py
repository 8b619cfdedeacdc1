"""Predicates on code columns. Codes are matched exactly, without normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, when

from punchcard.functions import ColumnOrName, as_column


def is_purchase() -> Column:
    """Check whether a transaction is a purchase."""
    return col("transaction_type") == "purchase"


def is_refund() -> Column:
    """Check whether a transaction is a return."""
    return col("transaction_type") == "return"


def is_sold_line() -> Column:
    """Check whether a basket line is not a return; null if ``is_return`` is null."""
    return ~col("is_return")


def is_active_member() -> Column:
    """Check whether a member's account is active."""
    return col("member_status") == "active"


def has_status(status: str) -> Column:
    """Check whether a coupon has the given status."""
    return col("status") == status


def is_activity(activity_type: str) -> Column:
    """Check whether a ledger entry or service record has the given activity type."""
    return col("activity_type") == activity_type


def look_up(code: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up a code in a small mapping, returning ``default`` for null or unmapped codes."""
    code = as_column(code)
    # Start with an always-false branch to support an empty mapping.
    case_expr = when(lit(False), default)
    for key, value in mapping.items():
        case_expr = case_expr.when(code == key, value)
    return case_expr.otherwise(default)


def band(
    value: ColumnOrName, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the label of the first band whose inclusive upper bound is at least the value.

    Values above every bound get ``overflow_label``. Nulls are preserved.
    """
    value = as_column(value)
    case_expr = when(value.isNull(), None)
    for label, upper_bound in upper_bounds.items():
        case_expr = case_expr.when(value <= upper_bound, label)
    return case_expr.otherwise(overflow_label)


def count_by_band(
    value: ColumnOrName, upper_bounds: Mapping[str, float], overflow_label: str
) -> list[Column]:
    """Build a row count aggregate for each :func:`band`, aliased to its label."""
    band_label = band(value, upper_bounds, overflow_label)
    return [
        count_if(band_label == label).alias(label)
        for label in (*upper_bounds, overflow_label)
    ]
