"""Deterministic pseudorandom column expressions.

``rand(seed)`` depends on how rows are partitioned, so a retried task or a larger cluster changes
its values. These expressions hash the row's key instead. ``salt`` identifies the random stream:
draws with different salts are independent of each other.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from punchcard.functions import ColumnOrName


def uniform(seed: int, salt: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) that depends only on the arguments."""
    key_hash = xxhash64(lit(f"{seed}:{salt}"), *key_columns)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def weighted_choice(draw: Column, weights: Mapping[object, float]) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError("weights must not be negative, and one must be positive")
    positive_weights = {choice: weight for choice, weight in weights.items() if weight}
    *cumulative_weights, total_weight = accumulate(positive_weights.values())
    *choices, last_choice = positive_weights
    case_expr = when(lit(False), last_choice)
    for choice, cumulative_weight in zip(choices, cumulative_weights):
        case_expr = case_expr.when(draw < cumulative_weight / total_weight, choice)
    return case_expr.otherwise(last_choice)


def integer_between(draw: Column, low: Column, high: Column) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return low + floor(draw * (high - low + 1))


def date_between(draw: Column, start: Column, end: Column) -> Column:
    """Sample a date uniformly from ``start`` to ``end``, inclusive."""
    return date_add(
        start, integer_between(draw, lit(0), datediff(end, start)).cast("int")
    )
