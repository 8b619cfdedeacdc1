"""Seeded assignment and sampling that do not depend on row order or partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from punchcard.functions import ColumnOrName
from punchcard.functions.chance import integer_between, uniform, weighted_choice
from punchcard.functions.codes import look_up
from punchcard.functions.money import from_cents
from punchcard.operators.ordered import row_number, prefix_scan
from punchcard.sources.storage import stage


def choice_by_class(
    draw: Column,
    class_col: ColumnOrName,
    weights_by_class: Mapping[str, Mapping],
    default_class: str,
) -> Column:
    """Return a weighted random choice, using the weights for the row's ``class_col`` value."""
    choices = {
        name: weighted_choice(draw, weights)
        for name, weights in weights_by_class.items()
    }
    return look_up(class_col, choices, choices[default_class])


def amount_by_class(
    draw: Column,
    class_col: ColumnOrName,
    ranges: Mapping[str, Sequence[float]],
    default_class: str,
) -> Column:
    """Sample a whole-cent amount uniformly from the range for the row's ``class_col`` value."""
    cents_by_class = {
        name: integer_between(draw, lit(round(low * 100)), lit(round(high * 100)))
        for name, (low, high) in ranges.items()
    }
    return from_cents(look_up(class_col, cents_by_class, cents_by_class[default_class]))


def sample_by_month(
    df: DataFrame, key_col: str, date_col: str, weights: Sequence[float], seed: int
) -> DataFrame:
    """Sample rows at a rate of their month's weight over the maximum weight. Drop null dates."""
    if len(weights) != 12:
        raise ValueError("give one weight per month, January first")
    rates = {month: weight / max(weights) for month, weight in enumerate(weights, 1)}
    return df.where(
        uniform(seed, "monthly sample", key_col)
        < look_up(F.month(date_col), rates, 0.0)
    )


def draw_with_replacement(
    draws_df: DataFrame,
    draw_key_cols: Sequence[str],
    population_df: DataFrame,
    key_col: str,
    *,
    by: str,
    weights: Mapping[str, float],
    seed: int,
) -> DataFrame:
    """Join each row of ``draws_df`` to a population row using weighted sampling with replacement.

    A row's weight is looked up from its ``by`` column and defaults to 1. Each draw picks a weight
    class and then a row number within it, which makes the lookup an equi-join.
    """
    weight = look_up(by, {value: float(w) for value, w in weights.items()}, 1.0)
    weighted_df = population_df.withColumn("_weight", weight)
    numbered_df = stage(
        prefix_scan(weighted_df, ["_weight"], [key_col], _place=row_number())
    )
    # Safe to collect: one row per distinct weight, so at most len(weights) + 1 rows.
    class_sizes = dict(sorted(numbered_df.groupBy("_weight").count().collect()))
    class_weights = {w: w * size for w, size in class_sizes.items()} or {1.0: 1}

    sampled_class = weighted_choice(
        uniform(seed, "class", *draw_key_cols), class_weights
    )
    class_size = look_up("_weight", class_sizes, 0)
    position = integer_between(
        uniform(seed, "place", *draw_key_cols), lit(1), class_size
    )
    return (
        draws_df.withColumn("_weight", sampled_class)
        .withColumn("_place", position)
        .join(numbered_df, ["_weight", "_place"])
        .drop("_weight", "_place")
    )
