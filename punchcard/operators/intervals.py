"""Range and interval joins that Spark would otherwise run as nested loop joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_date,
)

from punchcard.functions.arithmetic import only
from punchcard.operators.ordered import running_max, running_sum, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.sources.storage import stage

# The bins of each level are four times as wide as those of the level below.
_LEVEL_BITS = 2
_MAX_DAY_OFFSET = 2**31


def join_periods(
    df: DataFrame, date_col: str, periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every period containing its date. Bounds are inclusive; null is unbounded.

    A period spans at most two bins at the lowest level whose bins are at least as wide, and a row
    falls in one bin per level in use. This allows an equi-join on the bin, so neither side has to
    be small, and a few unbounded periods cost no more than short ones. ``periods`` is read twice.
    """
    low, high, day = (
        unix_date(name).cast("bigint") for name in (start_col, end_col, date_col)
    )
    low = coalesce(low, lit(-_MAX_DAY_OFFSET))
    high = coalesce(high, lit(_MAX_DAY_OFFSET))
    bits = ceil(length(F.bin(high - low)) / _LEVEL_BITS).cast("int") * _LEVEL_BITS
    periods_with_level = periods.where(low <= high).withColumn("_bits", bits)
    levels = lit(
        [bits for bits, in periods_with_level.select("_bits").distinct().collect()]
    )

    def to_bin(epoch_day: Column) -> Column:
        return call_function("shiftright", epoch_day, col("_bits"))

    binned = periods_with_level.withColumn(
        "_bin", explode(sequence(to_bin(low), to_bin(high)))
    )
    return (
        df.withColumn("_bits", explode(levels.cast("array<int>")))
        .withColumn("_bin", to_bin(day))
        .join(binned, ["_bits", "_bin"])
        .where(day.between(low, high))
        .drop("_bits", "_bin")
    )


def join_overlapping_intervals(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return overlapping pairs per group, as ``left`` and ``right`` structs with their ``overlap``.

    Both sides hold integer intervals ``[low, high)``, which must be disjoint within a side and
    group. Each pair can then be detected at the later of its two starts, so one sweep over the
    start points finds all pairs, and no task has to hold a whole group.
    """

    def to_start_events(df: DataFrame, side: str) -> DataFrame:
        interval = struct("low", *df.drop("low", *group_cols).columns).alias(f"_{side}")
        return df.where("low < high").select(
            *group_cols, "low", lit(side).alias("_side"), interval
        )

    events = stage(
        union_all([to_start_events(left, "left"), to_start_events(right, "right")])
    )
    latest = {"left": running_max("_left"), "right": running_max("_right")}
    return (
        prefix_scan(events, group_cols, ["low", "_side"], **latest)
        .withColumn("overlap", least("left.high", "right.high") - col("low"))
        .where(isnotnull("left") & isnotnull("right") & (col("overlap") > 0))
        .select(*group_cols, "left", "right", "overlap")
    )


def with_overlap_lengths(
    intervals: DataFrame,
    covering_intervals: DataFrame,
    group_cols: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    """Add a column for each of ``kinds``: the total overlap with covering intervals of that ``kind``.

    Both sides hold integer intervals ``[low, high)`` and are matched within groups. The rows of
    ``intervals`` must be distinct. A sweep line replaces an overlap join and aggregation: endpoints
    are sorted, and running totals give the covered length below each one. No pairs are
    materialized, and no task has to hold a whole group.
    """
    endpoints = expr("stack(2, low, 1, high, -1)").alias("_at", "_turn")
    position, delta = col("_at"), col("_turn")
    query_events = intervals.select(
        *group_cols, struct("*").alias("_interval"), endpoints
    )
    events = stage(
        union_all(
            [
                query_events,
                covering_intervals.select(
                    *group_cols, col("kind").alias("_kind"), endpoints
                ),
            ]
        )
    )
    steps = {}
    for index, kind in enumerate(kinds):
        steps[f"_open_{index}"] = running_sum(only(delta, col("_kind") == kind))
        steps[f"_since_{index}"] = running_sum(
            only(delta * position, col("_kind") == kind)
        )

    def sum_overlap(index: int) -> Column:
        covered_below = position * col(f"_open_{index}") - col(f"_since_{index}")
        return F.sum(-delta * covered_below).alias(kinds[index])

    # Endpoints at the same position add no coverage below it, so ties need no tiebreaker.
    return (
        prefix_scan(events, group_cols, ["_at"], **steps)
        .where("_interval IS NOT NULL")
        .groupBy(*(col("_interval")[name].alias(name) for name in intervals.columns))
        .agg(*map(sum_overlap, range(len(kinds))))
    )
