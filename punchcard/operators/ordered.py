"""Running totals, row numbers and lag/lead over groups of any size.

A window function processes each group in one task, which fails when one account holds a third of
the rows or when the group is the whole table. :func:`prefix_scan` splits the sorted rows into
equal-sized slices, runs the window within each slice, and adjusts each row with a carry from its
group's other slices. Computing the carry needs only one row per group and slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    first,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from punchcard.functions import ColumnOrName
from punchcard.functions.arithmetic import or_zero
from punchcard.operators.joins import is_broadcastable
from punchcard.operators.relational import null_safe_left_join
from punchcard.operators.slices import with_slices
from punchcard.sources.storage import stage

# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_WORKING_COLUMNS = ("_slice", "_is_last", "_received")


class ScanStep(NamedTuple):
    """Definition of one output column of a prefix scan.

    ``local`` computes a row's state from the window over its own slice. ``handed_over`` computes a
    slice's carry from the state of each slice's last row and the window over those slices.
    ``result`` combines the two; the carry may be null.
    """

    local: Callable[[WindowSpec], Column]
    handed_over: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column], Column]


def prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **steps: ScanStep
) -> DataFrame:
    """Add one column per step, computed within each group sorted by ``order_by``.

    The order must have no ties. It is ascending with nulls last; negate a number for descending.
    """
    group_window = Window.partitionBy(*group_cols)
    carry = struct(
        *(
            s.handed_over(col(n), group_window.orderBy("_slice")).alias(n)
            for n, s in steps.items()
        )
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        *map(asc_nulls_last, order_by)
    )
    states = {name: step.local(slice_window) for name, step in steps.items()}
    results = {n: s.result(col(n), col("_received")[n]) for n, s in steps.items()}
    if is_broadcastable(df):
        # An input small enough to broadcast fits in one slice, so its carry is null.
        local_df = df.withColumn("_slice", lit(0)).withColumns(states)
        null_carry = when(lit(False), carry)
        return (
            local_df.withColumn("_received", null_carry)
            .withColumns(results)
            .drop(*_WORKING_COLUMNS)
        )

    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced_df = with_slices(df, [*group_cols, *order_by], num_slices, "_slice")
    is_last = F.lead("_slice").over(slice_window).isNull()
    # The only full shuffle. Materialize it, since both the carries and the output read from it.
    local_df = stage(sliced_df.withColumns({"_is_last": is_last} | states))
    carry_df = (
        local_df.where("_is_last")
        .withColumns({"_received": carry, "_slices": count("*").over(group_window)})
        .where(col("_slices") > 1)
        .select(*group_cols, "_slice", "_received")
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    return (
        null_safe_left_join(local_df, broadcast(carry_df), [*group_cols, "_slice"])
        .withColumns(results)
        .drop(*_WORKING_COLUMNS)
    )


def running_sum(amount: ColumnOrName) -> ScanStep:
    """Compute the cumulative sum up to and including each row, treating nulls as 0."""
    return ScanStep(
        local=lambda window: F.sum(or_zero(amount)).over(_running_frame(window)),
        handed_over=lambda last_state, window: F.sum(last_state).over(
            _preceding_frame(window)
        ),
        result=lambda local, carry: local + or_zero(carry),
    )


def running_max(value: ColumnOrName) -> ScanStep:
    """Compute the cumulative maximum up to and including each row, ignoring nulls."""
    return ScanStep(
        local=lambda window: F.max(value).over(_running_frame(window)),
        handed_over=lambda last_state, window: F.max(last_state).over(
            _preceding_frame(window)
        ),
        result=greatest,
    )


def row_number() -> ScanStep:
    """Number the rows of each group, starting at 1."""
    return running_sum(lit(1))


def previous(value: ColumnOrName) -> ScanStep:
    """Get the previous row's value (lag), or null for the first row."""
    return ScanStep(
        local=lambda window: struct(
            lag(array(value)).over(window).alias("neighbour"),
            array(value)[0].alias("own"),
        ),
        handed_over=lambda last_state, window: lag(last_state["own"]).over(window),
        result=_neighbour_or_boundary,
    )


def lead(value: ColumnOrName) -> ScanStep:
    """Get the next row's value, or null for the last row."""
    return ScanStep(
        local=lambda window: struct(
            F.lead(array(value)).over(window).alias("neighbour"),
            first(value).over(_running_frame(window)).alias("opening"),
        ),
        handed_over=lambda last_state, window: F.lead(last_state["opening"]).over(
            window
        ),
        result=_neighbour_or_boundary,
    )


def balance_before_floor(amount: ColumnOrName) -> ScanStep:
    """Compute a running balance: the previous balance, floored at zero, plus each amount.

    Each reset to zero writes off the shortfall, and the total written off so far is given by the
    minimum of the unfloored running sum. This reduces the recurrence to two window aggregates.
    """

    def compute_local(window: WindowSpec) -> Column:
        cumsum = F.sum(or_zero(amount)).over(_running_frame(window))
        return struct(
            cumsum.alias("sum"),
            F.min(cumsum).over(_preceding_frame(window)).alias("lowest"),
        )

    def compute_carry(last_state: Column, window: WindowSpec) -> Column:
        offset = or_zero(F.sum(last_state["sum"]).over(_preceding_frame(window)))
        running_min = F.min(
            offset + least(last_state["sum"], last_state["lowest"])
        ).over(_preceding_frame(window))
        return struct(offset.alias("sum"), running_min.alias("lowest"))

    def apply_carry(local: Column, carry: Column) -> Column:
        offset = or_zero(carry["sum"])
        return (
            offset
            + local["sum"]
            - least(lit(0), carry["lowest"], offset + local["lowest"])
        )

    return ScanStep(compute_local, compute_carry, apply_carry)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows, sorted as in :func:`prefix_scan`, ranked in ``place``."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark pushes this limit below the shuffle, so no group is shuffled in full.
        window = Window.partitionBy(*group_cols).orderBy(*map(asc_nulls_last, order_by))
        rank = F.row_number().over(window)
        return df.withColumn("place", rank).where(col("place") <= n)
    ranked_df = prefix_scan(df, group_cols, order_by, place=row_number()).where(
        col("place") <= n
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def _neighbour_or_boundary(local: Column, across_the_cut: Column) -> Column:
    # The lag/lead value is wrapped in an array to distinguish a missing row from a null value.
    return when(local["neighbour"].isNull(), across_the_cut).otherwise(
        local["neighbour"][0]
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
