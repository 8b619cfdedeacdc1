"""FIFO allocation of point deductions to lots: the oldest points are always spent first."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    trunc,
    try_divide,
    when,
)

from punchcard.functions.arithmetic import only, sum_columns, total
from punchcard.functions.codes import look_up
from punchcard.operators.intervals import (
    with_overlap_lengths,
    join_overlapping_intervals,
)
from punchcard.operators.ordered import balance_before_floor, running_sum, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.programme import AS_OF, POINTS_HOLD_DAYS
from punchcard.sources.storage import Target, child, resolve_output_folder, save, stage
from punchcard.sources.tables import Source, open_tables

_DEDUCTION_POOLS = ("redeemed", "expired", "adjusted")
POOLS = (*_DEDUCTION_POOLS, "pending", "redeemable")


def split_points_pools(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    hold_days: int = POINTS_HOLD_DAYS,
) -> DataFrame:
    """Split each lot into redeemed, expired, adjusted, pending and redeemable points.

    The remaining balance is pending for ``hold_days`` after the lot's date, and redeemable after
    that or if the date is null. Writes the lots to ``points_lots`` and the totals for every member
    in the ledger to ``points_pools``, then returns the lots.
    """
    ledger = _load_ledger(spark, source)
    remaining = col("points") - sum(map(col, _DEDUCTION_POOLS))
    is_pending = col("activity_date") > as_of - timedelta(days=hold_days)
    folder = resolve_output_folder(spark, target, "points_pools")
    lots = match_lots_fifo(ledger).select(
        "point_id",
        "member_id",
        "points",
        *_DEDUCTION_POOLS,
        when(is_pending, remaining).otherwise(0).alias("pending"),
        when(is_pending, 0).otherwise(remaining).alias("redeemable"),
    )
    lots = save(lots, child(folder, "points_lots"))
    by_member = union_all([lots, ledger.select("member_id")]).groupBy("member_id")
    save(by_member.agg(*sum_columns("points", *POOLS)), child(folder, "points_pools"))
    return lots


def trace_spent_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lots consumed by each deduction and how long their points were held.

    There is one row per matched deduction and lot, so the result never has more rows than the
    ledger. ``days_held`` is null if either date is null, and negative if the lot's date is later.
    """
    return _join_deductions_to_lots(
        *_build_ledger_intervals(_load_ledger(spark, source))
    )


def points_vintages(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate point outcomes by accrual month, for estimating breakage.

    ``breakage_pct`` is expired points as a percentage of redeemed plus expired points, or null if
    there are none. ``avg_days_to_redeem`` is the points-weighted average over dated redemptions.
    Undated lots are grouped under a null month.
    """
    lots, deductions = _build_ledger_intervals(_load_ledger(spark, source))
    points = col("points")
    kind = col("kind")
    days = col("days_held")
    accruals = lots.selectExpr(
        "activity_date AS gained_on", "'gained' AS kind", "points"
    )
    weight = only(points.cast("decimal(19,0)"), (kind == "redeemed") & days.isNotNull())
    weighted_days = F.sum(weight * days).cast("double")
    total_weight = F.sum(weight).cast("double")
    return (
        union_all([accruals, _join_deductions_to_lots(lots, deductions)])
        .groupBy(trunc("gained_on", "month").alias("month"))
        .agg(
            *(
                total(points, kind == name).alias(name)
                for name in ("gained", *_DEDUCTION_POOLS)
            ),
            try_divide(weighted_days, total_weight).alias("avg_days_to_redeem"),
        )
        .withColumn("outstanding", col("gained") - sum(map(col, _DEDUCTION_POOLS)))
        .withColumn(
            "breakage_pct", expr("100 * try_divide(expired, redeemed + expired)")
        )
    )


def match_lots_fifo(ledger: DataFrame) -> DataFrame:
    """Return each lot (positive ledger entry) with the points consumed per deduction type.

    Deductions are applied in ID order to the oldest lots with a remaining balance, and any
    shortfall is discarded. Lots and deductions are both modelled as intervals over the member's
    cumulative accrued points, so the allocated amount is the length of their overlap.
    """
    return with_overlap_lengths(
        *_build_ledger_intervals(ledger), ["member_id"], _DEDUCTION_POOLS
    ).drop("low", "high")


def _load_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["member_points"].where(isnotnull("member_id"))


def _build_ledger_intervals(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return lots and deductions as ``[low, high)`` intervals over each member's accrued points."""
    amount = col("points")
    accrued = col("gained")
    balance = col("due")
    kind = look_up(
        "activity_type", {"redeem": "redeemed", "expire": "expired"}, "adjusted"
    )
    entries = ledger.where(col("points_amount") != 0).select(
        "point_id",
        "member_id",
        "activity_date",
        col("points_amount").cast("bigint").alias("points"),
        kind.alias("kind"),
    )
    scans = {
        "gained": running_sum(only(amount, amount > 0)),
        "due": balance_before_floor(amount),
    }
    running_totals = stage(prefix_scan(entries, ["member_id"], ["point_id"], **scans))
    lots = running_totals.where(amount > 0).withColumns(
        {"low": accrued - amount, "high": accrued}
    )
    bounds = {
        "low": accrued - (balance - amount),
        "high": accrued - greatest(balance, lit(0)),
    }
    deductions = (
        running_totals.where(amount < 0).withColumns(bounds).where("low < high")
    )
    return lots.drop("kind", *scans), deductions.drop("points", *scans)


def _join_deductions_to_lots(lots: DataFrame, deductions: DataFrame) -> DataFrame:
    lot, deduction = col("left"), col("right")
    return join_overlapping_intervals(
        lots.drop("points"), deductions, ["member_id"]
    ).select(
        "member_id",
        deduction["point_id"].alias("deduction_id"),
        lot["point_id"].alias("lot_id"),
        deduction["kind"].alias("kind"),
        col("overlap").alias("points"),
        lot["activity_date"].alias("gained_on"),
        datediff(deduction["activity_date"], lot["activity_date"]).alias("days_held"),
    )
