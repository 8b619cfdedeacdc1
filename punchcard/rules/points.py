"""Points accrual, balances and expiry, and spend-based tier qualification."""

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, signum, when
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import or_zero, integer_divide
from punchcard.functions.codes import is_purchase, is_sold_line, look_up
from punchcard.functions.dates import shift_months
from punchcard.functions.money import to_cents
from punchcard.operators.ordered import balance_before_floor, row_number, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.programme import (
    AS_OF,
    DOUBLE_POINTS_WINDOWS,
    TIERS,
    TIER_MULTIPLIERS,
    TIER_THRESHOLDS,
)
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.schemas import BIGINT, BOOLEAN, DATE, SCHEMAS, columns
from punchcard.sources.storage import Target, child, resolve_output_folder, stage
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import (
    aggregate_points_by_member,
    spend_or_zero,
    with_purchase_metrics,
)

# Expiries posted here are not visible to the source system, which reuses their IDs for new entries.
# The ledger therefore uses the composite key (``point_id``, ``posted_here``). An expiry also
# records the source entry whose balance it closed and the last activity date it was based on.
_EXPIRY_DETAILS_SCHEMA = columns(
    posted_here=BOOLEAN, closed_point_id=BIGINT, last_activity_date=DATE
)
_LEDGER_SCHEMA = StructType([*SCHEMAS["member_points"], *_EXPIRY_DETAILS_SCHEMA])


def purchase_points(
    transactions: DataFrame,
    members: DataFrame,
    multipliers: Mapping[str, float] = TIER_MULTIPLIERS,
    windows: Sequence[tuple[date, date]] = DOUBLE_POINTS_WINDOWS,
) -> DataFrame:
    """Compute points for each purchase with a non-null total and a matching member.

    Points are the total times the tier multiplier, truncated, then doubled within a bonus window
    (only once if windows overlap), with a minimum of 1.
    """
    cents = F.abs(to_cents("total"))
    points_by_tier = {
        tier: _cents_to_points(cents, factor) for tier, factor in multipliers.items()
    }
    base_points = look_up("tier", points_by_tier, _cents_to_points(cents, 1))
    window_conditions = (
        col("transaction_date").between(start, end) for start, end in windows
    )
    is_bonus = reduce(or_, window_conditions, lit(False)).eqNullSafe(True)
    return (
        transactions.where(is_purchase() & isnotnull("total"))
        .join(members.select("member_id", "tier"), "member_id")
        .select(
            "transaction_id",
            "member_id",
            col("transaction_date").alias("activity_date"),
            is_bonus.alias("doubled"),
            greatest(base_points * when(is_bonus, 2).otherwise(1), lit(1)).alias(
                "points"
            ),
        )
    )


def accrue_points(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    multipliers: Mapping[str, float] = TIER_MULTIPLIERS,
    windows: Sequence[tuple[date, date]] = DOUBLE_POINTS_WINDOWS,
) -> DataFrame:
    """Award points for every purchase, applying tier multipliers and double-points windows.

    The output of :func:`purchase_points` is upserted into ``points_awards`` by transaction ID, so a
    rerun updates awards without duplicating them. An award whose purchase no longer qualifies is
    revoked: it stays in the table with 0 points and is excluded from the result.
    """
    tables = open_tables(spark, source)
    transactions = tables["member_transactions"]
    members = tables["loyalty_members"]
    earned = purchase_points(transactions, members, multipliers, windows)
    folder = child(
        resolve_output_folder(spark, target, "accrue_points"), "points_awards"
    )
    awards = KeyedTable(spark, folder, earned.schema, ["transaction_id"])
    revoked = awards.read().join(
        earned.select("transaction_id"), "transaction_id", "left_anti"
    )
    awards.upsert_changed(union_all([earned, revoked.withColumn("points", lit(0))]))
    return awards.read().where("points > 0")


def line_points(
    spark: SparkSession, source: Source, *, bonus_factor: float = 2
) -> DataFrame:
    """Compute base points for each sold line item.

    Skip SKUs earn no points, and points on bonus SKUs are multiplied by ``bonus_factor``. The skip
    flag takes precedence if both are set. Unknown SKUs earn the standard rate.
    """
    tables = open_tables(spark, source)
    sku_flags = tables["sku_reference"].select(
        "sku", "is_skip_sku", "is_bonus_eligible"
    )
    treatment = (
        when(col("is_skip_sku"), "skip")
        .when(col("is_bonus_eligible"), "bonus")
        .otherwise("standard")
    )
    base_points = greatest(floor("line_total"), lit(0))
    points = look_up(
        treatment,
        {"skip": 0, "bonus": _cents_to_points(base_points * 100, bonus_factor)},
        base_points,
    )
    return (
        tables["transaction_items"]
        .where(is_sold_line())
        .join(sku_flags, "sku", "left")
        .withColumns({"treatment": treatment, "points": points})
        .select("item_id", "transaction_id", "sku", "treatment", "points")
    )


def points_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each member's running balance in ID order, starting from zero and floored at zero.

    For example, amounts of 150, -200, 80 and -10 give balances of 150, 0, 80 and 70. ``drift`` is
    the source's reported balance minus the recomputed balance.
    """
    entries = (
        open_tables(spark, source)["member_points"]
        .where(isnotnull("member_id"))
        .select("point_id", "member_id", "points_amount", "balance_after")
    )
    replayed = prefix_scan(
        entries, ["member_id"], ["point_id"], due=balance_before_floor("points_amount")
    )
    balance = greatest("due", lit(0))
    return replayed.select(
        "point_id",
        "member_id",
        balance.alias("running_balance"),
        (col("due") < 0).alias("was_floored"),
        (col("balance_after") - balance).alias("drift"),
    )


def expiry_entries(
    ledger: DataFrame,
    transactions: DataFrame,
    as_of: date = AS_OF,
    idle_months: int = 12,
) -> DataFrame:
    """Build expiry entries for positive reported balances on accounts inactive for ``idle_months``.

    Both ledger entries and transactions count as activity. Accounts with no dated activity and
    balances that have already expired are skipped. New IDs continue from the highest ID in
    ``ledger``, which must have the schema written by :func:`expire_points`.
    """
    expired_ids = ledger.where("posted_here").select(
        col("closed_point_id").alias("last_point_id")
    )
    open_balances = (
        aggregate_points_by_member(ledger.where("NOT posted_here"))
        .where(col("reported_balance") > 0)
        .join(expired_ids, "last_point_id", "left_anti")
    )
    last_activity = greatest("last_activity_date", "last_visit")
    inactive_accounts = stage(
        with_purchase_metrics(open_balances, transactions)
        .withColumn("last_activity_date", last_activity)
        .select("member_id", "last_point_id", "reported_balance", "last_activity_date")
        .where(col("last_activity_date") <= shift_months(as_of, -idle_months))
    )
    return prefix_scan(
        inactive_accounts, [], ["member_id"], position=row_number()
    ).select(
        (ledger.agg(F.max("point_id")).scalar() + col("position")).alias("point_id"),
        "member_id",
        lit(as_of).alias("activity_date"),
        lit("expire").alias("activity_type"),
        (-col("reported_balance")).cast("int").alias("points_amount"),
        lit(0).alias("balance_after"),
        lit("system").alias("source"),
        lit(None).cast("string").alias("reference_id"),
        lit(f"Expired after {idle_months} months without activity").alias(
            "description"
        ),
        lit(f"{as_of}T00:00:00Z").cast("timestamp").alias("created_at"),
        lit(True).alias("posted_here"),
        col("last_point_id").alias("closed_point_id"),
        "last_activity_date",
    )


def expire_points(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    idle_months: int = 12,
) -> DataFrame:
    """Expire the balances of inactive accounts and return the expiry entries dated ``as_of``.

    New source entries, including those that reuse an expiry's ID, are first inserted into
    ``points_ledger``, a copy of the source ledger. The output of :func:`expiry_entries` is then
    appended. Each balance expires only once, so the job is idempotent.
    """
    tables = open_tables(spark, source)
    folder = child(
        resolve_output_folder(spark, target, "expire_points"), "points_ledger"
    )
    ledger = KeyedTable(spark, folder, _LEDGER_SCHEMA, ["point_id", "posted_here"])
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in _EXPIRY_DETAILS_SCHEMA
    }
    ledger.insert_new(
        tables["member_points"].withColumns(null_columns | {"posted_here": lit(False)})
    )
    ledger.upsert(
        expiry_entries(ledger.read(), tables["member_transactions"], as_of, idle_months)
    )
    return (
        ledger.read()
        .where(col("posted_here") & (col("activity_date") == as_of))
        .select(
            "member_id",
            "point_id",
            "activity_date",
            "activity_type",
            "points_amount",
            "balance_after",
            "last_activity_date",
        )
    )


def qualify_tiers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    thresholds: Mapping[str, float] = TIER_THRESHOLDS,
) -> DataFrame:
    """Compute each member's tier from trailing 12-month spend and compare it with the stored tier.

    ``movement`` is 'up', 'down' or 'same', or null if the stored tier is unknown.
    """
    tables = open_tables(spark, source)
    in_last_year = col("transaction_date") >= shift_months(as_of, -12)
    transactions = tables["member_transactions"].where(in_last_year)

    qualified_tier = lit(TIERS[0])
    for tier in sorted(thresholds, key=thresholds.get):
        qualified_tier = when(spend_or_zero() >= thresholds[tier], tier).otherwise(
            qualified_tier
        )
    tier_ranks = {tier: rank for rank, tier in enumerate(TIERS)}
    direction = signum(
        look_up(qualified_tier, tier_ranks) - look_up("tier", tier_ranks)
    )
    return with_purchase_metrics(tables["loyalty_members"], transactions).select(
        "member_id",
        col("tier").alias("stored_tier"),
        spend_or_zero().alias("annual_spend"),
        qualified_tier.alias("qualified_tier"),
        look_up(direction, {1: "up", 0: "same", -1: "down"}).alias("movement"),
    )


def _cents_to_points(cents: Column, points_per_unit: float) -> Column:
    """Convert cents to points at the given rate per currency unit, truncating the result.

    Uses integer arithmetic because, with doubles, 100 x 1.15 truncates to 114.
    """
    rate = Fraction(points_per_unit).limit_denominator() / 100
    return integer_divide(or_zero(cents) * rate.numerator, lit(rate.denominator))
