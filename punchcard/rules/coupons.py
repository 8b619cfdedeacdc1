"""Planning, issuing and auditing coupons."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    equal_null,
    explode,
    length,
    lit,
    rpad,
    sequence,
    substring_index,
)

from punchcard.functions.arithmetic import sum_columns
from punchcard.functions.codes import (
    has_status,
    is_active_member,
    is_purchase,
    is_refund,
    look_up,
)
from punchcard.functions.dates import shift_months
from punchcard.functions.money import sum_cents, from_cents
from punchcard.operators.allocation import allocate
from punchcard.operators.relational import semi_join, union_all
from punchcard.programme import AS_OF, CAMPAIGN_SEASONS, PROGRAMME_START
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from punchcard.sources.storage import Target, child, resolve_output_folder, stage
from punchcard.sources.tables import Source, open_tables
from punchcard.summaries import coupon_discount, aggregate_store_sales

# Maps each annual campaign window's name to its inclusive start and end (month, day).
Seasons = Mapping[str, tuple[tuple[int, int], tuple[int, int]]]

# Maps a tier to the lower tiers whose offers its members also receive.
INHERITED_OFFERS = {"Gold": ["Silver"], "Platinum": ["Silver", "Gold"]}

_ISSUED_COUPON_SCHEMA = columns(
    rule_id=BIGINT,
    member_id=BIGINT,
    coupon_code=STRING,
    issued_date=DATE,
    expiry_date=DATE,
    discount_type=STRING,
    discount_value=DOUBLE,
    status=STRING,
)


def eligible_audience(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each member to every rule whose ``target_tier`` is their own or an inherited tier.

    A rule with a null target applies to all members. Exploding each member's eligible target tiers
    makes this an equi-join.
    """
    inherited = look_up(
        "tier", {tier: lit(lower) for tier, lower in INHERITED_OFFERS.items()}
    )
    target_tiers = array_union(array(lit(None), "tier"), coalesce(inherited, array()))
    return (
        members.withColumn("_reached_by", explode(target_tiers))
        .join(rules, equal_null("_reached_by", "target_tier"))
        .drop("_reached_by")
    )


def generate_new_coupons(
    members: DataFrame, rules: DataFrame, existing: DataFrame, issue_date: date
) -> DataFrame:
    """Generate a coupon per rule and eligible member, unless they already hold a usable one for it.

    ``existing`` contains all previous coupons, with ``rule_id`` and ``is_held`` columns. Held rules
    are joined to members before the fan-out join to ``rules``, which avoids shuffling the much
    larger set of new coupons.
    """
    held_rules = (
        semi_join(existing.where("is_held"), rules, "rule_id").groupBy("member_id")
        # The set size is bounded by the number of rules.
        .agg(collect_set("rule_id").alias("held_rules"))
    )
    audience = eligible_audience(members.join(held_rules, "member_id", "left"), rules)
    coupons = audience.where(
        ~array_contains("held_rules", col("rule_id")).eqNullSafe(True)
    )
    return _with_unique_codes(coupons, existing, f"PC{issue_date:%y%m%d}").withColumns(
        {
            "issued_date": lit(issue_date),
            "expiry_date": date_add(lit(issue_date), "valid_days"),
            "status": lit("issued"),
        }
    )


def issue_campaign_coupons(
    spark: SparkSession, source: Source, target: Target = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Issue coupons for active rules to eligible active members; return those issued on ``as_of``.

    Coupons are upserted into ``issued_coupons``. Later runs check that table, so the job is
    idempotent.
    """
    tables = open_tables(spark, source)
    folder = child(
        resolve_output_folder(spark, target, "issue_campaign_coupons"), "issued_coupons"
    )
    issued = KeyedTable(
        spark, folder, _ISSUED_COUPON_SCHEMA, ["rule_id", "member_id", "issued_date"]
    )

    is_usable = has_status("issued") & (coalesce("expiry_date", lit(as_of)) >= as_of)
    issued_on_run_date = col("issued_date") == as_of
    source_coupons = tables["coupons"].withColumnRenamed("coupon_rule_id", "rule_id")
    existing = union_all(
        [
            source_coupons.withColumn("is_held", is_usable),
            issued.read().withColumn("is_held", is_usable | issued_on_run_date),
        ]
    )
    members = (
        tables["loyalty_members"].where(is_active_member()).select("member_id", "tier")
    )
    issued.upsert(
        generate_new_coupons(
            members, tables["coupon_rules"].where("is_active"), existing, as_of
        )
    )
    return issued.read().where(issued_on_run_date).drop("status")


def _with_unique_codes(
    coupons: DataFrame, existing: DataFrame, prefix: str
) -> DataFrame:
    """Add a unique, deterministic ``coupon_code`` built from the prefix, rule ID and member ID.

    On a collision, the code is padded to be longer than any existing code with the same base.
    """
    # Staging lets Spark see how small this side is before deciding whether to shuffle new coupons.
    existing_codes = stage(
        existing.where(col("coupon_code").startswith(prefix))
        .groupBy(substring_index("coupon_code", "X", 1).alias("stem"))
        .agg(F.max(length("coupon_code")).alias("longest"))
    )
    unique_code = coalesce(rpad("stem", col("longest") + 1, "X"), "stem")
    base_code = concat_ws("-", lit(prefix), "rule_id", "member_id")
    joined = coupons.withColumn("stem", base_code).join(existing_codes, "stem", "left")
    return joined.withColumn("coupon_code", unique_code)


def coupon_discount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each redemption's discount amount, with flags for violations of the coupon terms.

    A flag is false if any of its inputs is null.
    """
    tables = open_tables(spark, source)
    transactions = tables["member_transactions"].select(
        "transaction_id",
        "transaction_type",
        "subtotal",
        col("member_id").alias("buyer_id"),
    )
    rules = tables["coupon_rules"].select(
        col("rule_id").alias("coupon_rule_id"), "min_purchase"
    )
    violations = {
        "below_minimum": col("subtotal") < col("min_purchase"),
        "after_expiry": col("redeemed_date") > col("expiry_date"),
        "other_member": col("member_id") != col("buyer_id"),
        "on_return": is_refund(),
    }
    return (
        tables["coupons"]
        .where(has_status("redeemed"))
        .join(transactions, col("redeemed_transaction_id") == col("transaction_id"))
        .join(rules, "coupon_rule_id", "left")
        .select(
            "coupon_id",
            "transaction_id",
            coupon_discount().cast("double").alias("discount_amount"),
            *(
                condition.eqNullSafe(True).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def campaign_calendar(
    spark: SparkSession, seasons: Seasons, start: date, end: date
) -> DataFrame:
    """Return ``start_date`` and ``end_date`` per campaign window and year, clipped to a date range.

    A window whose end (month, day) precedes its start extends into the next year and is assigned to
    the year in which it starts.
    """

    def make_date(year: int, month_and_day: tuple[int, int]) -> date:
        return shift_months(date(2000, *month_and_day), 12 * (year - 2000))

    windows = [
        (
            name,
            year,
            max(make_date(year, start_day), start),
            min(make_date(year + (end_day < start_day), end_day), end),
        )
        for name, (start_day, end_day) in seasons.items()
        for year in range(start.year - 1, end.year + 1)
    ]
    schema = "window_name string, window_year int, start_date date, end_date date"
    return literal_table(spark, windows, schema).where("start_date <= end_date")


def campaign_calendar_sales(
    spark: SparkSession,
    source: Source,
    *,
    seasons: Seasons = CAMPAIGN_SEASONS,
    start: date = PROGRAMME_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate purchases, revenue and coupons issued by campaign window and year.

    Windows may overlap. The fact tables are pre-aggregated by day, which turns the range join into
    a small equi-join on the date.
    """
    tables = open_tables(spark, source)
    daily_sales = (
        tables["member_transactions"]
        .where(is_purchase() & col("transaction_date").between(start, as_of))
        .groupBy(col("transaction_date").alias("day"))
        .agg(count("*").alias("purchase_count"), sum_cents("total").alias("revenue"))
    )
    daily_coupons = (
        tables["coupons"]
        .where(col("issued_date").between(start, as_of))
        .groupBy(col("issued_date").alias("day"))
        .agg(count("*").alias("coupons_issued"))
    )
    windows = campaign_calendar(spark, seasons, start, as_of)
    return (
        windows.withColumn("day", explode(sequence("start_date", "end_date")))
        .join(union_all([daily_sales, daily_coupons]), "day", "left")
        .groupBy(*windows.columns)
        .agg(*sum_columns("purchase_count", "revenue", "coupons_issued"))
        .withColumn("revenue", from_cents("revenue"))
    )


def allocate_coupon_quota(
    spark: SparkSession, source: Source, *, budget: int = 1_000_000, minimum: int = 2
) -> DataFrame:
    """Allocate a coupon budget across all stores in proportion to their distinct buyer counts."""
    purchases = open_tables(spark, source).sliced(
        {"member_transactions": is_purchase()}
    )
    stores = aggregate_store_sales(purchases).select(
        "store_id", col("unique_members").alias("weight")
    )
    return allocate(stores, "store_id", "weight", budget, minimum)
