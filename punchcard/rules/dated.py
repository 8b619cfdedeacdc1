"""Point-in-time replay of purchases against effective-dated tier rules and bonus windows.

A rule has a ``tier``, a qualifying ``min_spend`` (null means no minimum) and a ``multiplier``.
Rules and windows apply from ``valid_from`` to ``valid_to`` inclusive; a null bound is open-ended.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    rint,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from punchcard.functions.arithmetic import or_zero, integer_divide
from punchcard.functions.codes import is_purchase
from punchcard.functions.money import from_cents, to_cents
from punchcard.operators.intervals import join_periods
from punchcard.operators.ordered import previous, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.programme import (
    DATED_MULTIPLIERS,
    DOUBLE_POINTS_WINDOWS,
    TIER_THRESHOLDS,
    TIERS,
)
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import stage
from punchcard.sources.tables import Source, open_tables

WINDOW_SCHEMA = "valid_from date, valid_to date"
RULE_SCHEMA = f"tier string, min_spend double, multiplier double, {WINDOW_SCHEMA}"

_DATE = "transaction_date"
_PERIOD = ("valid_from", "valid_to")

# Multipliers use six-decimal fixed-point arithmetic. With doubles, 100 x 1.15 truncates to 114.
_MILLION = 10**6


def default_tier_rules(spark: SparkSession) -> DataFrame:
    """Return the programme's tier rule history."""
    rows = [
        (tier, TIER_THRESHOLDS.get(tier), multiplier, valid_from, valid_to)
        for valid_from, valid_to, multipliers in DATED_MULTIPLIERS
        for tier, multiplier in zip(TIERS, multipliers, strict=True)
    ]
    return literal_table(spark, rows, RULE_SCHEMA)


def replay_tier_rules(
    spark: SparkSession,
    source: Source,
    *,
    rules: DataFrame | None = None,
    bonus_windows: DataFrame | None = None,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute points for each purchase using the tier and rules in effect on its date.

    ``prior_spend`` sums the member's purchases in the ``lookback_days`` before that date. The tier
    with the highest threshold met is selected, with ties broken by the higher multiplier. If no
    rule applies, the tier is null and the multiplier is 1. Points are the total times the
    multiplier, truncated, then doubled within a bonus window (only once if windows overlap), with a
    minimum of 1.

    ``rules`` and ``bonus_windows`` may be of any size and default to the programme's configuration.
    """
    rules = default_tier_rules(spark) if rules is None else rules
    if bonus_windows is None:
        bonus_windows = literal_table(spark, DOUBLE_POINTS_WINDOWS, WINDOW_SCHEMA)
    verify_rules(rules)
    purchases = (
        open_tables(spark, source)["member_transactions"]
        .where(is_purchase() & isnotnull("total"))
        .dropna(subset=["member_id", _DATE])
        .select("transaction_id", "member_id", _DATE, to_cents("total").alias("cents"))
    )
    calendar = _build_rule_calendar(
        stage(purchases.select(_DATE).distinct()), rules, bonus_windows
    )
    num_thresholds_met = size(
        F.filter("thresholds", lambda cents: cents <= col("prior"))
    )
    daily_tiers = (
        _prior_spend(purchases, lookback_days)
        .join(calendar, _DATE)
        .withColumn("rule", get("rules", num_thresholds_met - 1))
        .select("member_id", _DATE, "prior", "is_bonus", "rule.tier", "rule.multiplier")
        .fillna(1.0, ["multiplier"])
    )
    scaled_points = F.abs("cents") * rint(col("multiplier") * _MILLION).cast("bigint")
    points = integer_divide(scaled_points, lit(100 * _MILLION))
    points = greatest(points * when(col("is_bonus"), 2).otherwise(1), lit(1))
    return purchases.join(daily_tiers, ["member_id", _DATE]).select(
        "transaction_id",
        "member_id",
        _DATE,
        from_cents("prior").alias("prior_spend"),
        "tier",
        "multiplier",
        points.alias("points"),
    )


def verify_rules(rules: DataFrame) -> None:
    """Raise ``ValueError`` if a rule is malformed or two periods for the same tier overlap."""
    is_malformed = (
        "tier IS NULL OR multiplier IS NULL OR multiplier < 0 OR valid_to < valid_from"
    )
    if rule := rules.where(is_malformed).first():
        raise ValueError(f"the rule {rule.asDict()} is malformed")
    # With periods sorted by start date, comparing adjacent ones is enough to detect an overlap.
    periods = rules.select("tier", *_PERIOD)
    order_by = [isnotnull("valid_from"), *_PERIOD]
    with_previous = prefix_scan(
        periods, ["tier"], order_by, last=previous(struct(*_PERIOD))
    )
    is_disjoint = isnull("last") | (col("last.valid_to") < col("valid_from"))
    if rule := with_previous.where(~is_disjoint.eqNullSafe(True)).first():
        raise ValueError(
            f"rules for {rule.tier} overlap from {rule.valid_from or 'the start'}"
        )


def _build_rule_calendar(
    days: DataFrame, rules: DataFrame, bonus_windows: DataFrame
) -> DataFrame:
    """Return each day's active ``rules`` in ascending ``thresholds`` order, plus ``is_bonus``."""
    multiplier = col("multiplier").cast("double").alias("multiplier")
    threshold = coalesce(to_cents("min_spend"), lit(-(2**63))).alias("cents")
    rule = struct(threshold, multiplier, "tier")
    active_rules = join_periods(
        days, _DATE, rules.select(rule.alias("rule"), *_PERIOD), *_PERIOD
    )
    bonus_days = join_periods(
        days, _DATE, bonus_windows.select(*_PERIOD).distinct(), *_PERIOD
    )
    combined = union_all(
        [days, active_rules, bonus_days.withColumn("is_bonus", lit(True))]
    )
    sorted_rules = sort_array(collect_list("rule")).alias("rules")
    calendar = combined.groupBy(_DATE).agg(
        sorted_rules, F.max("is_bonus").alias("is_bonus")
    )
    return stage(calendar.withColumn("thresholds", col("rules.cents")))


def _prior_spend(purchases: DataFrame, lookback_days: int) -> DataFrame:
    """Compute ``prior``, a member's spend in cents in the ``lookback_days`` before each purchase.

    Purchases are pre-aggregated by day, so even the most active member has at most one row per day.
    """
    member_window = Window.partitionBy("member_id").orderBy(unix_date(_DATE))
    prior_cents = or_zero(
        F.sum(F.sum("cents")).over(member_window.rangeBetween(-lookback_days, -1))
    )
    return purchases.groupBy("member_id", _DATE).agg(prior_cents.alias("prior"))
