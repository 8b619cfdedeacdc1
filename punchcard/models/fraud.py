"""Fraud investigation leads: linked accounts and members with anomalous behaviour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from punchcard.functions.arithmetic import only, ratio
from punchcard.functions.codes import band, has_status, is_activity, is_refund
from punchcard.functions.text import normalize_text
from punchcard.operators.components import (
    EDGES_PER_TASK,
    connected_components,
    edges_from_shared_values,
)
from punchcard.operators.relational import union_all
from punchcard.sources.storage import stage
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.summaries import join_coupons_to_transactions

# Maps each signal (a count of suspicious events) to its exposure (the count of all such events).
SIGNALS = {
    "returns": "transactions",
    "points_credits": "ledger_entries",
    "coupon_breaches": "redemptions",
    "service_overrides": "service_activities",
}

# The maximum risk score for each level. Scores above the last are 'high'.
RISK_LEVELS = {"low": 40, "medium": 60}

# The combined z-score that maps to a risk score of 50, and the minimum to list a signal as a reason.
_MIDPOINT_Z_SCORE = 3.0
_MIN_REASON_Z_SCORE = 1.0


def linked_accounts(
    spark: SparkSession, source: Source, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group members who are transitively linked by shared emails or phone numbers.

    Emails must contain '@' and are matched ignoring case and surrounding spaces. Phone numbers need
    at least seven digits and are matched on digits only. ``group_id`` is the group's lowest
    member id.
    """
    members = open_tables(spark, source)["loyalty_members"]
    email = normalize_text("email")
    digits = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        only(email, email.contains("@")), only(digits, length(digits) >= 7)
    )
    contacts = members.select(
        "member_id", explode(valid_contacts).alias("contact")
    ).dropna()
    edges = edges_from_shared_values(contacts, "member_id", "contact")
    groups = connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "member_id"
    )
    return members.join(groups, "member_id", "left").select(
        "member_id",
        coalesce("lowest", "member_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def fraud_risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every member from 0 to 100 on four signals, including signal counts and ``reasons``.

    The signals are returns, manual points credits, coupons redeemed against their terms, and
    overrides by service staff. Each count is compared with the count expected from the
    programme-wide rate and the member's volume, so high activity alone does not raise the score.
    A score is a prompt for review, not proof of fraud.
    """
    counts = stage(_signal_counts(open_tables(spark, source)))
    rates = struct(*(ratio(F.sum(s), F.sum(SIGNALS[s])).alias(s) for s in SIGNALS))
    z_scores = {
        signal: _excess_z_score(col(signal), col(exposure_col) * col("rates")[signal])
        for signal, exposure_col in SIGNALS.items()
    }
    combined_z = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    reasons = (
        when(z_score >= _MIN_REASON_Z_SCORE, s) for s, z_score in z_scores.items()
    )
    return (
        counts.withColumn("rates", counts.agg(rates).scalar())
        .withColumn(
            "risk_score",
            F.round(100 * combined_z / (combined_z + _MIDPOINT_Z_SCORE), 2),
        )
        .withColumn("risk_level", band("risk_score", RISK_LEVELS, "high"))
        .withColumn(
            "reasons", only(concat_ws(",", *reasons), col("risk_level") != "low")
        )
        .drop("rates")
    )


def _excess_z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of an observed count against its expected value, floored at 0.

    The Poisson variance is increased by 1, so a single event carries little weight, and by
    ``(expected / 4) ** 2``, to allow for natural variation among legitimate members.
    """
    stddev = sqrt(expected + 1 + F.pow(expected / 4, 2))
    return greatest((observed - expected) / stddev, lit(0.0))


def _signal_counts(tables: Tables) -> DataFrame:
    redemptions = join_coupons_to_transactions(tables).where(has_status("redeemed"))
    signal_rules = {
        "returns": (tables["member_transactions"], is_refund()),
        "points_credits": (
            tables["member_points"],
            is_activity("adjust") & (col("points_amount") > 0),
        ),
        "coupon_breaches": (
            redemptions,
            (col("redeemed_date") > col("expiry_date"))
            | (col("member_id") != col("buyer_id"))
            | is_refund(),
        ),
        "service_overrides": (
            tables["csr_activities"],
            is_activity("tier_override") | is_activity("coupon_adjust"),
        ),
    }
    events = union_all(
        df.select("member_id", condition.eqNullSafe(True).alias(signal))
        for signal, (df, condition) in signal_rules.items()
    )
    counts = events.groupBy("member_id").agg(
        *(
            count(signal).alias(exposure_col)
            for signal, exposure_col in SIGNALS.items()
        ),
        *(count_if(signal).alias(signal) for signal in SIGNALS),
    )
    members = tables["loyalty_members"].select("member_id", "tier")
    return members.join(counts, "member_id", "left").fillna(0)
