"""Seeded experiment groups, panels and samples, deterministic for a given seed and input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.chance import uniform
from punchcard.operators.sampling import (
    amount_by_class,
    choice_by_class,
    draw_with_replacement,
    sample_by_month,
)
from punchcard.programme import TIERS
from punchcard.sources.tables import Source, open_tables

SEED = 42

# Offer probability, spend goal range and panel sampling weight for each tier.
OFFER_CHANCES = {"Bronze": 0.25, "Silver": 0.35, "Gold": 0.45, "Platinum": 0.55}
SPEND_GOALS = {
    "Bronze": (5, 300),
    "Silver": (10, 400),
    "Gold": (15, 550),
    "Platinum": (25, 700),
}
PANEL_WEIGHTS = {"Bronze": 1.0, "Silver": 1.5, "Gold": 2.5, "Platinum": 4.0}

# Relative sales volume by month, starting with January.
MONTH_WEIGHTS = (0.6, 0.7, 1.2, 1.4, 1.3, 1.2, 1.1, 1.0, 0.9, 0.9, 1.4, 1.6)


def assign_offer_groups(
    spark: SparkSession,
    source: Source,
    *,
    chances: Mapping[str, float] = OFFER_CHANCES,
    goals: Mapping[str, Sequence[float]] = SPEND_GOALS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each member a group ('offer' or 'control') and a spend goal, both sampled by tier.

    Unknown tiers default to the lowest tier. Assignments are stable when other members are added or
    removed.
    """
    group_weights = {
        tier: {"offer": prob, "control": 1 - prob} for tier, prob in chances.items()
    }
    group = choice_by_class(
        uniform(seed, "offer group", "member_id"), "tier", group_weights, TIERS[0]
    )
    goal = amount_by_class(
        uniform(seed, "spend goal", "member_id"), "tier", goals, TIERS[0]
    )
    return open_tables(spark, source)["loyalty_members"].select(
        "member_id", "tier", group.alias("offer_group"), goal.alias("spend_goal")
    )


def weighted_member_draw(
    spark: SparkSession,
    source: Source,
    *,
    draws: int | None = None,
    weights: Mapping[str, float] = PANEL_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Sample members with replacement, weighted by tier. ``draws`` defaults to the member count."""
    members = open_tables(spark, source)["loyalty_members"].select("member_id", "tier")
    draw_ids = spark.range(1, (members.count() if draws is None else draws) + 1).toDF(
        "draw_no"
    )
    return draw_with_replacement(
        draw_ids,
        ["draw_no"],
        members,
        "member_id",
        by="tier",
        weights=weights,
        seed=seed,
    )


def seasonal_transaction_sample(
    spark: SparkSession,
    source: Source,
    *,
    weights: Sequence[float] = MONTH_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Sample dated transactions by month weight, keeping all rows in the highest-weighted month."""
    transactions = open_tables(spark, source)["member_transactions"]
    sample = sample_by_month(
        transactions, "transaction_id", "transaction_date", weights, seed
    )
    return sample.select("transaction_id", "member_id", "transaction_date", "total")
