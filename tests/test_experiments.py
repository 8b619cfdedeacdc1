import math
from collections import Counter
from datetime import date

import pytest

from punchcard.programme import TIERS
from punchcard.rules import experiments
from tests.support import records, make_tables, to_sorted_tuples

TIER_CYCLE = [*TIERS, "Bronze", "gold ", None]
MEMBER_COUNT = 14_000


def assert_within_binomial_bounds(observed, trials, prob):
    assert (
        abs(observed - trials * prob)
        <= 4 * math.sqrt(trials * prob * (1 - prob)) + 1e-9
    )


@pytest.fixture(scope="module")
def crowd(spark):
    members = ((3 * n, TIER_CYCLE[n % 7]) for n in range(MEMBER_COUNT))
    sales = ((n, date(2025, n % 13, 9) if n % 13 else None) for n in range(26_000))
    return make_tables(
        spark,
        loyalty_members=records("member_id tier", *members),
        member_transactions=records("transaction_id transaction_date", *sales),
    )


@pytest.mark.parametrize(
    "job",
    [
        experiments.assign_offer_groups,
        experiments.weighted_member_draw,
        experiments.seasonal_transaction_sample,
    ],
)
def test_results_depend_on_seed_but_not_on_partitioning(spark, crowd, empty_dir, job):
    table_names = ("loyalty_members", "member_transactions")
    repartitioned = crowd.replacing(
        **{name: crowd[name].repartition(5) for name in table_names}
    )
    baseline = to_sorted_tuples(job(spark, crowd))
    assert to_sorted_tuples(job(spark, repartitioned)) == baseline
    assert to_sorted_tuples(job(spark, crowd, seed=43)) != baseline
    assert job(spark, empty_dir).count() == 0


def test_offers_and_goals_are_sampled_independently_per_tier(spark, crowd):
    assignments = to_sorted_tuples(experiments.assign_offer_groups(spark, crowd))
    for tier in TIERS:
        rows = [
            row
            for row in assignments
            if (row[1] if row[1] in TIERS else "Bronze") == tier
        ]
        (low, high), offer_prob = (
            experiments.SPEND_GOALS[tier],
            experiments.OFFER_CHANCES[tier],
        )
        assert all(low <= goal <= high and round(goal, 2) == goal for *_, goal in rows)
        bucket_counts = Counter(
            (group, min(3, int(4 * (goal - low) / (high - low))))
            for *_, group, goal in rows
        )
        for quartile in range(4):
            assert_within_binomial_bounds(
                bucket_counts["offer", quartile], len(rows), offer_prob / 4
            )
            assert_within_binomial_bounds(
                bucket_counts["control", quartile], len(rows), (1 - offer_prob) / 4
            )


def test_members_are_sampled_by_weight_with_replacement(spark, crowd):
    sample = to_sorted_tuples(experiments.weighted_member_draw(spark, crowd))
    assert [row[0] for row in sample] == list(range(1, MEMBER_COUNT + 1))
    assert all(tier == TIER_CYCLE[member_id // 3 % 7] for _, member_id, tier in sample)

    tier_sizes = Counter(TIER_CYCLE * (MEMBER_COUNT // 7))
    weights = {tier: experiments.PANEL_WEIGHTS.get(tier, 1) for tier in tier_sizes}
    total_weight = sum(weights[tier] * size for tier, size in tier_sizes.items())
    for tier, size in tier_sizes.items():
        sampled_ids = [
            member_id for _, member_id, sampled_tier in sample if sampled_tier == tier
        ]
        assert_within_binomial_bounds(
            len(sampled_ids), MEMBER_COUNT, weights[tier] * size / total_weight
        )
        assert_within_binomial_bounds(
            len(set(sampled_ids)),
            size,
            1 - (1 - weights[tier] / total_weight) ** MEMBER_COUNT,
        )


def test_each_month_is_sampled_at_its_own_rate(spark, crowd):
    counts_by_month = Counter(
        row[2].month
        for row in to_sorted_tuples(
            experiments.seasonal_transaction_sample(spark, crowd)
        )
    )
    assert counts_by_month[12] == 2000
    for month, weight in enumerate(experiments.MONTH_WEIGHTS, 1):
        assert_within_binomial_bounds(counts_by_month[month], 2000, weight / 1.6)
