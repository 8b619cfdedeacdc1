from pyspark.sql.functions import col, explode, lit, sequence, when

from punchcard.rules import coupons, points
from tests.support import (
    collect_by_key,
    day,
    make_df,
    records,
    make_tables,
    to_sorted_tuples,
)

SALE_COLUMNS = "transaction_id member_id transaction_date transaction_type total"


def make_gold_purchase_tables(spark, *dated_totals):
    sales = [(n, 1, d, "purchase", total) for n, (d, total) in enumerate(dated_totals)]
    return make_tables(
        spark,
        loyalty_members=[{"member_id": 1, "tier": "Gold"}],
        member_transactions=records(SALE_COLUMNS, *sales),
    )


def test_points_are_truncated_before_doubling(spark):
    regular_date = day("2025-12-06")
    promo_date = day("2025-12-05")
    source = make_gold_purchase_tables(
        spark,
        (regular_date, 10.99),
        (promo_date, 10.99),
        (promo_date, 0.4),
        (None, -2.0),
    )
    awards = collect_by_key(
        points.accrue_points(spark, source), "transaction_id", "doubled", "points"
    )
    assert awards == {0: (False, 16), 1: (True, 32), 2: (True, 1), 3: (False, 3)}


def test_custom_multipliers_are_exact_and_overlapping_windows_double_once(spark):
    windows = [
        (day("2026-01-01"), day("2026-01-31")),
        (day("2026-01-10"), day("2026-01-10")),
    ]
    source = make_gold_purchase_tables(spark, (day("2026-01-10"), 100.0))
    awards = points.accrue_points(
        spark, source, multipliers={"Gold": 1.15}, windows=windows
    )
    assert awards.first().points == 230


def test_rerun_upserts_awards_without_duplicates(spark, tmp_path):
    points.accrue_points(
        spark, make_gold_purchase_tables(spark, (None, 10.0), (None, 20.0)), tmp_path
    )
    updated_source = make_gold_purchase_tables(
        spark, (None, 10.0), (None, 40.0), (None, 2.0)
    )
    awards = points.accrue_points(spark, updated_source, tmp_path)
    assert collect_by_key(awards, "transaction_id", "points") == {0: 15, 1: 60, 2: 3}


def test_award_is_revoked_when_purchase_becomes_return_and_restored_on_revert(
    spark, tmp_path
):
    source = make_gold_purchase_tables(spark, (None, 20.0), (None, 2.0))
    corrected_type = when(col("transaction_id") == 0, "return").otherwise("purchase")
    corrected = source["member_transactions"].withColumn(
        "transaction_type", corrected_type
    )
    awards = [
        collect_by_key(
            points.accrue_points(spark, snapshot, tmp_path), "transaction_id", "points"
        )
        for snapshot in (
            source,
            source.replacing(member_transactions=corrected),
            source,
        )
    ]
    assert awards == [{0: 30, 1: 3}, {1: 3}, {0: 30, 1: 3}]


def test_running_balance_floors_at_zero_without_carrying_shortfall(spark, programme):
    balances = points.points_running_balance(spark, programme)
    actual = collect_by_key(
        balances, "point_id", "running_balance", "was_floored", "drift"
    )
    assert actual == {
        1: (150, False, 0),
        2: (0, True, 0),
        3: (80, False, 0),
        4: (70, False, 0),
    }


def test_skip_rule_takes_precedence_over_bonus(spark, programme):
    points_by_item = collect_by_key(
        points.line_points(spark, programme, bonus_factor=1.5), "item_id", "points"
    )
    assert points_by_item == {1: 30, 2: 80, 4: 0, 5: 298}


def test_points_expire_once_on_anniversary_of_last_activity(spark, programme, tmp_path):
    assert (
        points.expire_points(
            spark, programme, tmp_path, as_of=day("2027-03-21")
        ).count()
        == 0
    )
    expiry_date = day("2027-03-22")
    for _ in range(2):
        posted = points.expire_points(spark, programme, tmp_path, as_of=expiry_date)
        assert to_sorted_tuples(posted) == [
            (1, 5, expiry_date, "expire", -70, 0, day("2026-03-22"))
        ]
    assert (
        points.expire_points(
            spark, programme, tmp_path, as_of=day("2030-01-01")
        ).count()
        == 0
    )
    stored = spark.read.parquet(str(tmp_path / "points_ledger" / "*"))
    assert to_sorted_tuples(stored.select("point_id")) == [(1,), (2,), (3,), (4,), (5,)]


def test_source_entry_is_kept_when_id_collides_with_expiry_entry(spark, tmp_path):
    def run_expiry(as_of, *entries):
        ledger = records("point_id member_id activity_date balance_after", *entries)
        source = make_tables(spark, member_points=ledger)
        posted = points.expire_points(spark, source, tmp_path, as_of=as_of)
        return collect_by_key(posted, "member_id", "point_id", "points_amount")

    entries = [(1, 1, day("2025-01-01"), 100), (2, 2, day("2025-04-02"), 500)]
    assert run_expiry(day("2026-04-01"), *entries) == {1: (3, -100)}
    entries.append((3, 2, day("2026-04-02"), 540))
    assert run_expiry(day("2026-04-02"), *entries) == {}
    stored = spark.read.parquet(str(tmp_path / "points_ledger" / "*")).where(
        "point_id = 3"
    )
    assert collect_by_key(stored, "member_id", "balance_after") == {1: 0, 2: 540}

    # The expired account earns points again, and a year later both accounts are inactive.
    entries.append((4, 1, day("2026-04-02"), 7))
    assert run_expiry(day("2027-04-02"), *entries) == {1: (5, -7), 2: (6, -540)}


def make_campaign_tables(spark, existing_coupons=()):
    members = [(1, "Bronze"), (2, "Gold"), (3, None)]
    return make_tables(
        spark,
        loyalty_members=records(
            "member_id tier member_status", *((*m, "active") for m in members)
        ),
        coupon_rules=records(
            "rule_id target_tier is_active valid_days",
            (1, None, True, 30),
            (2, "Silver", True, -1),
            (3, "Bronze", True, 7),
            (4, None, False, 7),
        ),
        coupons=existing_coupons,
    )


def test_coupons_are_not_reissued_until_expired(spark, tmp_path):
    def issue_coupons(as_of):
        return to_sorted_tuples(
            coupons.issue_campaign_coupons(
                spark, make_campaign_tables(spark), tmp_path, as_of=as_of
            )
        )

    initial = issue_coupons(day("2026-04-01"))
    assert [row[:2] for row in initial] == [(1, 1), (1, 2), (1, 3), (2, 2), (3, 1)]
    assert issue_coupons(day("2026-04-01")) == initial
    assert spark.read.parquet(str(tmp_path / "issued_coupons" / "*")).count() == 5
    reissued = issue_coupons(day("2026-04-09"))
    assert [row[:2] for row in reissued] == [(2, 2), (3, 1)]
    assert len({row[2] for row in initial + reissued}) == 7


def test_new_coupon_codes_do_not_collide_with_existing_codes(spark):
    used_codes = []
    for _ in range(3):
        existing_coupons = records("coupon_id coupon_code", *enumerate(used_codes))
        issued = coupons.issue_campaign_coupons(
            spark, make_campaign_tables(spark, existing_coupons)
        )
        used_codes += [row.coupon_code for row in issued.collect()]
    assert len(set(used_codes)) == 15


def test_campaign_windows_can_span_year_boundary_or_end_on_leap_day(spark):
    seasons = {"winter": ((12, 20), (2, 29))}
    assert to_sorted_tuples(
        coupons.campaign_calendar(spark, seasons, day("2024-01-10"), day("2025-12-19"))
    ) == [
        ("winter", 2023, day("2024-01-10"), day("2024-02-29")),
        ("winter", 2024, day("2024-12-20"), day("2025-02-28")),
    ]


def test_small_amounts_sum_to_tier_threshold_without_rounding_error(spark):
    source = make_gold_purchase_tables(spark)
    small_purchase = make_df(
        spark,
        "member_transactions",
        records(SALE_COLUMNS, (0, 1, day("2025-04-01"), "purchase", 0.1)),
    )
    purchases = small_purchase.withColumn(
        "transaction_id", explode(sequence(lit(1), lit(15_000)))
    )
    qualified = points.qualify_tiers(
        spark, source.replacing(member_transactions=purchases)
    )
    assert to_sorted_tuples(qualified) == [(1, "Gold", 1500.0, "Gold", "same")]
