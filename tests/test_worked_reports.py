"""Check full reports against hand-computed results on synthetic edge-case data."""

import pyarrow as pa
import pytest

from punchcard.jobs import discover_jobs
from tests.support import assert_same_rows, day, records, make_tables

JOBS = discover_jobs()
DEC = day("2025-12-01")
NEW_YEARS_EVE = day("2025-12-31")
JAN, FEB, MAR, APR = (day(f"2026-0{month}-01") for month in range(1, 5))
SATURDAY = day("2026-01-03")
SUNDAY = day("2026-01-04")
MONDAY = day("2026-02-02")

STORES = records(
    "store_id store_name region store_type",
    (1, "One", "East", "retail"),
    (2, "Two", "East", "retail"),
    (3, "Three", None, None),
    (4, "Idle", "West", "hub"),
)

SALES_TABLES = {
    "stores": STORES,
    "loyalty_members": records("member_id tier", (1, "Gold"), (2, "Silver")),
    "member_transactions": records(
        "transaction_id member_id store_id transaction_date transaction_type total channel"
        " item_count",
        (1, 1, 1, NEW_YEARS_EVE, "purchase", 100.0, "online", 2),
        (2, 2, 1, SATURDAY, "purchase", 50.0, "in-store", 4),
        (3, 1, 2, SUNDAY, "purchase", 100.0, "online", 1),
        (4, 1, 1, SATURDAY, "return", -20.0, "online", None),
        (5, 2, 3, MONDAY, "purchase", None, None, None),
        (6, 99, 2, SUNDAY, "purchase", 20.0, "online", 1),
        (7, 1, 404, JAN, "purchase", 7.0, "online", 9),
        (8, 2, 3, None, "Purchase", 8.0, None, None),
    ),
    "sku_reference": records(
        "sku category", ("A", "Oil"), ("B", "Oil"), ("C", None), ("D", "Oil")
    ),
    "transaction_items": records(
        "item_id transaction_id sku quantity line_total is_return",
        (1, 1, "A", 25, 40.0, False),
        (2, 2, "A", 25, 60.0, False),
        (3, 4, "A", 6, -20.0, True),
        (4, 3, "B", 50, 100.0, False),
        (5, 4, "B", 5, -1.0, True),
        (6, 1, "C", 49, 300.0, False),
        (7, 4, "C", 49, -300.0, True),
        (8, 404, "B", 9, -9.0, True),
    ),
    "coupon_rules": records(
        "rule_id rule_name campaign_name discount_value target_tier",
        (1, "Ten off", "Spring", 10.0, None),
        (2, "Ten off", "Spring", None, "Gold"),
        (3, "Five off", None, 5.0, "Gold"),
        (4, "Unused", "Winter", None, None),
    ),
    "coupons": records(
        "coupon_id coupon_rule_id member_id status issued_date redeemed_date"
        " redeemed_transaction_id discount_type discount_value",
        (1, 1, 1, "redeemed", JAN, NEW_YEARS_EVE, 1, "fixed", 10.0),
        (2, 2, 1, "redeemed", JAN, SUNDAY, 1, "fixed", 20.0),
        (3, 1, None, "expired", JAN, None, None, "fixed", None),
        (4, 2, 1, "voided", JAN, None, 2, "fixed", 30.0),
        (5, 3, None, "redeemed", None, None, 4, None, None),
        (6, 3, 99, "redeemed", None, None, 404, None, None),
        (7, 3, 2, "issued", APR, None, None, None, None),
        (8, 77, 2, "redeemed", day("2026-04-02"), None, 7, "fixed", 1.0),
    ),
}

MEMBER_TABLES = {
    "stores": STORES,
    "loyalty_members": records(
        "member_id first_name last_name tier member_status enrollment_date enrollment_source"
        " opt_in_email opt_in_sms",
        (1, "Ada", "Stone", "Gold", "active", NEW_YEARS_EVE, "web", True, True),
        (2, "Bo", None, "Gold", "active", MAR, "web", True, None),
        (3, "Cy", "Reed", "Gold", "active", day("2026-02-28"), None, None, None),
        (4, "Di", "Moss", None, "active", None, None, False, True),
        (5, "Ed", "Fell", "Gold", "Active", APR, "web", False, False),
    ),
    # Days since each member's last transaction: 90, 91, 182, null (no transactions) and 181.
    "member_transactions": records(
        "transaction_id member_id store_id transaction_date transaction_type total",
        (1, 1, 1, JAN, "return", -5.0),
        (2, 1, 1, None, "purchase", 30.0),
        (3, 2, 1, NEW_YEARS_EVE, "purchase", 30.0),
        (4, 3, 1, day("2025-10-01"), "purchase", None),
        (5, 5, 1, day("2025-10-02"), "purchase", 90.0),
        (6, 99, 1, MAR, "purchase", 500.0),
    ),
    "member_points": records(
        "point_id member_id activity_date activity_type points_amount balance_after",
        (1, 1, JAN, "earn", 300, 600),
        (2, 1, NEW_YEARS_EVE, "redeem", -100, 100),
        (3, 3, FEB, "bonus", 50, 101),
        (4, 4, None, "redeem", -20, None),
        (5, 5, FEB, "earn", 400, 1001),
        (6, 99, FEB, "earn", 7, 10),
        (7, None, FEB, "earn", 1, 999),
    ),
    "coupons": records(
        "coupon_id member_id status", (1, 1, "redeemed"), (2, 1, "issued")
    ),
    "csr": records(
        "csr_id csr_name department is_active",
        (1, "Kit", "Desk", True),
        (2, "Lou", "Desk", False),
        (3, "Max", "Phone", True),
    ),
    "csr_activities": records(
        "activity_id csr_id member_id activity_type activity_date",
        (1, 1, 2, "status_change", MAR),
        (2, 1, 2, "coupon_adjust", MAR),
        (3, 2, 2, "status_change", NEW_YEARS_EVE),
        (4, 2, 1, None, None),
        (5, 1, 99, "status_change", APR),
        (6, 9, 1, "tier_override", APR),
    ),
}


@pytest.fixture(scope="module")
def sales(spark):
    tables = make_tables(spark, **SALES_TABLES)
    return lambda job_name: JOBS[job_name](spark, tables)


@pytest.fixture(scope="module")
def members(spark):
    tables = make_tables(spark, **MEMBER_TABLES)
    return lambda job_name: JOBS[job_name](spark, tables)


def assert_rows(df, *expected_rows):
    actual = df.toArrow()
    expected = records(" ".join(actual.column_names), *expected_rows)
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_revenue_calendar_fills_missing_dates_and_resets_running_totals(sales):
    calendar_df = sales("revenue_calendar")
    assert calendar_df.count() == 34
    assert_rows(
        calendar_df.where("calendar_date NOT BETWEEN '2026-01-05' AND '2026-02-01'"),
        (NEW_YEARS_EVE, 1, 100, 100, 100, 100, 100),
        (JAN, 1, 7, 7, 7, 7, 7),
        (day("2026-01-02"), 0, None, 0, 7, 7, 7),
        (SATURDAY, 2, 15, 50, 57, 57, 57),
        (SUNDAY, 2, 60, 120, 177, 177, 177),
        (MONDAY, 1, None, 0, 0, 177, 177),
    )


def test_monthly_growth_is_null_when_previous_month_has_no_revenue(sales):
    assert_rows(
        sales("monthly_revenue_trend"),
        ("East", DEC, 1, 100, None, None),
        ("East", JAN, 2, 150, 50, None),
        ("East", FEB, 0, 0, -100, None),
        (None, DEC, 0, 0, None, None),
        (None, JAN, 0, 0, None, None),
        (None, FEB, 1, 0, None, None),
    )


def test_weekday_sales_uses_iso_weekdays(sales):
    assert_rows(
        sales("weekday_sales"),
        ("East", 3, False, 1, 100, 60),
        ("East", 6, True, 2, 50, 60),
        ("East", 7, True, 1, 100, 60),
        (None, 1, False, 1, 0, 0),
    )


def test_channel_mix_separates_null_region_from_network_total(sales):
    assert_rows(
        sales("channel_mix"),
        ("network", None, None, "online", 3, 2, 200, 100, 50, 80, 50),
        ("network", None, None, "in-store", 1, 1, 50, 50, 0, 20, 100 / 6),
        ("network", None, None, None, 2, 1, 0, None, 0, 0, 100 / 3),
        ("region", "East", None, "online", 3, 2, 200, 100, 50, 80, 75),
        ("region", "East", None, "in-store", 1, 1, 50, 50, 0, 20, 25),
        ("region", None, None, None, 2, 1, 0, None, 0, 0, 100),
        ("store", "East", 1, "online", 2, 1, 100, 100, 100, 200 / 3, 200 / 3),
        ("store", "East", 1, "in-store", 1, 1, 50, 50, 0, 100 / 3, 100 / 3),
        ("store", "East", 2, "online", 1, 1, 100, 100, 0, 100, 100),
        ("store", None, 3, None, 2, 1, 0, None, 0, 0, 100),
    )


def test_regional_scorecard_averages_store_metrics_and_counts_distinct_members(sales):
    assert_rows(
        sales("regional_scorecard"),
        ("East", 2, 5, 270, 0.7, 3, 4, 67.5, 2, 1),
        ("West", 1, 0, 0, 0, 0, 0, None, None, 0),
        (None, 1, 2, 0, 0, 1, 1, None, None, 0),
    )


def test_peer_benchmark_requires_at_least_twenty_transactions(spark):
    specs = [
        (1, "purchase", 10.0, 16),
        (1, "return", -5.0, 4),
        (2, "purchase", 5.0, 20),
    ]
    specs += [(2, "return", 2.0, 5), (3, "return", -1.0, 20), (4, "purchase", 99.0, 19)]
    rows = [row for *row, count in specs for _ in range(count)]
    rows_with_ids = ((txn_id, *row) for txn_id, row in enumerate(rows))
    transactions = records(
        "transaction_id store_id transaction_type total", *rows_with_ids
    )
    tables = make_tables(spark, stores=STORES, member_transactions=transactions)
    assert_rows(
        JOBS["store_peer_benchmark"](spark, tables),
        (1, "retail", 160, 20, 25, 25, 2900 / 36, 130, 260 / 3, 1),
        (2, "retail", 100, 10, 25, 25, 2900 / 36, 130, 260 / 3, 2),
        (3, None, 0, 20, 0, 0, 2900 / 36, 0, 260 / 3, 3),
    )


def test_minimum_quota_for_store_without_sales_is_deducted_from_first_store(sales):
    assert_rows(
        sales("allocate_coupon_quota"),
        (1, 2, 400_000, 399_998),
        (2, 2, 400_000, 400_000),
        (3, 1, 200_000, 200_000),
        (4, 0, 2, 2),
    )


def test_campaign_windows_can_overlap_and_are_capped_at_as_of_date(sales):
    windows_df = sales("campaign_calendar_sales")
    assert windows_df.count() == 21
    assert_rows(
        windows_df.where("end_date >= '2025-12-31'"),
        ("year_end", 2025, day("2025-11-15"), NEW_YEARS_EVE, 1, 100, 0),
        ("all_year", 2025, day("2025-01-01"), NEW_YEARS_EVE, 1, 100, 0),
        ("january", 2026, JAN, day("2026-01-31"), 4, 177, 4),
        ("spring", 2026, MAR, APR, 0, 0, 1),
        ("all_year", 2026, JAN, APR, 5, 177, 5),
    )


def test_high_return_products_require_fifty_units_and_return_rate_above_ten_percent(
    sales,
):
    assert_rows(
        sales("high_return_products"), ("A", None, None, "Oil", 50, 6, 12, 0.298, 1)
    )


def test_sku_concentration_breaks_ties_by_sku_and_ranks_unsold_products_last(sales):
    assert_rows(
        sales("sku_concentration"),
        ("A", "Oil", 100, 50, 2, 1, 1, 50, False),
        ("B", "Oil", 100, 50, 3, 2, 2, 100, False),
        ("C", None, 300, 49, 1, 3, 1, 100, True),
        ("D", "Oil", 0, 0, 4, 4, 3, 100, False),
    )


def test_product_subtotals_are_net_of_returns_and_include_orphan_line_items(sales):
    assert_rows(
        sales("product_measures").where("level IN ('all', 'category')"),
        ("all", None, None, None, None, 4, 0, None, 8, 170, 21.25, 218, 3, 149, 500, 0),
        (
            "category",
            "Oil",
            None,
            None,
            None,
            3,
            0,
            None,
            6,
            170,
            170 / 6,
            120,
            2,
            100,
            200,
            0,
        ),
        ("category", None, None, None, None, 1, 0, None, 2, 0, 0, 98, 1, 49, 300, 0),
    )


def test_foreign_key_checks_allow_null_coupon_member_id(sales):
    assert_rows(
        sales("foreign_key_checks"),
        ("member_transactions", "member_id", "loyalty_members", 1, "FAIL"),
        ("member_transactions", "store_id", "stores", 1, "FAIL"),
        ("transaction_items", "transaction_id", "member_transactions", 1, "FAIL"),
        ("transaction_items", "sku", "sku_reference", 0, "PASS"),
        ("coupons", "member_id", "loyalty_members", 1, "FAIL"),
        ("csr_activities", "csr_id", "csr", 0, "PASS"),
        ("csr_activities", "member_id", "loyalty_members", 0, "PASS"),
    )


def test_quarter_comparison_splits_at_year_boundary(sales):
    assert_rows(
        sales("quarter_comparison"),
        ("category", "Oil", 160, 40, 120, 300),
        ("category", None, 0, 300, -300, -100),
        ("sku", "A", 60, 40, 20, 50),
        ("sku", "B", 100, 0, 100, None),
        ("sku", "C", 0, 300, -300, -100),
        ("store", "1", 50, 100, -50, -50),
        ("store", "2", 120, 0, 120, None),
        ("store", "3", 0, 0, 0, None),
    )


def test_campaign_funnel_counts_transaction_once_per_coupon(sales):
    assert_rows(
        sales("campaign_funnel"),
        ("Spring", 2, 10, 4, 2, 1, 1, 0, 0.5, 4 / 7, 200, 1),
        ("Winter", 1, None, 0, 0, 0, 0, 0, 0, 4 / 7, 0, 0),
        (None, 1, 5, 3, 2, 0, 0, 1, 2 / 3, 4 / 7, -20, 1),
    )


def test_redemptions_by_store_deduplicates_multi_coupon_transactions(sales):
    assert_rows(
        sales("redemptions_by_store"),
        (1, "online", "One", "East", 3, 2, 80, 1, 1),
        (404, "online", None, None, 1, 1, 7, 1, 0),
    )


def test_rules_with_same_name_are_ranked_separately(sales):
    assert_rows(
        sales("rule_rankings"),
        (1, "Ten off", None, 2, 1, 50, 100, 2, 1, None),
        (2, "Ten off", "Gold", 2, 1, 50, 100, 3, 2, 2),
        (3, "Five off", "Gold", 3, 2, 200 / 3, -20, 1, 3, 1),
    )


def test_anonymous_and_unknown_members_are_grouped_under_null_tier(sales):
    assert_rows(
        sales("rewards_by_tier"),
        ("Gold", "Spring", 3, 2, 200 / 3, 1, 1, 1),
        ("Silver", None, 1, 0, 0, None, None, 1),
        (None, "Spring", 1, 0, 0, None, None, 2),
        (None, None, 2, 2, 100, 3, 2, 1),
    )


def test_days_to_redeem_is_negative_when_redeemed_before_issue_date(sales):
    assert_rows(
        sales("coupon_monthly_funnel"),
        (JAN, "fixed", 4, 2, 1, 1, 50, 20, 200, 100, 1),
        (APR, None, 1, 0, 0, 0, 0, None, 0, None, None),
        (None, None, 2, 2, 0, 0, 100, None, -20, -20, None),
    )


def test_member_is_still_active_ninety_days_after_last_transaction(members):
    assert_rows(
        members("churn_segments"),
        ("Gold", "Active", 1, 100 / 3, 30),
        ("Gold", "Watch", 1, 100 / 3, 30),
        ("Gold", "At Risk", 1, 100 / 3, 0),
        (None, "Lapsed", 1, 100, 0),
    )
    assert_rows(
        members("member_insights_report"),
        ("Gold", 3, 250, 1, 121, 0, 0, 1, 2, 0),
        (None, 1, -20, 0, None, 0, 0, 0, 0, 1),
    )


def test_tier_average_spend_ignores_members_with_null_total(members):
    assert_rows(
        members("tier_profile"),
        ("Gold", 3, 75, 10, 30, 4 / 3, 250 / 3, 50 / 3, 2, 1, 1, 1),
        (None, 1, 25, None, None, 0, -20, 0, 0, 1, 0, 0),
    )
    assert_rows(
        members("membership_measures"),
        ("all", None, 5, 4, 1, 2, 0.4, 0.4, 50),
        ("tier", "Gold", 4, 3, 1, 2, 0.5, 0.25, 50),
        ("tier", None, 1, 1, 0, 0, 0, 1, None),
    )


def test_member_is_dormant_exactly_six_months_after_last_transaction(members):
    assert_rows(
        members("points_liability_by_tier"),
        ("all", None, 2, 250, 125, 2.5, 1, 50, 0.5),
        ("tier", "Gold", 2, 250, 125, 2.5, 1, 50, 0.5),
    )


def test_entry_with_null_member_id_counts_toward_points_earned_but_not_balance(members):
    assert_rows(
        members("points_measures"),
        ("all", None, 1212, 12.12, 428, 708, 120),
        ("tier", "Gold", 1202, 12.02, 1702 / 3, 700, 100),
        ("tier", None, 10, 0.1, 10, 8, 20),
    )


def test_leaderboards_break_ties_by_id_and_exclude_unknown_members(members):
    assert_rows(
        members("member_leaderboards").where("place <= 3"),
        ("spend", 1, 1, "Ada Stone", "Gold", 30),
        ("spend", 2, 2, None, "Gold", 30),
        ("spend", 3, 3, "Cy Reed", "Gold", 0),
        ("points_balance", 1, 1, "Ada Stone", "Gold", 200),
        ("points_balance", 2, 3, "Cy Reed", "Gold", 50),
        ("points_balance", 3, 2, None, "Gold", 0),
        ("points_earned", 1, 5, "Ed Fell", "Gold", 400),
        ("points_earned", 2, 1, "Ada Stone", "Gold", 300),
        ("points_earned", 3, 3, "Cy Reed", "Gold", 50),
        ("status_changes", 1, 2, None, "Gold", 1),
    )


def test_enrollment_trend_fills_missing_months_for_each_source(members):
    months = (DEC, JAN, FEB, MAR, APR)
    assert_rows(
        members("enrollment_trend"),
        *(
            ("Gold", "web", *row)
            for row in zip(months, (1, 0, 0, 1, 1), (1, 1, 1, 2, 3))
        ),
        *(
            ("Gold", None, *row)
            for row in zip(months, (0, 0, 1, 0, 0), (0, 0, 1, 1, 1))
        ),
    )


def test_trailing_periods_include_start_date_and_keep_empty_totals(members):
    assert_rows(
        members("trailing_period_kpis"),
        ("new_members", "web", 2, None, None),
        ("points_by_type", "earn", 2, 700, 350),
        ("points_by_type", "bonus", 1, 50, 50),
        ("revenue_this_year", "all", 0, 0, None),
        ("last_30_days", "all", 0, 0, None),
    )


def test_balance_bands_include_upper_bound(members):
    kpis = (5, 145, 29, 0, 700, 120, 140, 4, 1, 1202)
    band_counts = (1, 1, 0, 1)
    assert_rows(members("operations_report"), kpis + band_counts)


def test_representatives_with_equal_volume_share_a_rank(members):
    assert_rows(
        members("csr_leaderboard"),
        (1, "Kit", "Desk", 2, 2, 0, 1, 1, 0, "coupon_adjust", 2, MAR, 1, 2),
        (2, "Lou", "Desk", 2, 0, 0, 1, 0, 0, "status_change", 1, NEW_YEARS_EVE, 1, 2),
    )


def test_service_activity_shares_are_relative_to_monthly_total(members):
    assert_rows(
        members("service_activity_mix").where(
            "level IN ('all', 'month', 'month_type')"
        ),
        ("all", None, None, None, 4, 2, 100),
        ("month", None, DEC, None, 1, 1, 25),
        ("month", None, MAR, None, 2, 1, 50),
        ("month", None, None, None, 1, 1, 25),
        ("month_type", None, DEC, "status_change", 1, 1, 100),
        ("month_type", None, MAR, "status_change", 1, 1, 50),
        ("month_type", None, MAR, "coupon_adjust", 1, 1, 50),
        ("month_type", None, None, None, 1, 1, 100),
    )


def test_unknown_representative_is_grouped_under_null_department(members):
    assert_rows(
        members("service_measures"),
        ("all", None, 6, 2, 2, 3),
        ("department", "Desk", 5, 1, 1, 5),
        ("department", "Phone", 0, 0, 1, 0),
        ("department", None, 1, 1, 0, 0),
    )


def test_token_usage_deduplicates_messages_and_preserves_reported_totals(spark):
    reply = (
        2,
        1,
        1,
        "assistant",
        {"prompt_tokens": 5, "completion_tokens": 3, "total_tokens": 9},
    )
    messages = records(
        "message_id session_id question_no speaker token_counts",
        (1, 1, 1, "user", None),
        reply,
        reply,
        (3, 1, 1, "assistant", {"prompt_tokens": 1}),
        (4, 1, 2, "user", None),
    )
    assert_rows(
        JOBS["token_usage"](spark, make_tables(spark, agent_messages=messages)),
        ("question", 1, 1, 2, 6, 3, 9),
        ("question", 1, 2, 0, 0, 0, 0),
        ("session", 1, None, 2, 6, 3, 9),
    )
