"""Check hand-computed results on synthetic rows covering nulls, ties, orphans and boundaries."""

import pytest

from punchcard.jobs import discover_jobs
from tests.support import collect_by_key, day, records, make_tables, to_sorted_tuples

JOBS = discover_jobs()
JAN, FEB, MAR, APR = (day(f"2026-0{month}-01") for month in range(1, 5))


@pytest.fixture
def run(spark):
    return lambda job_name, **tables: JOBS[job_name](
        spark, make_tables(spark, **tables)
    )


SHOP_TABLES = {
    "sku_reference": records(
        "sku category brand is_bonus_eligible",
        ("A", "Oil", "Acme", True),
        ("B", "Oil", None, None),
        ("C", None, "Acme", False),
    ),
    "loyalty_members": records(
        "member_id member_status", (1, "active"), (2, "active"), (3, "Active")
    ),
    "member_transactions": records(
        "transaction_id member_id", (10, 1), (11, 99), (12, None), (13, 2)
    ),
    "transaction_items": records(
        "item_id transaction_id sku quantity line_total is_return",
        (1, 10, "A", 2, 10.0, False),
        (2, 10, "A", 2, 10.0, False),
        (3, 11, "A", None, 10.0, False),
        (4, 12, "A", 4, None, False),
        (5, 13, "A", 2, -10.0, True),
        (6, 10, "B", 2, 10.0, False),
        (7, 13, "B", 9, 90.0, None),
        (8, 404, "A", 9, 90.0, False),
        (9, 10, "a", 9, 90.0, False),
    ),
}


def test_product_popularity_counts_returns_in_transactions_and_buyers_but_not_sales(
    run,
):
    sales_cols = ("units_sold", "total_revenue", "units_returned", "return_rate_pct")
    count_cols = ("transaction_count", "unique_buyers")
    assert collect_by_key(
        run("product_popularity", **SHOP_TABLES), "sku", *sales_cols, *count_cols
    ) == {
        "A": (8, 30.0, 2, 25.0, 4, 3),
        "B": (2, 10.0, 0, 0.0, 2, 2),
        "C": (0, 0.0, 0, 0.0, 0, 0),
    }


def test_brand_scorecard_counts_distinct_buyers_per_level(run):
    assert to_sorted_tuples(run("category_brand_scorecard", **SHOP_TABLES)) == [
        ("brand", None, "Acme", 2, 8, 30.0, 2, 25.0, 50.0, 15.0, 75.0),
        ("brand", None, None, 1, 2, 10.0, 1, 0.0, 50.0, 10.0, 25.0),
        ("category", "Oil", None, 2, 10, 40.0, 2, 20.0, 50.0, 20.0, 100.0),
        ("category", None, None, 1, 0, 0.0, 0, 0.0, 0.0, 0.0, 0.0),
        ("category_brand", "Oil", "Acme", 1, 8, 30.0, 2, 25.0, 50.0, 15.0, 75.0),
        ("category_brand", "Oil", None, 1, 2, 10.0, 1, 0.0, 50.0, 10.0, 25.0),
        ("category_brand", None, "Acme", 1, 0, 0.0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_product_with_null_bonus_flag_is_treated_as_standard(run):
    assert to_sorted_tuples(run("bonus_product_mix", **SHOP_TABLES)) == [
        ("all", None, 100 / 3, 30.0, 10.0, 75.0, 10, 2, 5.0),
        ("category", "Oil", 50.0, 30.0, 10.0, 75.0, 10, 2, 5.0),
        ("category", None, 0.0, 0.0, 0.0, 0.0, 0, 0, 0.0),
    ]


def test_consistency_audit_compares_whole_cents_and_exact_reference_ids(run):
    findings_df = run(
        "transaction_consistency_audit",
        member_transactions=records(
            "transaction_id member_id subtotal tax total item_count",
            (1, 7, 0.3, 0.6, 0.9, 3),
            (2, 7, 5.0, 1.0, 6.01, 2),
            (3, None, None, None, None, None),
            (4, None, None, None, None, None),
        ),
        transaction_items=records(
            "item_id transaction_id line_total",
            *[
                (1, 1, 0.1),
                (2, 1, 0.2),
                (3, 1, None),
                (4, 2, 4.99),
                (5, 3, 1.0),
                (6, 404, 1.0),
            ],
        ),
        member_points=records(
            "point_id member_id activity_type reference_id",
            *[(1, None, "earn", "1"), (2, 8, "earn", "01"), (3, 8, "redeem", "1")],
            *[(4, 7, "earn", "2"), (5, 8, "earn", "2"), (6, 8, "earn", "3")],
        ),
    )
    txn_2_issues = (
        "double_earn",
        "foreign_earn",
        "header_sum",
        "line_count",
        "line_sum",
    )
    assert to_sorted_tuples(findings_df) == [
        *((2, issue) for issue in txn_2_issues),
        (4, "no_lines"),
        (4, "possible_duplicate"),
    ]


REDEMPTION_TABLES = {
    "stores": records("store_id", (1,), (2,)),
    "coupon_rules": records(
        "rule_id campaign_name min_purchase",
        (1, "A", 80.0),
        (2, None, 80.01),
        (3, "Idle", None),
    ),
    "member_transactions": records(
        "transaction_id member_id store_id transaction_type subtotal total",
        (10, 1, 2, "purchase", 80.0, 90.0),
        (11, None, 2, "return", -40.0, -45.0),
        (12, 2, 2, "purchase", None, None),
    ),
    "coupons": records(
        "coupon_id coupon_rule_id member_id status redeemed_transaction_id discount_type"
        " discount_value issued_date expiry_date redeemed_date",
        (1, 1, 1, "redeemed", 10, "percentage", 12.5, FEB, MAR, MAR),
        (2, 1, 2, "redeemed", 10, "fixed", 20.0, FEB, MAR, APR),
        (3, 1, 1, "redeemed", 11, "Fixed", 5.0, None, None, APR),
        (4, 2, None, "redeemed", 10, "bogo", None, None, None, None),
        (5, 404, 1, "redeemed", 11, "percentage", 10.0, None, None, None),
        (6, 1, 1, "voided", 10, "fixed", 5.0, JAN, APR, None),
        (7, 3, 1, "redeemed", 404, "fixed", 5.0, None, None, None),
    ),
}


def test_discount_audit_does_not_flag_null_comparisons(run):
    assert to_sorted_tuples(run("coupon_discount_audit", **REDEMPTION_TABLES)) == [
        (1, 10, 10.0, False, False, False, False),
        (2, 10, 20.0, False, True, True, False),
        (3, 11, None, True, False, False, True),
        (4, 10, 0.0, True, False, False, False),
        (5, 11, -4.0, False, False, False, True),
    ]


def test_campaign_roi_counts_transaction_once_per_coupon_and_ranks_ties_equally(run):
    assert to_sorted_tuples(run("campaign_roi", **REDEMPTION_TABLES)) == [
        ("A", JAN, APR, 3, 30.0, 15.0, 135.0, 350.0, 1),
        ("Idle", None, None, 0, 0.0, None, 0.0, 0.0, 2),
        (None, None, None, 1, 0.0, 0.0, 90.0, 0.0, 2),
    ]


def test_store_engagement_counts_transaction_once_per_campaign(run):
    assert to_sorted_tuples(run("campaign_store_engagement", **REDEMPTION_TABLES)) == [
        *((1, name, 2, 0, 0, 0.0, 0, 0, 0.0) for name in ("A", "Idle", None)),
        (2, "A", 1, 3, 2, 45.0, 2, 1, 0.5),
        (2, "Idle", 1, 0, 0, 0.0, 2, 0, 0.0),
        (2, None, 1, 1, 1, 90.0, 2, 1, 0.5),
    ]


def test_retention_uses_next_calendar_quarter_not_next_row(run):
    visits = [
        (1, "2025-03-31", "purchase"),
        (1, "2025-03-31", "purchase"),
        (1, "2025-04-01", "purchase"),
        (1, "2025-10-01", "purchase"),
        (2, "2025-01-01", "purchase"),
        (2, "2025-06-30", "return"),
        (3, "2025-12-31", "purchase"),
        (None, "2025-08-01", "purchase"),
    ]
    rows = [
        (n, member, day(date), txn_type)
        for n, (member, date, txn_type) in enumerate(visits)
    ]
    transactions = records(
        "transaction_id member_id transaction_date transaction_type", *rows
    )
    assert to_sorted_tuples(
        run("member_retention", member_transactions=transactions)
    ) == [
        (day("2025-01-01"), 2, 2, 0, 1, 0.5),
        (day("2025-04-01"), 1, 0, 0, 0, 0.0),
        (day("2025-10-01"), 2, 1, 1, None, None),
    ]


STORE_NETWORK_TABLES = {
    "stores": records(
        "store_id region state city",
        (1, "N", "S", "C"),
        (2, "N", "S", None),
        (3, "N", "S", None),
    ),
    "loyalty_members": records(
        "member_id tier member_status enrollment_date",
        (1, "Gold", "active", day("2026-03-31")),
        (2, None, "Active", None),
    ),
    "member_transactions": records(
        "transaction_id member_id store_id transaction_date transaction_type total item_count",
        (10, 1, 1, day("2025-01-01"), "purchase", 30.0, 1),
        (11, 1, 2, day("2025-12-31"), "return", -6.0, 4),
        (12, 1, 2, day("2026-01-01"), "purchase", None, None),
        (13, 99, 404, day("2025-06-01"), "purchase", 12.0, None),
    ),
    "transaction_items": records(
        "item_id transaction_id line_total is_return",
        *[
            (1, 10, 20.0, False),
            (2, 10, 5.0, False),
            (3, 11, -6.0, True),
            (4, 12, 7.0, False),
        ],
    ),
    "member_points": records(
        "point_id member_id activity_type points_amount",
        *[
            (1, 1, "earn", 50),
            (2, 1, "redeem", -20),
            (3, 2, "bonus", 50),
            (4, 99, "earn", 900),
        ],
    ),
    "coupons": records("coupon_id member_id", (1, None), (2, 2), (3, 1)),
    "coupon_rules": records("rule_id discount_value", (1, 10.0), (2, 15.0), (3, None)),
}


def test_geography_measures_include_placeholder_for_unknown_stores(run):
    rows = {
        row[:5]: row[5:]
        for row in to_sorted_tuples(run("geography_measures", **STORE_NETWORK_TABLES))
    }
    assert len(rows) == 12
    assert rows["all", None, None, None, None] == (
        3,
        4,
        3,
        1,
        42.0,
        12.0,
        2.5,
        2,
        1 / 3,
        14.0,
    )
    assert rows["region", "N", None, None, None] == (
        3,
        3,
        2,
        1,
        30.0,
        12.0,
        2.5,
        1,
        0.5,
        10.0,
    )
    assert rows["city", "N", "S", None, None] == (
        2,
        2,
        1,
        1,
        0.0,
        -6.0,
        4.0,
        1,
        1.0,
        0.0,
    )
    assert rows["store", "N", "S", None, 3] == (
        1,
        0,
        0,
        0,
        0.0,
        None,
        None,
        0,
        0.0,
        0.0,
    )
    assert rows["store", None, None, None, None] == (
        0,
        1,
        1,
        0,
        12.0,
        12.0,
        None,
        1,
        0.0,
        0.0,
    )


def test_cross_fact_measures_apply_year_filter_only_to_related_tables(run):
    assert to_sorted_tuples(run("cross_fact_measures", **STORE_NETWORK_TABLES)) == [
        ("Gold", "N", 2, 30.0, 25.0, 1, 1, 50, 0, 3, 10.0),
        (None, None, 1, 12.0, 0.0, 1, 2, 900, 0, 0, 0.0),
    ]


def test_item_and_discount_averages_ignore_nulls(spark):
    measures = ["avg_items_per_transaction", "avg_discount_value"]
    averages_df = JOBS["measure_query"](
        spark, make_tables(spark, **STORE_NETWORK_TABLES), measures=measures, by=[]
    )
    assert to_sorted_tuples(averages_df) == [(2.5, 12.5)]


def test_productivity_includes_stores_without_sales_and_excludes_unknown_stores(run):
    assert to_sorted_tuples(
        run("regional_store_productivity", **STORE_NETWORK_TABLES)
    ) == [
        ("all", None, 3, 1.0, 1 / 3, 10.0, 1.0),
        ("region", "N", 3, 1.0, 1 / 3, 10.0, 1.0),
    ]


def test_overview_includes_orphan_rows_in_revenue_but_not_points(run):
    assert to_sorted_tuples(run("overview_dashboard", **STORE_NETWORK_TABLES)) == [
        ("card", "active_members", 1.0),
        ("card", "avg_lifetime_spend", 30.0),
        ("card", "points_outstanding", 80.0),
        ("card", "total_revenue", 42.0),
        ("enrollments", "2026-03", 1.0),
        ("enrollments", None, 1.0),
        ("members_by_tier", "Gold", 1.0),
        ("members_by_tier", None, 1.0),
        ("top_members", "1", 50.0),
        ("top_members", "2", 50.0),
        ("transactions_by_channel", None, 4.0),
    ]


def test_activity_reasons_extracts_only_top_level_strings_from_valid_json(run):
    details = [
        '{"action": "void", "reason": "caf\\u00e9"}',
        '{"reason": "café", "action": "void", "review": {"to_status": "inner"}}',
        '{"action": 7, "reason": "", "from_status": null, "from_tier": "Gold", "to_status": "x"}',
        '{"action": "vo',
        None,
    ]
    activities = records("activity_id details", *enumerate(details))
    assert to_sorted_tuples(run("activity_reasons", csr_activities=activities)) == [
        (None, False, None, None, None, None, 2, 40.0),
        (None, True, "void", "café", None, None, 2, 40.0),
        (None, True, None, "", "Gold", "x", 1, 20.0),
    ]


def test_cohorts_count_purchases_on_or_after_enrollment_date(run):
    cohorts_df = run(
        "enrollment_cohorts",
        loyalty_members=records(
            "member_id enrollment_date",
            (1, day("2026-02-10")),
            (2, FEB),
            (3, day("2026-04-02")),
        ),
        member_transactions=records(
            "transaction_id member_id transaction_date transaction_type total",
            (1, 1, day("2026-02-09"), "purchase", 99.0),
            (2, 1, day("2026-02-10"), "purchase", 10.0),
            (3, 1, day("2026-02-28"), "purchase", None),
            (4, 2, APR, "purchase", 4.0),
            (5, 2, day("2026-04-02"), "purchase", 99.0),
        ),
    )
    assert to_sorted_tuples(cohorts_df) == [
        (FEB, 0, 2, 2, 1, 10.0, 0.5, 5.0),
        (FEB, 1, 2, 0, 0, 0.0, 0.0, 5.0),
        (FEB, 2, 2, 1, 1, 4.0, 0.5, 7.0),
    ]


def test_liability_forward_fills_empty_months_and_uses_highest_point_id(run):
    ledger = records(
        "point_id member_id activity_date balance_after",
        *[(5, 1, JAN, 300), (4, 1, MAR, 999), (6, 2, MAR, -100)],
        *[(7, 1, APR, None), (8, 1, None, 9)],
    )
    assert to_sorted_tuples(run("points_liability_trend", member_points=ledger)) == [
        (JAN, None, 1, 300, 3.0, None),
        (FEB, None, 1, 300, 3.0, 0),
        (MAR, None, 1, 200, 2.0, -100),
        (APR, None, 0, -100, -1.0, -300),
    ]


def test_purchase_on_issue_date_counts_as_response_but_member_stays_dormant(run):
    responses_df = run(
        "campaign_reactivation",
        loyalty_members=records("member_id", (1,), (2,), (3,)),
        coupon_rules=records("rule_id campaign_name", (1, "A")),
        coupons=records(
            "coupon_id coupon_rule_id member_id issued_date expiry_date",
            *((n, 1, member, MAR, APR) for n, member in enumerate((1, 1, 2, 3, 99))),
        ),
        member_transactions=records(
            "transaction_id member_id transaction_date transaction_type",
            *[(1, 1, day("2025-09-01"), "return"), (2, 1, MAR, "purchase")],
            *[(3, 2, day("2025-09-02"), "purchase"), (4, 2, APR, "purchase")],
            (5, 3, day("2026-04-02"), "purchase"),
        ),
    )
    assert to_sorted_tuples(responses_df) == [
        ("A", "dormant", 2, 0, 2, 1, 1, 1.0, 0.0),
        ("A", "new", 1, 0, 0, 1, 0, 0.0, None),
        ("A", "recent", 1, 0, 1, 1, 1, 1.0, 31.0),
    ]


def test_summary_includes_quarters_from_any_department_and_breaks_category_ties_by_name(
    run,
):
    summary_df = run(
        "cross_department_summary",
        sku_reference=records("sku category", ("A", "oil"), ("B", "Pads"), ("C", None)),
        member_transactions=records(
            "transaction_id transaction_date transaction_type total",
            (1, MAR, "purchase", 9.0),
        ),
        transaction_items=records(
            "item_id transaction_id sku quantity line_total is_return",
            *[(1, 1, "A", 1, 0.1, False), (2, 1, "A", 1, 0.2, False)],
            *[(3, 1, "B", 1, 0.3, False), (4, 1, "C", 1, 5.0, False)],
        ),
        csr_activities=records("activity_id activity_date", (1, APR), (2, None)),
    )
    assert to_sorted_tuples(summary_df) == [
        (JAN, 9.0, 0.0, 4, "Pads", 0, 0, 0, 0, 0.0, 0),
        (APR, 0.0, 0.0, 0, None, 0, 0, 0, 0, 0.0, 1),
    ]
