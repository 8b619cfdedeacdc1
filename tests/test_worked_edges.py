"""Check jobs against hard-coded results on a small synthetic dataset of nulls, ties and orphans."""

import pyarrow as pa
import pytest

from punchcard.jobs import discover_jobs
from tests.support import assert_same_rows, day, records, make_tables

JOBS = discover_jobs()
OCT = day("2025-10-01")
DEC = day("2025-12-01")
EVE = day("2025-12-31")
JAN = day("2026-01-01")
FIFTH = day("2026-01-05")
NINTH = day("2026-01-09")

EDGE_CASE_TABLES = {
    "stores": records(
        "store_id store_name region",
        (1, "One", "East"),
        (2, "Two", None),
        (3, "Idle", None),
    ),
    "loyalty_members": records(
        "member_id first_name last_name tier",
        (1, "Ada", "Stone", "Gold"),
        (2, "Bo", None, "Gold"),
        (3, "Cy", "Reed", None),
    ),
    "member_transactions": records(
        "transaction_id member_id store_id transaction_date transaction_type subtotal total"
        " item_count",
        (1, 1, 1, EVE, "purchase", 90.0, 100.0, 2),
        (2, 1, 1, FIFTH, "return", -30.0, -30.0, 4),
        (3, 99, 1, FIFTH, "purchase", None, None, None),
        (4, None, 2, FIFTH, "purchase", 140.0, 150.0, 1),
        (5, 2, 404, None, "purchase", 7.0, 7.0, 9),
        (6, 1, 2, None, "Purchase", 8.0, 8.0, 1),
    ),
    "sku_reference": records("sku", ("A",), ("B",), ("C",), ("D",)),
    "transaction_items": records(
        "item_id transaction_id sku quantity line_total is_return",
        (1, 1, "B", 1, 20.0, False),
        (2, 1, "A", 4, 20.0, False),
        (3, 2, "A", 1, -5.0, True),
        (4, 404, "A", 10, 50.0, False),
        (5, 3, "C", None, None, False),
        (6, 4, "B", 3, 9.0, None),
        (7, 4, "unknown", 1, 999.0, False),
    ),
    "coupon_rules": records(
        "rule_id rule_name campaign_name",
        (1, "Ten", "Winter"),
        (2, "Five", "Winter"),
        (3, "Free", None),
    ),
    "coupons": records(
        "coupon_id coupon_rule_id member_id status issued_date redeemed_date"
        " redeemed_transaction_id discount_type discount_value",
        (1, 1, 1, "redeemed", EVE, FIFTH, 1, "percentage", 10.0),
        (2, 2, 2, "redeemed", FIFTH, NINTH, 2, "fixed", 5.0),
        (3, 2, None, "redeemed", FIFTH, None, 404, "fixed", 7.0),
        (4, 2, 99, "voided", None, None, 4, "fixed", None),
        (5, 3, 1, "expired", None, None, None, None, None),
        (6, 404, 1, "redeemed", JAN, NINTH, 4, "fixed", 50.0),
    ),
    "member_points": records(
        "point_id member_id activity_type points_amount",
        (1, 1, "adjust", 30),
        (2, 2, "adjust", -10),
        (3, 2, "adjust", None),
        (4, 3, "adjust", None),
        (5, 99, "adjust", 500),
        (6, 1, "Adjust", 500),
    ),
    "csr": records("csr_id", (1,)),
    "csr_activities": records(
        "activity_id csr_id member_id activity_type",
        (1, 1, 3, "enrollment"),
        (2, 1, 3, "enrollment"),
        (3, 1, 2, "enrollment"),
        (4, 1, 1, "enrollment"),
        (5, 404, 2, "enrollment"),
        (6, 1, 99, None),
        (7, 1, 2, None),
    ),
}

# Job name -> (keyword arguments, columns to compare ("*" for all), expected rows).
EXPECTED = {
    "table_census": (
        {"tables": ["stores", "coupons", "mirror_changes"]},
        "*",
        [
            ("stores", 3, 8),
            ("coupons", 6, 13),
            ("mirror_changes", 0, 9),
            ("TOTAL", 9, 30),
        ],
    ),
    "coupon_catalog": (
        {},
        "coupon_id member_id member_name rule_name status discount_value",
        [
            (1, 1, "Ada Stone", "Ten", "redeemed", 10.0),
            (2, 2, None, "Five", "redeemed", 5.0),
            (3, None, None, "Five", "redeemed", 7.0),
            (4, 99, None, "Five", "voided", None),
            (5, 1, "Ada Stone", "Free", "expired", None),
        ],
    ),
    "store_sales_returns": (
        {},
        "store_id total_transactions unique_members total_sales total_returns"
        " avg_transaction_value",
        [
            (1, 3, 2, 100.0, 30.0, 100.0),
            (2, 2, 1, 150.0, 0.0, 150.0),
            (3, 0, 0, 0.0, 0.0, None),
        ],
    ),
    "product_net_sales": (
        {},
        "sku times_sold total_quantity_sold total_revenue",
        [
            ("A", 3, 15, 65.0),
            ("B", 2, 4, 29.0),
            ("C", 1, None, None),
            ("D", 0, None, None),
        ],
    ),
    # The top two products tie at the third quartile, so neither exceeds it.
    "product_kpis": ({}, "*", [(4, 5, 40.0, 10.0, 0)]),
    "top_products": (
        {"n": 3},
        "sku units_sold units_returned revenue",
        [("A", 4, 1, 20.0), ("B", 1, 0, 20.0), ("C", 0, 0, 0.0)],
    ),
    "campaign_timeline": ({}, "*", [(DEC, 1, 2, 14.0, 70.0), (None, 1, 0, 0.0, 0.0)]),
    "popular_rewards_by_tier": (
        {},
        "tier place rule_id issued redeemed",
        [("Gold", 1, 1, 1, 1), ("Gold", 2, 2, 1, 1), (None, 1, 2, 2, 1)],
    ),
    "discount_type_comparison": (
        {},
        "*",
        [
            ("percentage", 1, 1, 0, 0, 100.0, 10.0, 100.0, 100.0, 5.0),
            ("fixed", 3, 2, 0, 1, 200 / 3, 6.0, -30.0, -30.0, 4.0),
            (None, 1, 0, 1, 0, 0.0, None, 0.0, None, None),
        ],
    ),
    "points_adjustments_by_tier": (
        {},
        "*",
        [
            ("all", None, 4, 100.0, 20, 10.0),
            ("tier", "Gold", 3, 75.0, 20, 10.0),
            ("tier", None, 1, 25.0, 0, None),
        ],
    ),
    "most_serviced_members": (
        {"n": 2},
        "*",
        [
            ("enrollment", 3, "Cy Reed", 2, 1),
            ("enrollment", 1, "Ada Stone", 1, 2),
            (None, 2, None, 1, 1),
        ],
    ),
    "calendar_measures": (
        {},
        "*",
        [
            ("all", None, None, None, None, 6, 257.0, 0.25, 3),
            ("year", 2025, None, None, None, 1, 100.0, 0.0, 1),
            ("quarter", 2025, OCT, None, None, 1, 100.0, 0.0, 1),
            ("month", 2025, OCT, DEC, None, 1, 100.0, 0.0, 1),
            ("day", 2025, OCT, DEC, EVE, 1, 100.0, 0.0, 1),
            ("year", 2026, None, None, None, 3, 150.0, 0.5, 2),
            ("quarter", 2026, JAN, None, None, 3, 150.0, 0.5, 2),
            ("month", 2026, JAN, JAN, None, 3, 150.0, 0.5, 2),
            ("day", 2026, JAN, JAN, FIFTH, 3, 150.0, 0.5, 2),
            ("year", None, None, None, None, 2, 7.0, 0.0, 2),
            ("quarter", None, None, None, None, 2, 7.0, 0.0, 2),
            ("month", None, None, None, None, 2, 7.0, 0.0, 2),
            ("day", None, None, None, None, 2, 7.0, 0.0, 2),
        ],
    ),
    "network_scorecard": ({}, "*", [(3, 5, 250.0, 0.5, 2, 3, 125.0, 2.0, 1)]),
}


@pytest.fixture(scope="module")
def edges(spark):
    return make_tables(spark, **EDGE_CASE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, edges, name):
    kwargs, columns, rows = EXPECTED[name]
    actual = JOBS[name](spark, edges, **kwargs).select(*columns.split()).toArrow()
    assert_same_rows(
        actual, pa.table(list(zip(*rows)), names=actual.column_names), name
    )


def test_top_products_breaks_ties_by_lowest_sku(spark, edges):
    assert [row.sku for row in JOBS["top_products"](spark, edges, n=1).collect()] == [
        "A"
    ]
