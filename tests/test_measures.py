import pytest

from punchcard import FolderTables
from punchcard.functions.arithmetic import ratio
from punchcard.measures.catalog import standard_measures, with_derived_columns
from punchcard.measures.model import (
    count_of,
    derive_measure,
    distinct_count,
    money_sum_of,
)
from punchcard.measures.queries import hierarchy_rollup, measure_query
from tests.support import assert_same_rows, collect_by_key, day, to_sorted_tuples


def test_standard_measures_without_grouping(spark, programme):
    assert measure_query(spark, programme, by=[]).first().asDict() == pytest.approx(
        {
            "total_members": 5,
            "active_members": 4,
            "new_members_this_month": 1,
            "churn_risk_members": 2,
            "email_opt_in_rate": 3 / 5,
            "sms_opt_in_rate": 0,
            "avg_lifetime_spend": 350 / 3,
            "total_revenue": 350,
            "total_transactions": 5,
            "avg_transaction_value": 60,
            "purchase_count": 3,
            "return_count": 2,
            "return_rate": 2 / 3,
            "avg_items_per_transaction": None,
            "unique_transacting_members": 4,
            "total_stores": 3,
            "revenue_per_store": 350 / 3,
            "total_line_items": 5,
            "line_items_revenue": 349.99,
            "net_line_revenue": 309.99,
            "bonus_eligible_revenue": 269.99,
            "avg_line_item_value": 309.99 / 5,
            "total_units_sold": 26,
            "total_units_moved": 27,
            "unique_skus_sold": 3,
            "unique_products_in_catalog": 3,
            "avg_product_price": 25,
            "bonus_eligible_products": 2,
            "coupons_issued": 4,
            "coupons_redeemed": 2,
            "coupons_expired": 0,
            "coupons_voided": 0,
            "outstanding_coupons": 2,
            "coupon_redemption_rate": 0.5,
            "avg_discount_value": None,
            "total_current_points_balance": 70,
            "avg_points_balance": 150,
            "avg_latest_points_balance": 70,
            "points_liability": 0.7,
            "points_earned": 150,
            "points_redeemed": 200,
            "total_csr_interactions": 3,
            "active_csr_agents": 1,
            "avg_activities_per_csr": 3,
            "csr_activities_this_month": 1,
        }
    )


def test_facts_do_not_fan_out_and_unrelated_measures_repeat_per_group(spark, programme):
    names = [
        "total_revenue",
        "total_line_items",
        "points_earned",
        "coupons_issued",
        "total_stores",
    ]
    assert collect_by_key(
        measure_query(spark, programme, measures=names), "tier", *names
    ) == {
        "Gold": (100.0, 3, 150, 1, 3),
        "Bronze": (50.0, 1, 0, 2, 3),
        "Platinum": (200.0, 1, 0, 0, 3),
        None: (0.0, 0, 0, 1, 3),
    }


def test_filter_propagates_only_to_descendant_tables(spark, programme):
    names = [
        "line_items_revenue",
        "total_revenue",
        "total_stores",
        "total_members",
        "coupons_issued",
    ]
    filters = {"stores": "region = 'East'", "sku_reference": "brand = 'Acme'"}
    result_df = measure_query(spark, programme, measures=names, by=[], where=filters)
    assert to_sorted_tuples(result_df) == [(100.0, 150.0, 1, 5, 4)]


def test_filtered_query_matches_query_on_prefiltered_tables(spark, awkward_dir):
    tables = FolderTables(spark, awkward_dir)
    group_cols = [
        "sku_reference.category",
        "stores.region",
        "member_transactions.channel",
    ]
    filters = {
        "loyalty_members": "opt_in_email",
        "sku_reference": "NOT is_skip_sku",
        "member_transactions": "total > 0",
        "csr": "is_active",
    }
    filtered = measure_query(spark, tables, by=group_cols, where=filters).toArrow()
    assert filtered.num_rows > 10
    assert_same_rows(
        filtered, measure_query(spark, tables.sliced(filters), by=group_cols)
    )


def test_custom_measures_grouped_by_derived_column(spark, programme):
    online_revenue = money_sum_of("member_transactions", "total", "channel = 'online'")
    measures = {
        "online_share": derive_measure(
            ratio, online_revenue, standard_measures()["total_revenue"]
        ),
        "stores_used": distinct_count("member_transactions", "store_id"),
        "shoppers": "unique_transacting_members",
        "big_lines": count_of("transaction_items", "line_total > 60"),
    }
    result_df = measure_query(
        spark, programme, measures=measures, by=["member_transactions.year"]
    )
    assert to_sorted_tuples(result_df) == [(2025, 0.0, 2, 3, 1), (2026, 1.0, 1, 1, 1)]


def test_additive_measure_subtotals_sum_to_grand_total(spark, awkward_dir):
    names = [
        "total_members",
        "total_transactions",
        "total_units_sold",
        "coupons_issued",
    ]
    result_df = hierarchy_rollup(spark, awkward_dir, hierarchy="tier", measures=names)
    grand_totals, tier_totals = to_sorted_tuples(result_df.groupBy("level").sum(*names))
    assert grand_totals[1:] == tier_totals[1:]


def test_derived_columns(programme):
    tables = with_derived_columns(programme, day("2026-04-01"))
    members_df = tables["loyalty_members"]
    actual = collect_by_key(
        members_df, "member_id", "tenure_months", "days_since_last_purchase"
    )
    assert (actual[1], actual[2], actual[4]) == ((4, 10), (0, 180), (None, None))
    outstanding = collect_by_key(tables["coupons"], "coupon_id", "is_outstanding")
    assert outstanding == {1: False, 2: False, 3: True, 4: False}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ({"measures": ["profit"]}, "unknown measures"),
        ({"by": ["tier"]}, "table.column"),
        ({"by": ["csr.is_active", "coupon_rules.is_active"]}, "same column name"),
        ({"measures": ["total_stores"]}, "can be grouped"),
        ({"where": {"shops": "true"}}, "unknown tables"),
    ],
)
def test_measure_query_rejects_invalid_arguments(
    spark, programme, arguments, complaint
):
    with pytest.raises(ValueError, match=complaint):
        measure_query(spark, programme, **arguments)
