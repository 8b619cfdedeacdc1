import pytest

from punchcard.operators.conform import SchemaError
from punchcard.views import activity, members, performance
from punchcard.views.publish import publish_views, verify_views
from tests.support import collect_by_key, day, to_sorted_tuples


def test_spend_is_zero_with_only_returns_and_null_without_transactions(
    spark, programme
):
    summary = collect_by_key(members.member_summary(spark, programme), "member_id")
    assert [summary[n]["total_spend"] for n in range(1, 6)] == [
        100.0,
        50.0,
        200.0,
        None,
        0.0,
    ]
    assert summary[4]["full_name"] is None
    assert summary[1]["last_purchase_date"] == day("2026-03-22")
    columns = (
        "current_points_balance",
        "lifetime_points_earned",
        "lifetime_points_redeemed",
    )
    assert [summary[1][name] for name in columns] == [20, 230, 210]


def test_engagement_defaults_and_channel_ties(spark, programme):
    engagement_df = members.member_engagement(spark, programme)
    columns = ("days_since_last_purchase", "points_earn_rate", "preferred_channel")
    assert collect_by_key(engagement_df, "member_id", *columns) == {
        1: (10, 2.3, "in-store"),
        2: (180, None, "mobile"),
        3: (181, None, "in-store"),
        4: (999_999, 0.0, None),
        5: (455, 0.0, "in-store"),
    }


def test_balance_definitions_differ_for_late_arriving_entries(spark, programme):
    balances_df = members.member_balance_comparison(spark, programme).where(
        "member_id <= 2"
    )
    assert to_sorted_tuples(balances_df) == [
        (1, "Gold", 0, 70, 20, True),
        (2, "Bronze", None, None, 0, False),
    ]


def test_store_without_transactions_has_zero_counts_and_null_average(spark, programme):
    columns = (
        "total_transactions",
        "total_revenue",
        "avg_transaction_value",
        "unique_members",
    )
    stores = collect_by_key(
        performance.store_performance(spark, programme), "store_id", *columns
    )
    assert stores == {
        10: (3, 150.0, 75.0, 2),
        11: (2, 200.0, 200.0, 2),
        12: (0, 0.0, None, 0),
    }


def test_coupon_views_include_anonymous_coupons_and_redemptions_on_returns(
    spark, programme
):
    assert activity.coupon_activity(spark, programme).count() == 4
    columns = (
        "revenue_from_redeemed_transactions",
        "avg_transaction_value_at_redemption",
    )
    rules = collect_by_key(
        performance.campaign_effectiveness(spark, programme), "rule_id", *columns
    )
    assert rules == {1: (60.0, 30.0), 2: (0.0, None), 3: (0.0, None)}


def test_published_views_can_be_queried_and_replaced(spark, programme):
    query = "SELECT sum(total_revenue) FROM v_store_performance"
    publish_views(spark, programme, materialised=["v_store_performance"])
    assert spark.sql(query).first()[0] == 350.0
    publish_views(spark, programme.sliced({"stores": "region = 'East'"}))
    assert spark.sql(query).first()[0] == 150.0


def test_verify_views_reports_schema_drift_and_missing_views(spark, programme):
    publish_views(spark, programme)
    activity.audit_trail(spark, programme).drop("details").createOrReplaceTempView(
        "v_audit_trail"
    )
    with pytest.raises(SchemaError, match=r"v_audit_trail lacks \['details:string'\]"):
        verify_views(spark)
    spark.catalog.dropTempView("v_points_activity")
    with pytest.raises(SchemaError, match="missing: v_points_activity"):
        verify_views(spark)
