"""Catalogue of stored business questions and their SQL queries.

``:name`` marks a named parameter; every query may use ``:as_of``. Rankings break ties by the row's
key so that results are deterministic.
"""

from collections.abc import Mapping
from typing import NamedTuple

from punchcard.programme import CHURN_DAYS


class Question(NamedTuple):
    """A business question's title, SQL query and default parameter values."""

    title: str
    sql: str
    defaults: Mapping[str, object] = {}


def _money_sum_sql(amount: str) -> str:
    """Return SQL that sums an amount in integer cents to avoid floating-point error."""
    return f"sum(CAST(rint({amount} * 100) AS BIGINT)) / 100"


def _money_mean_sql(amount: str) -> str:
    return f"{_money_sum_sql(amount)} / nullif(count({amount}), 0)"


_ROW_PERCENT_SQL = "1e2 * count(*) / sum(count(*)) OVER ()"

QUESTIONS = {
    "active_members_in_tier": Question(
        "Number of active members in a tier",
        """SELECT count(*) AS member_count FROM v_member_summary
           WHERE member_status = 'active' AND tier = :tier""",
        {"tier": "Gold"},
    ),
    "tier_breakdown": Question(
        "Active members per tier",
        f"""SELECT tier, count(*) AS member_count, round({_ROW_PERCENT_SQL}, 1) AS pct
            FROM v_member_summary WHERE member_status = 'active'
            GROUP BY tier ORDER BY member_count DESC, tier""",
    ),
    "top_members_by_spend": Question(
        "Active members who have spent the most",
        """SELECT member_id, full_name, tier, total_spend, total_transactions,
                  current_points_balance
           FROM v_member_summary WHERE member_status = 'active'
           ORDER BY total_spend DESC NULLS LAST, member_id LIMIT :n""",
        {"n": 20},
    ),
    "new_members_by_source": Question(
        "Recent enrolments per source",
        f"""SELECT enrollment_source, count(*) AS new_members, {_ROW_PERCENT_SQL} AS pct
            FROM v_member_summary WHERE enrollment_date >= add_months(:as_of, -:months)
            GROUP BY enrollment_source""",
        {"months": 1},
    ),
    "opt_in_percentages": Question(
        "Share of active members who accept email and SMS",
        """SELECT 1e2 * count(*) FILTER (WHERE opt_in_email) / nullif(count(*), 0)
                      AS email_opt_in_pct,
                  1e2 * count(*) FILTER (WHERE opt_in_sms) / nullif(count(*), 0) AS sms_opt_in_pct
           FROM v_member_summary WHERE member_status = 'active'""",
    ),
    "revenue_this_year": Question(
        "Purchases of the calendar year",
        f"""SELECT {_money_sum_sql("total")} AS total_revenue, count(*) AS transaction_count,
                   {_money_mean_sql("total")} AS avg_transaction
            FROM v_transaction_history
            WHERE transaction_type = 'purchase'
              AND transaction_date >= make_date(year(:as_of), 1, 1)
              AND transaction_date < make_date(year(:as_of) + 1, 1, 1)""",
    ),
    "channel_comparison": Question(
        "Purchases per sales channel",
        f"""SELECT channel, count(*) AS transactions, {_money_sum_sql("total")} AS revenue,
                   {_money_mean_sql("total")} AS avg_order_value
            FROM v_transaction_history WHERE transaction_type = 'purchase'
            GROUP BY ALL ORDER BY revenue DESC, channel""",
    ),
    "recent_monthly_revenue": Question(
        "Purchases in each recent month",
        f"""SELECT date_format(transaction_date, 'yyyy-MM') AS month,
                   {_money_sum_sql("total")} AS revenue, count(*) AS transactions
            FROM v_transaction_history
            WHERE transaction_type = 'purchase' AND transaction_date >= add_months(:as_of, -:months)
            GROUP BY ALL ORDER BY month""",
        {"months": 12},
    ),
    "top_stores_by_revenue": Question(
        "Stores with the most revenue",
        """SELECT store_id, store_name, city, state, region, total_revenue, purchase_count,
                  unique_members
           FROM v_store_performance ORDER BY total_revenue DESC, store_id LIMIT :n""",
        {"n": 10},
    ),
    "top_stores_by_return_rate": Question(
        "Busy stores with the most returns per purchase",
        """SELECT store_id, store_name, city, state, purchase_count, return_count,
                  coalesce(1e2 * return_count / nullif(purchase_count, 0), 0) AS return_rate_pct
           FROM v_store_performance WHERE total_transactions >= :min_transactions
           ORDER BY return_rate_pct DESC, store_id LIMIT :n""",
        {"n": 15, "min_transactions": 20},
    ),
    "region_activity": Question(
        "Store figures added up per region, counting a member once per store",
        f"""SELECT region, count(*) AS store_count, {_money_sum_sql("total_revenue")} AS total_revenue,
                   sum(unique_members) AS total_members, avg(avg_transaction_value) AS avg_txn_value
            FROM v_store_performance GROUP BY region ORDER BY total_revenue DESC, region""",
    ),
    "category_sales": Question(
        "Units and revenue per product category",
        f"""SELECT category, sum(units_sold) AS total_units,
                   {_money_sum_sql("total_revenue")} AS total_revenue, count(*) AS product_count
            FROM v_product_popularity GROUP BY category ORDER BY total_revenue DESC, category""",
    ),
    "top_brands": Question(
        "Brands with the most revenue",
        f"""SELECT brand, sum(units_sold) AS total_units,
                   {_money_sum_sql("total_revenue")} AS total_revenue, count(*) AS sku_count
            FROM v_product_popularity GROUP BY brand
            ORDER BY total_revenue DESC, brand NULLS LAST LIMIT :n""",
        {"n": 10},
    ),
    "top_products_by_return_rate": Question(
        "Well-sold products that come back most often",
        """SELECT sku, product_name, brand, category, units_sold, units_returned, return_rate_pct
           FROM v_product_popularity WHERE units_sold >= :min_units
           ORDER BY return_rate_pct DESC, sku LIMIT :n""",
        {"n": 15, "min_units": 50},
    ),
    "points_last_quarter": Question(
        "Points moved lately per entry type",
        """SELECT activity_type, sum(abs(CAST(points_amount AS BIGINT))) AS total_points,
                  count(*) AS activity_count
           FROM v_points_activity WHERE activity_date >= add_months(:as_of, -:months)
           GROUP BY ALL ORDER BY total_points DESC, activity_type""",
        {"months": 3},
    ),
    "points_trend_by_tier": Question(
        "Points earned per month in some tiers",
        """SELECT date_format(activity_date, 'yyyy-MM') AS month, member_tier,
                  sum(points_amount) AS points_earned
           FROM v_points_activity
           WHERE activity_type = 'earn' AND array_contains(split(:tiers, ','), member_tier)
           GROUP BY ALL ORDER BY month, member_tier""",
        {"tiers": "Gold,Platinum"},
    ),
    "top_members_by_points": Question(
        "Active members with the largest points balance",
        """SELECT member_id, full_name, tier, points_balance, total_points_earned,
                  total_points_redeemed, last_purchase_date
           FROM v_member_engagement WHERE member_status = 'active'
           ORDER BY points_balance DESC, member_id LIMIT :n""",
        {"n": 20},
    ),
    "most_engaged_members": Question(
        "The biggest spenders among a tier's active members",
        """SELECT member_id, full_name, transaction_count, total_spend, points_balance,
                  coupons_redeemed, days_since_last_purchase
           FROM v_member_engagement WHERE member_status = 'active' AND tier = :tier
           ORDER BY total_spend DESC NULLS LAST, member_id LIMIT :n""",
        {"n": 20, "tier": "Platinum"},
    ),
    "members_at_risk": Question(
        "Active members who have stayed away too long",
        """SELECT member_id, full_name, tier, total_spend, last_purchase_date,
                  days_since_last_purchase, points_balance
           FROM v_member_engagement
           WHERE member_status = 'active' AND days_since_last_purchase > :idle_days
           ORDER BY total_spend DESC NULLS LAST, member_id""",
        {"idle_days": CHURN_DAYS},
    ),
    "spend_by_tier": Question(
        "Mean spend, transactions and points of each tier's active members",
        f"""SELECT tier, count(*) AS members, {_money_mean_sql("total_spend")} AS avg_lifetime_spend,
                   avg(transaction_count) AS avg_transactions, avg(points_balance) AS avg_points
            FROM v_member_engagement WHERE member_status = 'active'
            GROUP BY ALL ORDER BY avg_lifetime_spend DESC, tier""",
    ),
    "redemption_by_rule": Question(
        "Redemption rate of each rule that has coupons",
        """SELECT rule_id, rule_name, total_issued, total_redeemed, redemption_rate_pct,
                  revenue_from_redeemed_transactions
           FROM v_campaign_effectiveness WHERE total_issued >= :min_issued
           ORDER BY redemption_rate_pct DESC, rule_id""",
        {"min_issued": 1},
    ),
    "top_rules_by_revenue": Question(
        "Rules whose redemptions brought the most revenue",
        """SELECT rule_id, rule_name, discount_type, total_redeemed,
                  revenue_from_redeemed_transactions, avg_transaction_value_at_redemption
           FROM v_campaign_effectiveness
           ORDER BY revenue_from_redeemed_transactions DESC, rule_id LIMIT :n""",
        {"n": 10},
    ),
    "tier_targeted_rules": Question(
        "Redemption rate of each rule that targets a tier",
        """SELECT rule_id, rule_name, target_tier, total_issued, total_redeemed,
                  redemption_rate_pct, revenue_from_redeemed_transactions
           FROM v_campaign_effectiveness WHERE target_tier IS NOT NULL
           ORDER BY redemption_rate_pct DESC, rule_id""",
    ),
    "outstanding_coupon_value": Question(
        "Unused coupons that have not expired",
        """SELECT count(*) AS outstanding_coupons, sum(discount_value) AS total_potential_discount
           FROM v_coupon_activity WHERE status = 'issued' AND expiry_date >= :as_of""",
    ),
    "recent_csr_actions": Question(
        "Recent service activities per representative and type",
        """SELECT csr_name, csr_department, activity_type, count(*) AS action_count
           FROM v_audit_trail WHERE activity_date >= add_months(:as_of, -:months)
           GROUP BY ALL ORDER BY action_count DESC, csr_name, csr_department, activity_type""",
        {"months": 1},
    ),
}
