"""The programme's standard measures, derived columns and hierarchies. Rates are fractions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_format,
    datediff,
    max_by,
    struct,
    year,
)

from punchcard.functions.arithmetic import only, ratio
from punchcard.functions.codes import has_status, is_purchase
from punchcard.functions.dates import days_since, month_boundaries_since, period_start
from punchcard.functions.money import mean_from_cents, to_cents
from punchcard.functions.text import full_name
from punchcard.measures.model import (
    Aggregate,
    Field,
    Measure,
    count_of,
    derive_measure,
    distinct_count,
    mean_of,
    money_sum_of,
    sum_of,
)
from punchcard.programme import AS_OF, CHURN_DAYS, POINT_VALUE
from punchcard.sources.tables import Tables

MEMBERS = "loyalty_members"
SALES = "member_transactions"
LINES = "transaction_items"
LEDGER = "member_points"
SERVICE = "csr_activities"
PRODUCTS = "sku_reference"

# The grouping field added at each hierarchy level, from coarsest to finest.
HIERARCHIES = {
    "geography": {
        "region": "stores.region",
        "state": "stores.state",
        "city": "stores.city",
        "store": "stores.store_id",
    },
    "product": {
        "category": "sku_reference.category",
        "subcategory": "sku_reference.subcategory",
        "brand": "sku_reference.brand",
        "sku": "sku_reference.sku",
    },
    "time": {
        "year": "member_transactions.year",
        "quarter": "member_transactions.quarter",
        "month": "member_transactions.month",
        "day": "member_transactions.transaction_date",
    },
    "tier": {"tier": "loyalty_members.tier"},
    "department": {"department": "csr.department"},
}


def standard_measures(
    as_of: date = AS_OF,
    *,
    churn_days: int = CHURN_DAYS,
    point_value: float = POINT_VALUE,
) -> dict[str, Measure]:
    """Return all standard measures by name. "This month" is the calendar month of ``as_of``."""
    return {
        **_membership_measures(as_of, churn_days),
        **_sales_measures(),
        **_product_measures(),
        **_coupon_measures(),
        **_points_measures(point_value),
        **_service_measures(as_of),
    }


def with_derived_columns(tables: Tables, as_of: date = AS_OF) -> Tables:
    """Add derived columns for grouping and filtering. Unused columns are never computed."""
    recency_df = (
        tables[SALES]
        .groupBy("member_id")
        .agg(
            days_since(F.max("transaction_date"), as_of).alias(
                "days_since_last_purchase"
            )
        )
    )
    member_cols = {
        "full_name": full_name(),
        "tenure_months": month_boundaries_since("enrollment_date", as_of),
    }
    sales_cols = {
        "year": year("transaction_date"),
        "quarter": period_start("transaction_date", "quarter"),
        "month": period_start("transaction_date", "month"),
        "year_month": date_format("transaction_date", "yyyy-MM"),
    }
    coupon_cols = {
        "days_to_redemption": datediff("redeemed_date", "issued_date"),
        "is_outstanding": (
            has_status("issued") & (col("expiry_date") >= as_of)
        ).eqNullSafe(True),
    }
    return tables.replacing(
        loyalty_members=tables[MEMBERS]
        .withColumns(member_cols)
        .join(recency_df, "member_id", "left"),
        member_transactions=tables[SALES].withColumns(sales_cols),
        coupons=tables["coupons"].withColumns(coupon_cols),
    )


def _in_month_sql(column: str, as_of: date) -> str:
    return f"trunc({column}, 'month') = DATE'{as_of.replace(day=1)}'"


def _membership_measures(as_of: date, churn_days: int) -> dict[str, Measure]:
    member_key = Field(MEMBERS, "member_id")
    member_count = count_of(MEMBERS)
    # Members with no transactions have no last transaction date and are not counted as at risk.
    at_risk_count = Aggregate(
        SALES,
        lambda: col("transaction_date"),
        F.max,
        per=member_key,
        across=lambda last_txn_date: count_if(
            days_since(last_txn_date, as_of) > churn_days
        ),
    )
    mean_spend = Aggregate(
        SALES,
        lambda: only(to_cents("total"), is_purchase()),
        per=member_key,
        across=mean_from_cents,
    )
    return {
        "total_members": member_count,
        "active_members": count_of(MEMBERS, "member_status = 'active'"),
        "new_members_this_month": count_of(
            MEMBERS, _in_month_sql("enrollment_date", as_of)
        ),
        "churn_risk_members": Measure((at_risk_count,)),
        "email_opt_in_rate": derive_measure(
            ratio, count_of(MEMBERS, "opt_in_email"), member_count
        ),
        "sms_opt_in_rate": derive_measure(
            ratio, count_of(MEMBERS, "opt_in_sms"), member_count
        ),
        "avg_lifetime_spend": Measure((mean_spend,), _identity),
    }


def _sales_measures() -> dict[str, Measure]:
    revenue = money_sum_of(SALES, "total", "transaction_type = 'purchase'")
    purchase_count = count_of(SALES, "transaction_type = 'purchase'")
    return_count = count_of(SALES, "transaction_type = 'return'")
    store_count = count_of("stores")
    return {
        "total_revenue": revenue,
        "total_transactions": count_of(SALES),
        # Includes returns, whose negative totals lower the average.
        "avg_transaction_value": mean_of(SALES, "total", money=True),
        "purchase_count": purchase_count,
        "return_count": return_count,
        "return_rate": derive_measure(ratio, return_count, purchase_count),
        "avg_items_per_transaction": mean_of(SALES, "item_count"),
        "unique_transacting_members": distinct_count(SALES, "member_id"),
        "total_stores": store_count,
        # The denominator includes stores with no sales and ignores member and date filters.
        "revenue_per_store": derive_measure(ratio, revenue, store_count),
    }


def _product_measures() -> dict[str, Measure]:
    is_bonus_eligible = f"{PRODUCTS}.is_bonus_eligible"
    return {
        "total_line_items": count_of(LINES),
        "line_items_revenue": money_sum_of(LINES, "line_total", "NOT is_return"),
        "net_line_revenue": money_sum_of(LINES, "line_total"),
        "bonus_eligible_revenue": money_sum_of(
            LINES, "line_total", "NOT is_return", is_bonus_eligible
        ),
        "avg_line_item_value": mean_of(LINES, "line_total", money=True),
        "total_units_sold": sum_of(LINES, "quantity", "NOT is_return"),
        "total_units_moved": sum_of(LINES, "quantity"),
        "unique_skus_sold": distinct_count(LINES, "sku"),
        "unique_products_in_catalog": count_of(PRODUCTS),
        "avg_product_price": mean_of(PRODUCTS, "unit_price", money=True),
        "bonus_eligible_products": count_of(PRODUCTS, "is_bonus_eligible"),
    }


def _coupon_measures() -> dict[str, Measure]:
    issued_count = count_of("coupons")
    redeemed_count = count_of("coupons", "status = 'redeemed'")
    return {
        "coupons_issued": issued_count,
        "coupons_redeemed": redeemed_count,
        "coupons_expired": count_of("coupons", "status = 'expired'"),
        "coupons_voided": count_of("coupons", "status = 'voided'"),
        # Based on status only, even if the expiry date has passed.
        "outstanding_coupons": count_of("coupons", "status = 'issued'"),
        "coupon_redemption_rate": derive_measure(ratio, redeemed_count, issued_count),
        # Averaged over coupon rules, mixing percentage and fixed-amount discounts.
        "avg_discount_value": mean_of("coupon_rules", "discount_value"),
    }


def _points_measures(point_value: float) -> dict[str, Measure]:
    member_key = Field(LEDGER, "member_id")

    def aggregate_latest_balances(agg_func: Callable[[Column], Column]) -> Aggregate:
        return Aggregate(
            LEDGER,
            lambda: struct("point_id", "balance_after"),
            _latest_entry,
            per=member_key,
            across=lambda entry: agg_func(entry["balance_after"]),
        )

    total_balance = Measure((aggregate_latest_balances(F.sum),))
    mean_peak_balance = Aggregate(
        LEDGER, lambda: col("balance_after"), F.max, per=member_key, across=avg
    )
    redeemed_points = sum_of(LEDGER, "points_amount", "activity_type = 'redeem'")
    return {
        "total_current_points_balance": total_balance,
        # Averages each member's all-time peak balance; the next measure uses their latest balance.
        "avg_points_balance": Measure((mean_peak_balance,), _identity),
        "avg_latest_points_balance": Measure(
            (aggregate_latest_balances(avg),), _identity
        ),
        "points_liability": derive_measure(
            lambda points: points * point_value, total_balance
        ),
        # Filtered by activity type: earned points exclude bonuses, redeemed points exclude expiries.
        "points_earned": sum_of(LEDGER, "points_amount", "activity_type = 'earn'"),
        "points_redeemed": derive_measure(F.abs, redeemed_points),
    }


def _service_measures(as_of: date) -> dict[str, Measure]:
    interaction_count = count_of(SERVICE)
    active_agent_count = count_of("csr", "is_active")
    return {
        "total_csr_interactions": interaction_count,
        "active_csr_agents": active_agent_count,
        # The numerator includes activities handled by agents who are no longer active.
        "avg_activities_per_csr": derive_measure(
            ratio, interaction_count, active_agent_count
        ),
        "csr_activities_this_month": count_of(
            SERVICE, _in_month_sql("activity_date", as_of)
        ),
    }


def _latest_entry(entry: Column) -> Column:
    # Two numeric aggregates allow hash aggregation; max() on the struct would force a sort.
    return struct(
        F.max(entry["point_id"]).alias("point_id"),
        max_by(entry["balance_after"], entry["point_id"]).alias("balance_after"),
    )


def _identity(value: Column) -> Column:
    return value
