"""Ad hoc measure queries, hierarchy rollups and standard reports for each business area."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchcard.functions.dates import in_year
from punchcard.measures.catalog import (
    HIERARCHIES,
    standard_measures,
    with_derived_columns,
)
from punchcard.measures.model import Field, Measure, evaluate
from punchcard.operators.relational import rollup_levels
from punchcard.programme import AS_OF
from punchcard.sources.tables import Filters, Source, open_tables

# Standard measure names, or a mapping from output names to standard names or custom measures.
MeasureSelection = Sequence[str] | Mapping[str, str | Measure]


def measure_query(
    spark: SparkSession,
    source: Source,
    *,
    measures: MeasureSelection | None = None,
    by: Sequence[str] | Mapping[str, str] = ("loyalty_members.tier",),
    where: Filters | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Evaluate measures with the given grouping and filters (default: all standard ones by tier).

    Group-by fields and filters may also use derived columns, such as ``member_transactions.month``.
    """
    tables = with_derived_columns(open_tables(spark, source), as_of)
    return evaluate(tables, _resolve_measures(measures, as_of), by, where)


def hierarchy_rollup(
    spark: SparkSession,
    source: Source,
    *,
    hierarchy: str,
    measures: MeasureSelection,
    where: Filters | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Roll up measures to every hierarchy level and a grand total, with exact distinct counts."""
    tables = open_tables(spark, source)
    if hierarchy == "time":
        tables = with_derived_columns(tables, as_of)
    fields = HIERARCHIES[hierarchy]
    levels = rollup_levels(
        **{level: Field.named(name).column for level, name in fields.items()}
    )
    return evaluate(
        tables, _resolve_measures(measures, as_of), list(fields.values()), where, levels
    )


def membership_measures(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Report member counts, churn risk, opt-in rates and lifetime spend per tier and overall."""
    measures = [
        "total_members",
        "active_members",
        "new_members_this_month",
        "churn_risk_members",
        "email_opt_in_rate",
        "sms_opt_in_rate",
        "avg_lifetime_spend",
    ]
    return hierarchy_rollup(
        spark, source, hierarchy="tier", measures=measures, as_of=as_of
    )


def geography_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales measures by region, state, city and store.

    Transactions with an unknown store form one group with null in every hierarchy column.
    """
    measures = {
        "total_stores": "total_stores",
        "total_transactions": "total_transactions",
        "purchase_count": "purchase_count",
        "return_count": "return_count",
        "total_revenue": "total_revenue",
        "avg_transaction_value": "avg_transaction_value",
        "avg_items": "avg_items_per_transaction",
        "unique_members": "unique_transacting_members",
        "return_rate": "return_rate",
        "revenue_per_store": "revenue_per_store",
    }
    return hierarchy_rollup(spark, source, hierarchy="geography", measures=measures)


def calendar_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales measures by year, quarter, month and day."""
    measures = [
        "total_transactions",
        "total_revenue",
        "return_rate",
        "unique_transacting_members",
    ]
    return hierarchy_rollup(spark, source, hierarchy="time", measures=measures)


def product_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up catalogue and line item measures by category, subcategory, brand and product.

    Line items with an unknown product form one group with null in every hierarchy column.
    """
    measures = {
        "catalog_products": "unique_products_in_catalog",
        "bonus_products": "bonus_eligible_products",
        "avg_list_price": "avg_product_price",
        "line_items": "total_line_items",
        "net_revenue": "net_line_revenue",
        "avg_line_value": "avg_line_item_value",
        "units_moved": "total_units_moved",
        "unique_skus_sold": "unique_skus_sold",
        "units_sold": "total_units_sold",
        "line_revenue": "line_items_revenue",
        "bonus_revenue": "bonus_eligible_revenue",
    }
    return hierarchy_rollup(spark, source, hierarchy="product", measures=measures)


def points_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Report points balances, liability, and points earned and redeemed per tier and overall."""
    measures = {
        "current_balance": "total_current_points_balance",
        "points_liability": "points_liability",
        "avg_peak_balance": "avg_points_balance",
        "points_earned": "points_earned",
        "points_redeemed": "points_redeemed",
    }
    return hierarchy_rollup(spark, source, hierarchy="tier", measures=measures)


def service_measures(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Report customer service volume and staffing per department and overall."""
    measures = {
        "interactions": "total_csr_interactions",
        "interactions_this_month": "csr_activities_this_month",
        "active_agents": "active_csr_agents",
        "activities_per_agent": "avg_activities_per_csr",
    }
    return hierarchy_rollup(
        spark, source, hierarchy="department", measures=measures, as_of=as_of
    )


def cross_fact_measures(
    spark: SparkSession, source: Source, *, year: int = AS_OF.year - 1
) -> DataFrame:
    """Report one year's sales by tier and region, with member, coupon, points and service totals.

    The year and region apply only to transactions and their line items. The other totals depend
    only on tier and repeat across regions; the store count repeats across tiers.
    """
    measures = {
        "total_transactions": "total_transactions",
        "total_revenue": "total_revenue",
        "line_revenue": "line_items_revenue",
        "total_members": "total_members",
        "coupons_issued": "coupons_issued",
        "points_earned": "points_earned",
        "csr_interactions": "total_csr_interactions",
        "total_stores": "total_stores",
        "revenue_per_store": "revenue_per_store",
    }
    return evaluate(
        open_tables(spark, source),
        _resolve_measures(measures, AS_OF),
        by=["loyalty_members.tier", "stores.region"],
        where={"member_transactions": in_year("transaction_date", year)},
    )


def _resolve_measures(
    selection: MeasureSelection | None, as_of: date
) -> dict[str, Measure]:
    catalog = standard_measures(as_of)
    if selection is None:
        return catalog
    by_alias = (
        selection
        if isinstance(selection, Mapping)
        else {name: name for name in selection}
    )
    if unknown := [
        m for m in by_alias.values() if isinstance(m, str) and m not in catalog
    ]:
        raise ValueError(f"unknown measures: {unknown}")
    return {
        name: catalog[m] if isinstance(m, str) else m for name, m in by_alias.items()
    }
