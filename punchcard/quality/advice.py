"""Likely causes and remediation steps for data quality warnings and failures."""

from typing import NamedTuple


class Advice(NamedTuple):
    """The likely cause of a check warning or failure, and the suggested fix."""

    likely_cause: str
    remedy: str


DEFAULT_ADVICE = Advice(
    "No cause is on record for this check.",
    "Compare its profile with that of the last good load, and add what you find to the advice.",
)

ADVICE = {
    "row_counts": Advice(
        "An extract is missing, stopped early or ran twice, or the business outgrew the range.",
        "Reconcile the listed tables with the source; if they agree, update the expected ranges.",
    ),
    "date_range": Advice(
        "The extract was filtered by date, or its oldest or newest files are missing.",
        "Extract the transactions again without a date filter.",
    ),
    "foreign_keys": Advice(
        "Parent and child tables were extracted at different times, or keys were miswritten.",
        "Load all tables from one snapshot, then send the remaining orphan keys to the source.",
    ),
    "null_rates": Advice(
        "A source column was renamed or retyped, so its values no longer arrive.",
        "Check the column mapping of the listed columns against the source.",
    ),
    "tier_split": Advice(
        "Tier names arrive in other spellings, or requalification has not run.",
        "Normalise the tier codes, then compare stored and qualified tiers.",
    ),
    "channel_mix": Advice(
        "Till feeds are missing, or the in-store code has changed.",
        "Compare the channel mix per store, and normalise the channel codes.",
    ),
    "return_rate": Advice(
        "Returns are left out of the extract, or are coded as something else.",
        "List the raw transaction types and map those that mean a return.",
    ),
    "coupon_status": Advice(
        "A bulk update set most coupons to one status.",
        "Look for the month of issue in which the coupon funnel breaks.",
    ),
    "category_concentration": Advice(
        "Tills record a default category, or categories were merged or split.",
        "Compare the lines' categories with the catalogue's.",
    ),
    "category_return_variance": Advice(
        "The return flag is not set per line.",
        "Check that the lines' flags agree with their transactions' types.",
    ),
    "regional_variance": Advice(
        "Stores have no region or all the same one, or store ids were reassigned.",
        "Reload the store list and check its regions.",
    ),
    "store_return_outliers": Advice(
        "Returns are not booked to the store that took them, or too few stores are busy.",
        "Check the store ids on returns, or lower the minimum number of transactions.",
    ),
    "campaign_variance": Advice(
        "Rules have lost their campaign names, or redemptions are not arriving.",
        "Check the campaign of each rule and the latest redemption date.",
    ),
    "discount_types": Advice(
        "Coupons of only one system were loaded.",
        "Count coupons per source system and load the missing ones.",
    ),
    "csr_departments": Advice(
        "Representatives have no department, or only one team's log was loaded.",
        "Reload the representatives and check which of them have activities.",
    ),
    "tier_spend": Advice(
        "Stored tiers are out of date, or one very large account sits in a low tier.",
        "Requalify the tiers and look at the top spenders.",
    ),
    "tier_frequency": Advice(
        "Transactions are credited to the wrong members, or stored tiers are out of date.",
        "Check the member ids on transactions, then requalify the tiers.",
    ),
    "tier_opt_in": Advice(
        "Consent flags were reset or defaulted in the load.",
        "Compare the opt-in counts with the consent system.",
    ),
    "tier_redemption": Advice(
        "Coupons have lost their holders, or targeting is not applied.",
        "Check the share of anonymous coupons and the rules' target tiers.",
    ),
    "seasonality": Advice(
        "Transactions carry the date of loading, or history covers too few months.",
        "Check which source column fills the transaction date.",
    ),
    "churn_candidates": Advice(
        "Idle members are left out of the extract, or the as-of date is too early.",
        "Extract members of any activity, and set the as-of date to the snapshot's last day.",
    ),
    "member_recency": Advice(
        "Recent transactions are missing, or the as-of date is later than the snapshot.",
        "Check the replication lag and the as-of date.",
    ),
    "enrollment_timing": Advice(
        "A migration overwrote enrolment dates, or a tier has no members.",
        "Look for a spike in monthly enrolments and restore those dates from the source.",
    ),
}
