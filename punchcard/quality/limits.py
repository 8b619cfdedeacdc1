"""Data quality thresholds. Pass a custom ``Limits`` to adapt the checks to another dataset."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from punchcard.programme import CHURN_DAYS
from punchcard.sources.schemas import ForeignKey

# Expected (min, max) row count for each table.
ROW_RANGES = {
    "stores": (400, 600),
    "sku_reference": (1_500, 6_000),
    "coupon_rules": (50, 200),
    "csr": (100, 600),
    "loyalty_members": (40_000, 60_000),
    "member_transactions": (400_000, 600_000),
    "transaction_items": (100_000, 2_000_000),
    "member_points": (80_000, 600_000),
    "coupons": (150_000, 250_000),
    "csr_activities": (8_000, 60_000),
}

# The columns that reports depend on and that should almost never be null.
KEY_COLUMNS = {
    "loyalty_members": ("member_id", "tier", "member_status", "enrollment_date"),
    "member_transactions": (
        "transaction_id",
        "member_id",
        "store_id",
        "transaction_date",
        "total",
    ),
    "transaction_items": ("item_id", "transaction_id", "sku", "line_total"),
    "member_points": ("point_id", "member_id", "activity_type", "points_amount"),
    "coupons": ("coupon_id", "status"),
    "csr_activities": ("activity_id", "csr_id", "member_id", "activity_type"),
}

# Nullable because coupons can be anonymous. A null in any other foreign key counts as an orphan.
COUPON_MEMBER_LINK = ForeignKey("coupons", "member_id", "loyalty_members")

# Foreign keys that must have no orphan rows.
CHECKED_LINKS = (
    ForeignKey("member_transactions", "member_id", "loyalty_members"),
    ForeignKey("member_transactions", "store_id", "stores"),
    ForeignKey("transaction_items", "transaction_id", "member_transactions"),
    ForeignKey("transaction_items", "sku", "sku_reference"),
    COUPON_MEMBER_LINK,
    ForeignKey("csr_activities", "csr_id", "csr"),
    ForeignKey("csr_activities", "member_id", "loyalty_members"),
)


@dataclass(frozen=True)
class Limits:
    """Thresholds for the checks. Shares are in percent and spreads in percentage points."""

    row_ranges: Mapping[str, tuple[int, int]] = field(default_factory=ROW_RANGES.copy)
    first_date_by: date = date(2023, 3, 1)
    last_date_from: date = date(2025, 12, 1)
    links: Sequence[ForeignKey] = CHECKED_LINKS
    optional_links: Sequence[ForeignKey] = (COUPON_MEMBER_LINK,)
    key_columns: Mapping[str, Sequence[str]] = field(default_factory=KEY_COLUMNS.copy)
    max_null_share: float = 0.1

    tier_share: tuple[float, float] = (2, 75)
    return_share: tuple[float, float] = (1, 20)
    max_coupon_status_share: float = 80
    top_three_category_share: tuple[float, float] = (30, 85)
    min_category_spread: float = 3
    min_category_return_spread: float = 1
    min_regional_variance: float = 5
    min_store_transactions: int = 50
    min_store_outlier_multiple: float = 1.3
    min_campaign_spread: float = 5
    min_discount_types: int = 2
    min_departments: int = 3

    min_frequency_multiple: float = 1.5
    min_tier_redemption_spread: float = 5
    min_seasonal_variation: float = 10
    recent_days: int = 90
    churn_days: int = CHURN_DAYS
    min_recent_share: float = 50

    @classmethod
    def from_json(cls, text: str) -> "Limits":
        """Build limits from a JSON object that overrides the defaults. Dates use ISO format."""
        overrides = json.loads(text)
        for name in overrides.keys() & {"first_date_by", "last_date_from"}:
            overrides[name] = date.fromisoformat(overrides[name])
        for name in overrides.keys() & {"links", "optional_links"}:
            overrides[name] = [ForeignKey(*fk) for fk in overrides[name]]
        return cls(**overrides)
