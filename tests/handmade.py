"""A loyalty dataset small enough to verify results by hand. All people are fictional."""

from tests.support import day, records

LOYALTY_TABLES = {
    "stores": records(
        "store_id store_name region",
        (10, "Mill Road", "East"),
        (11, "Harbour", "West"),
        (12, "Never opened", "West"),
    ),
    "sku_reference": records(
        "sku category brand unit_price is_bonus_eligible is_skip_sku",
        ("OIL", "Fluids", "Acme", 10.0, True, False),
        ("PAD", "Brakes", "Acme", 40.0, False, False),
        ("CARD", "Gifts", None, 25.0, True, True),
    ),
    "loyalty_members": records(
        "member_id first_name last_name email tier member_status enrollment_date opt_in_email",
        (
            1,
            "Ada",
            "Stone",
            "ada@mail.example",
            "Gold",
            "active",
            day("2025-12-31"),
            True,
        ),
        (2, "Bo", "Reed", "bo", "Bronze", "active", day("2026-04-01"), False),
        (3, " ADA ", "stone", "", "Platinum", "active", day("2023-05-05"), True),
        (4, "Di", None, "😀é😀@mail.example", "Silver", "active", None, None),
        (5, "Ed", "Moss", None, "Bronze", "inactive", day("2024-02-29"), True),
    ),
    "member_transactions": records(
        "transaction_id member_id store_id transaction_date transaction_type total channel",
        (100, 1, 10, day("2026-03-01"), "purchase", 100.0, "online"),
        (101, 1, 10, day("2026-03-22"), "return", -40.0, "in-store"),
        (102, 2, 10, day("2025-10-03"), "purchase", 50.0, "mobile"),
        (103, 3, 11, day("2025-10-02"), "purchase", 200.0, "in-store"),
        (104, 5, 11, day("2025-01-01"), "return", -10.0, "in-store"),
    ),
    "transaction_items": records(
        "item_id transaction_id sku quantity line_total is_return",
        (1, 100, "OIL", 2, 20.0, False),
        (2, 100, "PAD", 2, 80.0, False),
        (3, 101, "PAD", 1, -40.0, True),
        (4, 102, "CARD", 2, 50.0, False),
        (5, 103, "OIL", 20, 199.99, False),
    ),
    "member_points": records(
        "point_id member_id activity_date activity_type points_amount balance_after",
        (1, 1, day("2026-03-01"), "earn", 150, 150),
        (2, 1, day("2026-03-20"), "redeem", -200, 0),
        (3, 1, day("2026-03-05"), "bonus", 80, 80),
        (4, 1, day("2026-03-10"), "expire", -10, 70),
    ),
    "coupon_rules": records("rule_id campaign_name", (1, "A"), (2, "A"), (3, "B")),
    "coupons": records(
        "coupon_id coupon_rule_id member_id status expiry_date redeemed_transaction_id",
        (1, 1, 1, "redeemed", day("2026-03-31"), 100),
        (2, 1, None, "redeemed", day("2026-03-31"), 101),
        (3, 2, 2, "issued", day("2026-04-01"), None),
        (4, 2, 2, "issued", day("2026-03-31"), None),
    ),
    "csr": records(
        "csr_id department is_active", (1, "Desk", True), (2, "Desk", False)
    ),
    "csr_activities": records(
        "activity_id csr_id member_id activity_type activity_date",
        (1, 1, 1, "enrollment", day("2025-12-31")),
        (2, 2, 1, "tier_override", day("2026-04-01")),
        (3, 9, 2, "status_change", day("2026-03-01")),
    ),
}
