"""Generate edge-case tables with nulls, ties, orphaned keys, duplicates and boundary values.

All names, contact details, chat messages and corrupted text are synthetic test data.
"""

import json
import random
from datetime import timedelta

from punchcard.sources.schemas import SCHEMAS, required_columns
from tests.support import ALL_SCHEMAS, FEED_START, day

TABLE_SIZES = {
    "stores": 7,
    "sku_reference": 14,
    "coupon_rules": 12,
    "csr": 6,
    "loyalty_members": 90,
    "member_transactions": 420,
    "transaction_items": 1300,
    "member_points": 260,
    "coupons": 300,
    "csr_activities": 150,
    "mirror_changes": 320,
    "agent_messages": 120,
    "customer": 20,
    "orders": 40,
    "lineitem": 90,
    "supplier": 6,
    "nation": 3,
    "region": 2,
    "part": 30,
}

# Dates on and adjacent to the boundaries of the buckets and periods that the jobs use.
BOUNDARY_DATES = [day(text) for text in """
        2022-12-31 2023-01-01 2023-03-01 2023-11-19 2023-11-20 2023-12-05 2023-12-06 2024-02-29
        2024-03-10 2024-06-30 2024-09-15 2024-11-15 2025-01-01 2025-03-31 2025-04-01 2025-04-02
        2025-09-30 2025-10-01 2025-10-02 2025-10-03 2025-12-01 2025-12-31 2026-01-01 2026-01-30
        2026-01-31 2026-02-28 2026-03-01 2026-03-02 2026-03-31 2026-04-01 2026-04-30 2026-05-01
        2026-05-02 2026-05-31 2026-06-01 2027-01-01""".split()]
AMOUNTS = [
    0.0,
    0.1,
    0.2,
    0.3,
    0.4,
    10.99,
    100.0,
    100.01,
    499.99,
    500.0,
    1500.0,
    -0.1,
    -40.0,
]
TIERS = ["Bronze", "Bronze", "Silver", "Gold", "Platinum", "gold ", "VIP"]

VALUES_BY_TYPE = {
    "boolean": [True, False],
    "date": BOUNDARY_DATES,
    "double": AMOUNTS,
    "int": [0, 1, 2, 3, 30],
    "string": ["a", "A", "b", "", " ", "é", "😀", "\uffee"],
    "timestamp": [FEED_START, FEED_START + timedelta(hours=23, minutes=59, seconds=59)],
}

VALUES_BY_COLUMN = {
    "member_id": [1] * 35 + [*range(1, 76), 999],
    "store_id": [1, 1, 1, 2, 3, 4, 5, 99],
    "transaction_id": [1] * 30 + [*range(1, 400), 9999],
    "redeemed_transaction_id": [*range(1, 60), 9999],
    "coupon_rule_id": [*range(1, 11), 99],
    "csr_id": [1, 1, 2, 3, 4, 99],
    "session_id": [1, 1, 2, 3, 5, 10],
    "o_custkey": [*range(1, 15), 99],
    "l_orderkey": [*range(1, 36), 99],
    "l_suppkey": [*range(7), 99],
    "sku": [f"P{n}" for n in range(1, 13)] + ["p1", "P1 ", ""],
    "first_name": ["Ada", " ada ", "ÉVA", "éva", "", "Bo"],
    "last_name": ["Stone", "STONE ", "Reed"],
    "email": [f"m{n}@mail.example" for n in range(60)]
    + [" M1@MAIL.example", "none", "", "ab"],
    "phone": [f"555-01{n:02}" for n in range(60)] + ["(555) 0101", "555-010", "n/a"],
    "tier": TIERS,
    "target_tier": TIERS,
    "member_status": ["active"] * 5 + ["Active", "inactive", "lapsed"],
    "transaction_type": ["purchase"] * 5 + ["return", "return", " Sale"],
    "channel": ["in-store", "online", "mobile", "Web"],
    "store_type": ["hub", "retail", "Main Store"],
    "region": ["Far Ridge", "far-ridge", "Coast"],
    "category": ["Brakes", "Oil & Fluids", "--"],
    "status": ["redeemed", "redeemed", "issued", "issued", "expired", "voided", "used"],
    "discount_type": ["percentage", "fixed", "bogo", "Fixed"],
    "discount_value": [0.0, 5.0, 12.5, 33.33],
    "is_return": [False, False, False, True],
    "points_amount": [-700, -200, -10, 0, 80, 150, 500],
    "balance_after": [-5, 0, 1, 100, 101, 500, 501, 1000, 1001],
    "reference_id": ["1", "2", "3", "4", "02", " 3", "+4", "4.0", "x", "9" * 25],
    "c_acctbal": [-1.9, 0.5, 12.99, 1e300, float("nan"), float("inf")],
    "speaker": ["user", "assistant"],
    "agent": ["service", "loyalty", "stores", "coordinator"],
    "token_counts": [
        {"prompt_tokens": 2**31 - 1, "completion_tokens": 5, "total_tokens": 9},
        {"prompt_tokens": None, "completion_tokens": 7, "total_tokens": None},
    ],
    "details": [
        '{"action": "void", "reason": "caf\\u00e9"}',
        '{"action": "void", "reason": "café", "review": {"reason": "inner"}}',
        '{"action": 7, "reason": "", "from_status": null, "from_tier": "Gold"}',
        '{"from_status": "active", "from_tier": "Gold", "to_status": ["x"], "to_tier": "VIP"}',
        '{"action": "void"} and more',
        '{"action": "vo',
        "{'action': 'void'}",
        '["action"]',
        "{}",
        "null",
        "called twice",
        "",
    ],
    "member_points.activity_type": [
        "earn",
        "earn",
        "redeem",
        "adjust",
        "expire",
        "Earned",
    ],
    "csr_activities.activity_type": [
        "enrollment",
        "status_change",
        "tier_override",
        "coupon_adjust",
    ],
    "mirror_changes.transaction_id": [*range(1, 40), *range(9000, 9010)],
    "table_name": ["loyalty_members", "member_transactions"] * 6 + ["other"],
    "op": ["insert", "update", "update", "update", "delete", "lock"],
}

PHRASES = [
    "points  ledger",
    "points points",
    "ACCOUNT\u00a0STATUS",
    "frontier",
    "revenue by product category",
    "Far Ridge",
    "oil/fluids?",
    "support agents call",
    "coupon email offer",
    "**How I got these numbers**",
    "#### how i GOT these numbers",
    "##\u00a0\nHow I got these numbers",
    "# How I got these numbers",
    "résumé 😀",
    "\u00a0\r\n",
    "",
]

NON_NULL_COLUMNS = {
    "session_id",
    "question_no",
    "speaker",
    "table_name",
    "op",
    "committed_at",
}


def rows(seed=7):
    """Generate random rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: [_row(rng, name, n + 1) for n in range(TABLE_SIZES[name])]
        for name in ALL_SCHEMAS
    }
    for transaction in rng.sample(tables["member_transactions"], 12):
        duplicate = transaction | {
            "transaction_id": len(tables["member_transactions"]) + 1
        }
        tables["member_transactions"].append(duplicate)
    for log_name in ("mirror_changes", "agent_messages"):
        tables[log_name] += rng.choices(tables[log_name], k=30)
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return tables


def _row(rng, table, row_id):
    key_field, *other_fields = ALL_SCHEMAS[table]
    required = NON_NULL_COLUMNS.union(
        required_columns(table) if table in SCHEMAS else []
    )
    row = {key_field.name: f"P{row_id}" if key_field.name == "sku" else row_id}
    for field in other_fields:
        if field.name not in required and rng.random() < 0.1:
            row[field.name] = None
        elif field.name == "payload":
            row[field.name] = _random_payload(rng, row["table_name"])
        elif field.name == "message_text":
            row[field.name] = " ".join(rng.choices(PHRASES, k=rng.randint(1, 4)))
        else:
            candidates = VALUES_BY_COLUMN.get(
                f"{table}.{field.name}"
            ) or VALUES_BY_COLUMN.get(field.name)
            row[field.name] = rng.choice(
                candidates or VALUES_BY_TYPE[field.dataType.simpleString()]
            )
    return row


def _random_payload(rng, table):
    if table not in SCHEMAS:
        return "{}"
    fields = {
        name: value.isoformat() if hasattr(value, "isoformat") else value
        for name, value in _row(rng, table, 0).items()
        if name not in ("member_id", "transaction_id", "store_id")
        and rng.random() < 0.95
    }
    if rng.random() < 0.1:
        fields |= dict.fromkeys(fields.keys() & {"total", "enrollment_date"}, "n/a")
    if rng.random() < 0.4:
        fields[rng.choice(["language", "Tier", "cars"])] = rng.choice(["fr", 2, None])
    payload = json.dumps(fields)
    return (
        rng.choice([payload[:-9], "", "[]", "null"]) if rng.random() < 0.1 else payload
    )
