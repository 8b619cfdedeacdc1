"""Table schemas and foreign key relationships."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Tables in the loyalty programme's database. The first column of each is its primary key.
SNAPSHOT_SCHEMAS = {
    "stores": columns(
        store_id=BIGINT,
        store_name=STRING,
        city=STRING,
        state=STRING,
        zip_code=STRING,
        region=STRING,
        store_type=STRING,
        opened_date=DATE,
    ),
    "sku_reference": columns(
        sku=STRING,
        product_name=STRING,
        category=STRING,
        subcategory=STRING,
        brand=STRING,
        unit_price=DOUBLE,
        is_bonus_eligible=BOOLEAN,
        is_skip_sku=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    "coupon_rules": columns(
        rule_id=BIGINT,
        rule_name=STRING,
        description=STRING,
        discount_type=STRING,
        discount_value=DOUBLE,
        min_purchase=DOUBLE,
        valid_days=INT,
        is_active=BOOLEAN,
        target_tier=STRING,
        campaign_name=STRING,
        created_at=TIMESTAMP,
    ),
    "csr": columns(
        csr_id=BIGINT,
        csr_name=STRING,
        csr_email=STRING,
        department=STRING,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
    ),
    "loyalty_members": columns(
        member_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        phone=STRING,
        enrollment_date=DATE,
        enrollment_source=STRING,
        member_status=STRING,
        tier=STRING,
        opt_in_email=BOOLEAN,
        opt_in_sms=BOOLEAN,
        diy_account_id=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "member_transactions": columns(
        transaction_id=BIGINT,
        member_id=BIGINT,
        store_id=BIGINT,
        transaction_date=DATE,
        transaction_type=STRING,
        subtotal=DOUBLE,
        tax=DOUBLE,
        total=DOUBLE,
        item_count=INT,
        channel=STRING,
        order_id=STRING,
        created_at=TIMESTAMP,
    ),
    "transaction_items": columns(
        item_id=BIGINT,
        transaction_id=BIGINT,
        sku=STRING,
        product_name=STRING,
        category=STRING,
        quantity=INT,
        unit_price=DOUBLE,
        line_total=DOUBLE,
        is_return=BOOLEAN,
    ),
    "member_points": columns(
        point_id=BIGINT,
        member_id=BIGINT,
        activity_date=DATE,
        activity_type=STRING,
        points_amount=INT,
        balance_after=INT,
        source=STRING,
        reference_id=STRING,
        description=STRING,
        created_at=TIMESTAMP,
    ),
    "coupons": columns(
        coupon_id=BIGINT,
        coupon_code=STRING,
        coupon_rule_id=BIGINT,
        member_id=BIGINT,
        issued_date=DATE,
        expiry_date=DATE,
        status=STRING,
        redeemed_date=DATE,
        redeemed_transaction_id=BIGINT,
        discount_type=STRING,
        discount_value=DOUBLE,
        source_system=STRING,
        created_at=TIMESTAMP,
    ),
    "csr_activities": columns(
        activity_id=BIGINT,
        csr_id=BIGINT,
        member_id=BIGINT,
        activity_type=STRING,
        activity_date=DATE,
        details=STRING,
        created_at=TIMESTAMP,
    ),
}

# Logs have at-least-once delivery: rows with the same first column value are exact duplicates.
LOG_SCHEMAS = {
    "mirror_changes": columns(
        change_seq=BIGINT,
        table_name=STRING,
        op=STRING,
        member_id=BIGINT,
        transaction_id=BIGINT,
        store_id=BIGINT,
        payload=STRING,
        committed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "agent_messages": columns(
        message_id=BIGINT,
        session_id=BIGINT,
        question_no=INT,
        speaker=STRING,
        agent=STRING,
        message_text=STRING,
        token_counts=columns(
            prompt_tokens=INT, completion_tokens=INT, total_tokens=INT
        ),
        sent_at=TIMESTAMP,
    ),
}

SCHEMAS = SNAPSHOT_SCHEMAS | LOG_SCHEMAS
SNAPSHOT_TABLES = tuple(SNAPSHOT_SCHEMAS)


def primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return SCHEMAS[table].names[0]


def required_columns(table: str) -> list[str]:
    """Return the table's columns that must not be null."""
    return (
        [primary_key(table), "store_name"]
        if table == "stores"
        else [primary_key(table)]
    )


class ForeignKey(NamedTuple):
    """An unenforced foreign key from a column of ``child`` to ``parent``."""

    child: str
    column: str
    parent: str


# Filters and groupings propagate along these foreign keys, from parent to child. The key from a
# coupon to its redeeming transaction is omitted: it would add a second join path to members.
FOREIGN_KEYS = (
    ForeignKey("member_transactions", "store_id", "stores"),
    ForeignKey("member_transactions", "member_id", "loyalty_members"),
    ForeignKey("transaction_items", "sku", "sku_reference"),
    ForeignKey("transaction_items", "transaction_id", "member_transactions"),
    ForeignKey("member_points", "member_id", "loyalty_members"),
    ForeignKey("coupons", "coupon_rule_id", "coupon_rules"),
    ForeignKey("coupons", "member_id", "loyalty_members"),
    ForeignKey("csr_activities", "csr_id", "csr"),
    ForeignKey("csr_activities", "member_id", "loyalty_members"),
)


def foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys from a table to its parents."""
    return [fk for fk in FOREIGN_KEYS if fk.child == table]


def upstream_tables(table: str) -> set[str]:
    """Return the table and all its ancestors, whose filters propagate to it."""
    return {table}.union(*(upstream_tables(fk.parent) for fk in foreign_keys(table)))
