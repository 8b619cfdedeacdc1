"""Normalise spelling variants and synonyms in code columns to their canonical codes."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, map_from_arrays

from punchcard.functions import ColumnOrName
from punchcard.functions.text import normalize_text
from punchcard.operators.relational import union_all
from punchcard.sources.storage import Target, resolve_output_folder
from punchcard.sources.tables import Source, open_tables, write_tables

# Maps each canonical code to its synonyms.
CodeSynonyms = Mapping[str, Sequence[str]]

# Synonyms are per column, because "lapsed", "cancelled" and "used" mean different things in each.
SYNONYMS = {
    "member_transactions.transaction_type": {
        "purchase": ("sale", "buy", "bought"),
        "return": ("refund", "returned"),
    },
    "member_transactions.channel": {
        "in-store": ("store", "brick and mortar", "in person", "walk-in"),
        "online": ("web", "website", "ecommerce", "digital"),
        "phone": ("call", "telephone", "phone order"),
        "mobile": (),
    },
    "loyalty_members.tier": {
        "Bronze": ("basic", "starter", "entry level"),
        "Silver": ("second tier", "mid-tier"),
        "Gold": ("third tier", "premium"),
        "Platinum": ("top tier", "highest tier", "VIP", "elite"),
    },
    "loyalty_members.member_status": {
        "active": ("current", "enrolled", "participating"),
        "inactive": ("churned", "lapsed", "dormant", "cancelled"),
        "suspended": (),
    },
    "coupons.status": {
        "issued": (),
        "redeemed": ("used", "applied", "claimed"),
        "expired": ("lapsed", "timed out"),
        "voided": ("cancelled", "removed", "revoked"),
    },
    "member_points.activity_type": {
        "earn": ("earned", "accrual", "credit"),
        "redeem": ("redeemed", "spent", "burned", "used"),
        "bonus": ("bonus points", "bonus reward"),
        "expire": (),
        "adjust": (),
    },
    "stores.store_type": {
        "hub": ("full-service store", "main store"),
        "satellite": ("small format", "mini store"),
        "retail": (),
    },
}


def to_canonical_code(value: ColumnOrName, code_synonyms: CodeSynonyms) -> Column:
    """Map a value to its canonical code, ignoring case and leading or trailing spaces.

    Unrecognised values are returned unchanged.
    """
    code_by_spelling = {}
    for code, synonyms in code_synonyms.items():
        for spelling in (code, *synonyms):
            if code_by_spelling.setdefault(spelling.strip(" ").lower(), code) != code:
                raise ValueError(f"{spelling!r} stands for more than one code")
    lookup_map = map_from_arrays(
        lit(list(code_by_spelling)), lit(list(code_by_spelling.values()))
    )
    return coalesce(lookup_map[normalize_text(value)], value)


def normalize_values(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    synonyms: Mapping[str, CodeSynonyms] = SYNONYMS,
) -> DataFrame:
    """Write copies of the tables with canonical codes and report the raw-to-canonical mappings.

    ``synonyms`` is keyed by ``table.column``. The copies preserve all rows and nulls.
    """
    tables = open_tables(spark, source)
    normalized_columns = defaultdict(dict)
    reports = []
    for qualified_name, code_synonyms in synonyms.items():
        table, _, column = qualified_name.partition(".")
        normalized_columns[table][column] = to_canonical_code(column, code_synonyms)
        counts = tables[table].where(isnotnull(column)).groupBy(column).count()
        reports.append(
            counts.select(
                lit(column).alias("column_name"),
                col(column).alias("raw_value"),
                normalized_columns[table][column].alias("canonical_value"),
                col("count").alias("row_count"),
            )
        )
    normalized_tables = {
        table: tables[table].withColumns(columns)
        for table, columns in normalized_columns.items()
    }
    write_tables(
        tables,
        resolve_output_folder(spark, target, "normalize_values"),
        normalized_tables,
    )
    return union_all(reports)
