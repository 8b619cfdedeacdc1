"""Profile a new source before writing a schema mapping for it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from punchcard.operators.inclusion import discover_keys_and_links
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import (
    Target,
    run_concurrently,
    resolve_output_folder,
    save_tables,
)
from punchcard.sources.tables import Source, open_tables

# Tables of the order-processing database used as the source for schema swaps.
FOREIGN_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "supplier",
    "part",
    "nation",
    "region",
)

_COLUMN_KEY = ["table_name", "column_name"]


def discover_source_links(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    tables: Sequence[str] = FOREIGN_TABLES,
    max_orphan_share: float = 0.1,
) -> DataFrame:
    """Infer candidate keys and foreign keys, with orphan rates, for the given tables.

    Inference uses only column values, never names. The findings are written to ``source_links``.
    ``source_columns`` lists each column's type, whether it is a key, and its top foreign key match.
    """
    if not tables:
        raise ValueError("name at least one table")
    raw_tables = dict(
        zip(
            tables,
            run_concurrently(spark, open_tables(spark, source).as_stored, tables),
        )
    )
    findings_df = discover_keys_and_links(raw_tables, max_orphan_share)
    columns_df = literal_table(
        spark,
        [
            (table, name, position, data_type)
            for table, df in raw_tables.items()
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ],
        "table_name string, column_name string, position int, data_type string",
    )
    keys_df = findings_df.where("finding = 'key'").selectExpr(
        *_COLUMN_KEY, "true AS is_key"
    )
    top_links_df = findings_df.where("link_rank = 1")
    top_links_df = top_links_df.select(
        *_COLUMN_KEY, "parent_table", "parent_column", "orphan_share", "coverage"
    )
    profile_df = (
        columns_df.join(keys_df, _COLUMN_KEY, "left")
        .fillna(False)
        .join(top_links_df, _COLUMN_KEY, "left")
    )
    folder = resolve_output_folder(spark, target, "source_discovery")
    return save_tables(folder, source_links=findings_df, source_columns=profile_df)[
        "source_links"
    ]
