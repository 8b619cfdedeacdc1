"""Archive transactions that are past their retention period."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from punchcard.functions.arithmetic import sum_columns, total
from punchcard.functions.dates import month_start, shift_months
from punchcard.functions.money import sum_cents, from_cents, to_cents
from punchcard.operators.relational import semi_join, union_all
from punchcard.operators.row_differences import row_differences
from punchcard.programme import AS_OF
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.schemas import SCHEMAS, primary_key
from punchcard.sources.storage import Target, child, resolve_output_folder
from punchcard.sources.tables import (
    Source,
    Tables,
    open_tables,
    require_distinct_target,
    write_tables,
)

_HEADERS, _LINES = _TABLES = ("member_transactions", "transaction_items")


def archive_old_transactions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    retention_months: int = 36,
) -> DataFrame:
    """Archive old transactions and line items; return row counts and amounts by location and month.

    Source rows are routed by their current date, so a date correction can move a row back out of
    ``archive``. Archived rows that are no longer in the source are retained. The tables under
    ``kept`` hold the source minus the archived rows, including undated transactions and orphaned
    line items. The job fails unless every row ends up unchanged in exactly one location.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "transaction_archive")
    require_distinct_target(tables, child(folder, "kept"))
    archive = open_archived_tables(spark, folder)
    is_expired = col("transaction_date") < shift_months(as_of, -retention_months)
    _place(archive[_HEADERS], tables[_HEADERS], tables[_HEADERS].where(is_expired))
    expired_lines_df = semi_join(
        tables[_LINES], archive[_HEADERS].read(), "transaction_id"
    )
    _place(archive[_LINES], tables[_LINES], expired_lines_df)

    archived = tables.replacing(**{name: archive[name].read() for name in _TABLES})
    remaining = {
        n: tables[n].join(archived[n], primary_key(n), "left_anti") for n in _TABLES
    }
    kept = write_tables(tables, child(folder, "kept"), remaining)
    _verify_archive_completeness(tables, kept, archived)
    return union_all(
        [_summarise_by_month(kept, "kept"), _summarise_by_month(archived, "archived")]
    )


def open_archived_tables(spark: SparkSession, folder: str) -> Mapping[str, KeyedTable]:
    """Open the transaction and line item archives written by :func:`archive_old_transactions`."""
    return {
        name: KeyedTable(
            spark, child(folder, "archive", name), SCHEMAS[name], [primary_key(name)]
        )
        for name in _TABLES
    }


def _place(archive: KeyedTable, source: DataFrame, due: DataFrame) -> None:
    """Upsert the ``due`` rows into the archive and remove any other ``source`` rows from it."""
    retained_df = source.join(due, archive.key, "left_anti")
    if (
        archive.version()
        and not semi_join(archive.read(), retained_df, *archive.key).isEmpty()
    ):
        archive.replace(
            union_all([archive.read().join(source, archive.key, "left_anti"), due])
        )
    else:
        archive.upsert_changed(due)


def _verify_archive_completeness(
    source: Tables, kept: Tables, archived: Tables
) -> None:
    for name in _TABLES:
        key_col = primary_key(name)
        union_df = union_all(
            [kept[name], semi_join(archived[name], source[name], key_col)]
        )
        if mismatch := row_differences(source[name], union_df, [key_col]).first():
            raise RuntimeError(f"the rows of {name} do not add up: {mismatch.asDict()}")


def _summarise_by_month(tables: Tables, place: str) -> DataFrame:
    headers_df = tables[_HEADERS].withColumn("month", month_start("transaction_date"))
    line_totals_df = (
        tables[_LINES]
        .groupBy("transaction_id")
        .agg(count("*").alias("row_count"), sum_cents("line_total").alias("cents"))
        .join(headers_df.select("transaction_id", "month"), "transaction_id", "left")
        .withColumn("table_name", lit(_LINES))
    )
    header_metrics = {
        "table_name": lit(_HEADERS),
        "row_count": lit(1),
        "cents": to_cents("total"),
    }
    return (
        union_all([headers_df.withColumns(header_metrics), line_totals_df])
        .groupBy("table_name", lit(place).alias("place"), "month")
        .agg(*sum_columns("row_count"), from_cents(total("cents")).alias("amount"))
    )
