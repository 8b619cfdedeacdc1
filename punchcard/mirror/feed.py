"""Validate change feed records and parse them into table rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from punchcard.functions.json_fields import (
    is_json_object,
    parse_json_fields,
    strict_cast_variant,
)
from punchcard.operators.changes import apply_changes, latest_changes
from punchcard.operators.joins import (
    is_broadcastable,
    estimate_join_tasks,
    estimate_task_count,
)
from punchcard.sources.schemas import SCHEMAS, primary_key
from punchcard.sources.storage import stage
from punchcard.sources.tables import Tables

MIRRORED_TABLES = ("loyalty_members", "member_transactions")

# These are top-level columns of a change record; the row's other columns are in the JSON payload.
_ID_COLUMNS = ("member_id", "transaction_id", "store_id")

_CHANGES_PER_TASK = 100_000


def get_valid_changes(feed_df: DataFrame, table: str) -> DataFrame:
    """Return a table's changes that have a key and are deletes or upserts with a JSON object."""
    return _with_rejection_reason(feed_df, table).where(isnull("reason")).drop("reason")


def rejected_changes(feed_df: DataFrame, table: str) -> DataFrame:
    """Return a table's invalid changes, deduplicated, with the rejection ``reason``."""
    return _with_rejection_reason(feed_df, table).where(isnotnull("reason")).distinct()


def get_latest_records(
    feed_df: DataFrame, table: str, *, tasks: int | None = None
) -> DataFrame:
    """Return the latest valid change for each key.

    The result has the table's columns, ``last_change_seq``, ``op`` and ``payload``. Payload fields
    that are missing or of the wrong type are null. Fields are parsed only after deduplication.
    """
    schema = SCHEMAS[table]
    id_cols = [name for name in schema.names if name in _ID_COLUMNS]
    payload_fields = [field for field in schema if field.name not in id_cols]
    column_exprs = {
        f.name: strict_cast_variant(col("fields")[f.name], f.dataType)
        for f in payload_fields
    }
    changes_df = get_valid_changes(feed_df, table).select(
        *id_cols, "op", "change_seq", "payload"
    )
    return (
        latest_changes(changes_df, primary_key(table), "change_seq", tasks=tasks)
        .withColumn("fields", parse_json_fields("payload", column_exprs))
        .withColumns(column_exprs)
        .select(
            *schema.names, col("change_seq").alias("last_change_seq"), "op", "payload"
        )
    )


def apply_change_feed(tables: Tables, table: str) -> DataFrame:
    """Apply the full change feed to a snapshot table, setting ``last_change_seq`` on changed rows.

    A large feed is repartitioned based on its change count. Its latest records are staged so that
    reading both their keys and their rows takes only one pass over the payloads.
    """
    feed_df = tables["mirror_changes"]
    snapshot_df = tables[table]
    key = primary_key(table)
    if is_broadcastable(feed_df):
        return apply_changes(
            snapshot_df, get_latest_records(feed_df, table).drop("payload"), key
        )
    tasks = estimate_task_count(
        _CHANGES_PER_TASK, feed_df.where(col("table_name") == table)
    )
    latest_df = stage(get_latest_records(feed_df, table, tasks=tasks).drop("payload"))
    return apply_changes(
        snapshot_df,
        latest_df,
        key,
        tasks=estimate_join_tasks(snapshot_df, latest_df.select(key)),
    )


def _with_rejection_reason(feed_df: DataFrame, table: str) -> DataFrame:
    op = col("op")
    reason = (
        when(isnull(primary_key(table)), "missing key")
        .when(~op.isin("insert", "update", "delete"), "unknown operation")
        .when(
            (op != "delete") & ~is_json_object("payload"),
            "payload is not a JSON object",
        )
    )
    return feed_df.where(col("table_name") == table).withColumn("reason", reason)
