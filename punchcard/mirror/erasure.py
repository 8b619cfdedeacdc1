"""Cascade member deletes to every table that holds their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from punchcard.mirror.feed import get_valid_changes
from punchcard.operators.relational import semi_join, row_counts
from punchcard.sources.storage import Target, child, resolve_output_folder, save, stage
from punchcard.sources.tables import (
    Source,
    open_tables,
    require_distinct_target,
    write_tables,
)

MEMBER_TABLES = (
    "loyalty_members",
    "member_transactions",
    "member_points",
    "coupons",
    "csr_activities",
)


def get_deleted_members(feed_df: DataFrame) -> DataFrame:
    """Return the ``member_id`` of each member whose latest valid change is a delete."""
    last_delete_seq = F.max(when(col("op") == "delete", col("change_seq")))
    return (
        get_valid_changes(feed_df, "loyalty_members")
        .groupBy("member_id")
        .agg((last_delete_seq == F.max("change_seq")).alias("deleted"))
        .where("deleted")
        .select("member_id")
    )


def member_erasure(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write copies of the tables without deleted members, and return row counts before and after.

    Deletes cascade from transactions to line items. Only the member IDs are retained, in
    ``erased_members``. Inputs are not modified, and the job fails if a copy contains an erased row.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "member_erasure")
    require_distinct_target(tables, folder)
    # Materializing both ID lists gives Spark their sizes, so it can broadcast them when small.
    member_ids_df = save(
        get_deleted_members(tables["mirror_changes"]), child(folder, "erased_members")
    )
    transactions_df = semi_join(
        tables["member_transactions"], member_ids_df, "member_id"
    )
    erased_ids = dict.fromkeys(MEMBER_TABLES, member_ids_df)
    erased_ids["transaction_items"] = stage(transactions_df.select("transaction_id"))

    cleaned_dfs = {
        name: tables[name]
        .join(ids, ids.columns, "left_anti")
        .select(*tables[name].columns)
        for name, ids in erased_ids.items()
    }
    outputs = write_tables(tables, folder, cleaned_dfs)

    residual_dfs = {
        name: semi_join(outputs[name], ids, *ids.columns)
        for name, ids in erased_ids.items()
    }
    if (
        violations := row_counts(residual_dfs, "table_name")
        .where("row_count > 0")
        .collect()
    ):
        raise RuntimeError(
            f"erased members remain in {[row.table_name for row in violations]}"
        )

    before_df = row_counts({name: tables[name] for name in erased_ids}, "table_name")
    after_df = row_counts({name: outputs[name] for name in erased_ids}, "table_name")
    return before_df.join(after_df, "table_name").select(
        "table_name",
        before_df["row_count"].alias("rows_before"),
        (before_df["row_count"] - after_df["row_count"]).alias("rows_removed"),
        after_df["row_count"].alias("rows_after"),
    )
