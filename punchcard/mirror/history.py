"""Derive member change history from snapshot diffs and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, lit, struct

from punchcard.functions.arithmetic import only
from punchcard.functions.json_fields import parse_json_fields, strict_cast_variant
from punchcard.mirror.feed import get_valid_changes
from punchcard.operators.changes import snapshot_diff
from punchcard.operators.ordered import lead, previous, running_sum, prefix_scan
from punchcard.operators.relational import semi_join, union_all
from punchcard.sources.schemas import STRING
from punchcard.sources.storage import Target, save_result
from punchcard.sources.tables import Source, open_tables


def member_snapshot_diff(
    spark: SparkSession, source: Source, newer: Source, target: Target = None
) -> DataFrame:
    """Return the members that were inserted, updated or deleted between two full snapshots.

    Use this for sources without a change feed. The ``member_changes`` output table also includes
    the new values, so the newer snapshot can be rebuilt from the older one.
    """
    old_df, new_df = (
        open_tables(spark, snapshot)["loyalty_members"] for snapshot in (source, newer)
    )
    changes_df = save_result(
        snapshot_diff(old_df, new_df, "member_id"), target, "member_changes"
    )
    return changes_df.select("member_id", "op", "changed_columns")


def member_tier_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build ``member_tier_history``, an SCD Type 2 table of each member's numbered tier periods.

    A period starts with the snapshot or a tier change, and ends with the next tier change or a
    delete. ``valid_from`` is null for the snapshot's period and ``valid_to`` is null for open
    periods. The table is fully rebuilt on each run, so the job is idempotent.
    """
    tables = open_tables(spark, source)
    feed_df = tables["mirror_changes"].where(col("table_name") == "loyalty_members")
    exists = col("op") != "delete"
    tier = only(
        strict_cast_variant(parse_json_fields("payload", ["tier"])["tier"], STRING),
        exists,
    )
    changes_df = get_valid_changes(feed_df, "loyalty_members").select(
        "member_id",
        "change_seq",
        col("committed_at").alias("valid_from"),
        exists.alias("exists"),
        tier.alias("tier"),
    )
    snapshot_df = tables["loyalty_members"].select(
        "member_id", "tier", lit(True).alias("exists")
    )
    # Most members are not in the feed, so exclude them from the sort.
    changed_ids_df = feed_df.select("member_id").distinct()
    unchanged_df = snapshot_df.join(
        changed_ids_df, "member_id", "left_anti"
    ).withColumn("period_no", lit(1))
    events_df = union_all(
        [semi_join(snapshot_df, changed_ids_df, "member_id"), changes_df.distinct()]
    )

    state = struct("exists", "tier")
    window_args = (["member_id"], [isnotnull("change_seq"), "change_seq"])
    events_df = prefix_scan(events_df, *window_args, before=previous(state))
    transitions_df = events_df.where(~equal_null(state, "before")).drop("before")
    periods_df = prefix_scan(
        transitions_df,
        *window_args,
        period_no=running_sum(col("exists").cast("int")),
        valid_to=lead("valid_from"),
    ).where("exists")
    history_df = union_all([periods_df, unchanged_df]).select(
        "member_id", col("period_no").cast("int"), "tier", "valid_from", "valid_to"
    )
    return save_result(history_df, target, "member_tier_history")
