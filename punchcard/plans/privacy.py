"""Member data exports: k-anonymous releases for analysts and data subject access requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    to_json,
)

from punchcard.functions.arithmetic import only, total
from punchcard.mirror.erasure import MEMBER_TABLES
from punchcard.operators.median_splits import split_at_medians
from punchcard.operators.ordered import row_number, prefix_scan
from punchcard.operators.relational import semi_join, null_safe_left_join, union_all
from punchcard.sources.schemas import SCHEMAS, primary_key
from punchcard.sources.small_partitions import save_partitioned_by_id
from punchcard.sources.storage import Target, child, resolve_output_folder, save, stage
from punchcard.sources.tables import Source, open_tables

# Quasi-identifiers: attributes released to analysts that could identify a member in combination.
RELEASED_ATTRIBUTES = (
    "enrollment_date",
    "enrollment_source",
    "member_status",
    "tier",
    "opt_in_email",
    "opt_in_sms",
)
IDENTIFYING_COLUMNS = (
    "member_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "diy_account_id",
)

# Spark's default JSON timestamp format truncates to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def anonymous_member_groups(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 10,
    attributes: Sequence[str] = RELEASED_ATTRIBUTES,
) -> DataFrame:
    """Assign members to groups of at least ``k`` and generalise their attributes to group ranges.

    Groups do not overlap and cannot be split further. Nulls sort first, so a range's lower bound is
    null if any member's value is null. ``anonymous_members`` has one row per member, without the
    member ID, and is verified after writing. The returned DataFrame includes member IDs and must
    not be released.
    """
    if identifiers := sorted(
        {name.lower() for name in attributes} & set(IDENTIFYING_COLUMNS)
    ):
        raise ValueError(
            f"the ends of a range of {', '.join(identifiers)} would identify members"
        )
    members_df = open_tables(spark, source)["loyalty_members"].select(
        "member_id", *attributes
    )
    profiles_df = stage(split_at_medians(members_df, attributes, k))
    range_aggs = [bound for name in attributes for bound in _min_max_aggregates(name)]
    groups_df = stage(
        profiles_df.groupBy("box").agg(
            F.sum("row_count").alias("group_size"), *range_aggs
        )
    )
    release_cols = ["group_id", *groups_df.drop("box").columns]
    group_lookup_df = profiles_df.join(
        prefix_scan(groups_df, [], ["box"], group_id=row_number()), "box"
    )
    grouped_df = stage(
        null_safe_left_join(members_df, group_lookup_df, attributes).select(
            "member_id", *release_cols
        )
    )

    # Sort by group, since the original row order could be used to re-identify members.
    path = child(
        resolve_output_folder(spark, target, "anonymous_members"), "anonymous_members"
    )
    verify_anonymous(
        save(grouped_df.drop("member_id").orderBy("group_id"), path),
        k,
        members_df.count(),
    )
    return grouped_df


def verify_anonymous(release_df: DataFrame, k: int, member_count: int) -> None:
    """Raise unless the release has one row per member and is k-anonymous.

    The required group size is capped at ``member_count``.
    """
    group_sizes_df = release_df.groupBy(*release_df.columns).count()
    row_count, min_group_size = group_sizes_df.agg(
        total("count"), F.min("count")
    ).first()
    if row_count != member_count:
        raise RuntimeError(
            f"the release has {row_count} rows for {member_count} members"
        )
    if row_count and min_group_size < min(k, member_count):
        raise RuntimeError(f"the release has a group of only {min_group_size}")


def member_access_export(
    spark: SparkSession, source: Source, requests: DataFrame, target: Target = None
) -> DataFrame:
    """Export all table and change feed records for members who made a subject access request.

    ``requests`` must have a ``member_id`` column. Each record is an unmasked table row serialised as
    JSON. Line items are attributed to the buyer. A transaction is not attributed to a member just
    because their coupon or ledger entry references it. ``records`` is partitioned by member so each
    folder can be delivered separately, and ``record_counts`` has one row per request and table.
    A rerun overwrites both.
    """
    tables = open_tables(spark, source)
    requesters_df = stage(
        requests.select(col("member_id").cast("bigint")).dropna().distinct()
    )
    member_data = {
        n: semi_join(tables[n], requesters_df, "member_id") for n in MEMBER_TABLES
    }
    member_data["mirror_changes"] = semi_join(
        tables["mirror_changes"], requesters_df, "member_id"
    ).distinct()
    transactions_df = stage(
        member_data["member_transactions"].select("transaction_id", "member_id")
    )
    member_data["transaction_items"] = tables["transaction_items"].join(
        transactions_df, "transaction_id"
    )
    records_df = union_all(
        df.select(
            "member_id",
            lit(name).alias("source_table"),
            col(primary_key(name)).alias("row_id"),
            to_json(struct(*SCHEMAS[name].names), _TIMESTAMP_OPTIONS).alias("record"),
        )
        for name, df in member_data.items()
    )
    folder = child(
        resolve_output_folder(spark, target, "access_export"), "access_export"
    )
    exported_df = save_partitioned_by_id(
        records_df, child(folder, "records"), "member_id"
    )
    request_tables_df = requesters_df.withColumn(
        "source_table", explode(lit(list(member_data)))
    )
    grouped = union_all([request_tables_df, exported_df]).groupBy(
        *request_tables_df.columns
    )
    save(
        grouped.agg(count("row_id").alias("record_count")),
        child(folder, "record_counts"),
    )
    return exported_df.select(*records_df.columns)


def _min_max_aggregates(name: str) -> list[Column]:
    lower_bound = only(F.min(name), bool_and(isnotnull(name)))
    return [lower_bound.alias(f"{name}_from"), F.max(name).alias(f"{name}_to")]
