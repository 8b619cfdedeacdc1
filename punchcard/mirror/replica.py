"""Maintain a persisted replica of a source table by merging batches of changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from punchcard.mirror.feed import MIRRORED_TABLES, rejected_changes, get_latest_records
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.schemas import BIGINT, SCHEMAS, STRING, columns, primary_key
from punchcard.sources.storage import (
    Target,
    child,
    run_concurrently,
    resolve_output_folder,
)
from punchcard.sources.tables import Source, open_tables

IDS_PER_RANGE = 1 << 20


class Replica:
    """A replica stored at ``<folder>/<table>``, with invalid changes in ``<table>_quarantine``.

    Each row records the sequence number of its last change, and deleted rows remain as tombstones.
    Stale or duplicate changes are therefore ignored, which makes merges idempotent. Rows are sorted
    by key, so a batch reads only the pages that it changes.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        if table not in MIRRORED_TABLES:
            raise ValueError(
                f"the change feed covers only {', '.join(MIRRORED_TABLES)}"
            )
        self.spark = spark
        self.table = table
        self.key = primary_key(table)
        row_schema = StructType(
            [*SCHEMAS[table], *columns(last_change_seq=BIGINT, op=STRING)]
        )
        partitioning = RangePartitioning(self.key, IDS_PER_RANGE)
        self.rows = KeyedTable(
            spark, child(folder, table), row_schema, [self.key], ranges=partitioning
        )
        quarantine_schema = StructType(
            [*SCHEMAS["mirror_changes"], *columns(reason=STRING)]
        )
        quarantine_path = child(folder, f"{table}_quarantine")
        self.quarantine = KeyedTable(
            spark, quarantine_path, quarantine_schema, ["change_seq"]
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot, unless the replica is already initialized."""
        if self.rows.version() == 0:
            metadata_cols = {
                "last_change_seq": lit(None).cast(BIGINT),
                "op": lit("insert"),
            }
            self.rows.replace(snapshot_df.withColumns(metadata_cols))

    def merge(self, feed_df: DataFrame) -> None:
        """Apply a batch of the change feed."""
        # Only previously changed rows can supersede an incoming change. Parquet statistics let
        # this filter skip the unchanged bulk of the table.
        modified_df = self.stored_for(feed_df).where(isnotnull("last_change_seq"))
        self.commit(self._newer_than(modified_df, feed_df), feed_df)

    def pending(self, feed_df: DataFrame, *compare_cols: str) -> DataFrame:
        """Return the rows that a batch would upsert.

        Each row's ``stored`` struct holds the ``op`` and ``compare_cols`` of the row it replaces.
        """
        stored_df = self.stored_for(feed_df).select(
            self.key, "last_change_seq", "op", *compare_cols
        )
        return self._newer_than(stored_df, feed_df)

    def commit(self, pending_df: DataFrame, feed_df: DataFrame) -> None:
        """Upsert a batch's pending rows and quarantine its invalid changes."""
        writes = {
            self.rows: pending_df,
            self.quarantine: rejected_changes(feed_df, self.table),
        }
        run_concurrently(self.spark, lambda table: table.upsert(writes[table]), writes)

    def read(self) -> DataFrame:
        """Return the current rows; ``last_change_seq`` is null if unchanged since the snapshot."""
        return self.rows.read().where(col("op") != "delete").drop("op")

    def stored_for(self, feed_df: DataFrame) -> DataFrame:
        """Look up the stored rows and tombstones for the keys in a batch."""
        return self.rows.look_up(feed_df.where(col("table_name") == self.table))

    def _newer_than(self, stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        stored_seq = col("stored.last_change_seq")
        return (
            get_latest_records(feed_df, self.table)
            .join(
                stored_df.select(self.key, struct("*").alias("stored")),
                self.key,
                "left",
            )
            .where(stored_seq.isNull() | (stored_seq < col("last_change_seq")))
        )


def merge_member_changes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge the change feed into the member replica as one batch and return the current rows."""
    tables = open_tables(spark, source)
    replica = Replica(
        spark, resolve_output_folder(spark, target, "member_replica"), "loyalty_members"
    )
    replica.seed(tables["loyalty_members"])
    replica.merge(tables["mirror_changes"])
    return replica.read()
