"""Streaming CDC jobs that maintain replicas and revenue totals from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from punchcard.functions.arithmetic import sum_columns
from punchcard.functions.codes import is_purchase
from punchcard.functions.dates import month_start
from punchcard.functions.money import from_cents, to_cents
from punchcard.mirror.drift import EvolvingReplica
from punchcard.mirror.feed import MIRRORED_TABLES
from punchcard.mirror.replica import Replica
from punchcard.operators.relational import union_all
from punchcard.sources.storage import (
    RetentionPolicy,
    Target,
    child,
    run_concurrently,
    resolve_output_folder,
    save,
)
from punchcard.sources.tables import Source, open_tables
from punchcard.streaming.run import build_change_feed_writer, run_streams

_REVENUE_COLUMNS = ("store_id", "transaction_date", "transaction_type", "total")


def mirror_table(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    table: str,
    every: str | None = None,
) -> DataFrame:
    """Apply the change feed to a mirrored table's replica and return the replica.

    The snapshot is copied on the first run only. Invalid changes are quarantined with a reason.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "replica")
    replica = Replica(spark, folder, table)
    replica.seed(tables[table])
    run_streams(folder, every, {table: build_change_feed_writer(tables, replica.merge)})
    return replica.read()


def mirror_transactions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update and return the transactions replica, ignoring stale and replayed changes."""
    return mirror_table(spark, source, target, table="member_transactions", every=every)


def mirror_evolving_replicas(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update both replicas with schema evolution and return the values of the added columns.

    The result has one row per non-null value in an added column. Use ``EvolvingReplica(spark,
    target, table).read()`` to read a full replica.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "evolving_replicas")
    replicas = [EvolvingReplica(spark, folder, table) for table in MIRRORED_TABLES]
    run_concurrently(
        spark, lambda replica: replica.seed(tables[replica.table]), replicas
    )

    def merge_batch(feed: DataFrame) -> None:
        run_concurrently(spark, lambda replica: replica.merge(feed), replicas)

    run_streams(
        folder, every, {"evolving": build_change_feed_writer(tables, merge_batch)}
    )
    return union_all(replica.added_cells() for replica in replicas)


def live_revenue_corrections(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update purchase counts and revenue by store and month from the change feed; return them."""
    tables = open_tables(spark, source)
    folder = child(
        resolve_output_folder(spark, target, "revenue_corrections"), "monthly_revenue"
    )
    revenue = MonthlyRevenue(spark, folder)
    revenue.seed(tables["member_transactions"])
    run_streams(
        folder, every, {"totals": build_change_feed_writer(tables, revenue.merge)}
    )
    return revenue.read()


class MonthlyRevenue:
    """Totals by store and month, incrementally maintained alongside a transactions replica.

    Each batch retracts the replaced rows from the totals and adds the new ones, avoiding a full
    re-aggregation. Totals are written first, under the replica version they correspond to.
    Committing the replica therefore commits both, and a batch that fails earlier is retried from
    the same state. A run retains the last ``keep`` versions of the totals it has superseded.
    """

    _TOTALS = "store_id bigint, month date, purchase_count bigint, cents bigint"

    def __init__(self, spark: SparkSession, folder: str, keep: int = 25):
        self.spark = spark
        self.folder = folder
        self.replica = Replica(spark, folder, "member_transactions")
        self._retention = RetentionPolicy(spark, keep)

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the totals and the replica from a snapshot, unless already seeded."""
        if self.replica.rows.version() == 0:
            self._store(1, _revenue_deltas(snapshot, +1))
            self.replica.seed(snapshot)

    def merge(self, feed: DataFrame) -> None:
        """Apply a micro-batch from the change feed."""
        version = self.replica.rows.version()
        pending = self.replica.pending(feed, *_REVENUE_COLUMNS)
        pending = save(pending.drop("payload"), child(self.folder, "pending"))
        exists = col("op") != "delete"
        self._store(
            version + 1,
            self._totals(version),
            _revenue_deltas(pending.select("stored.*").where(exists), -1),
            _revenue_deltas(pending.where(exists), +1),
        )
        self.replica.commit(pending, feed)
        self._retention.clear([self._path(version + 1)])

    def read(self) -> DataFrame:
        """Return the current totals for every store and month that has purchases."""
        totals = self._totals(self.replica.rows.version())
        return totals.withColumn("revenue", from_cents("cents")).drop("cents")

    def _path(self, version: int) -> str:
        return child(self.folder, "totals", f"{version:010d}")

    def _totals(self, version: int) -> DataFrame:
        return self.spark.read.schema(self._TOTALS).parquet(self._path(version))

    def _store(self, version: int, *frames: DataFrame) -> None:
        grouped = union_all(frames).groupBy("store_id", "month")
        totals = grouped.agg(*sum_columns("purchase_count", "cents"))
        save(totals.where(col("purchase_count") > 0), self._path(version))
        self._retention.wrote(self._path(version))


def _revenue_deltas(transactions: DataFrame, sign: int) -> DataFrame:
    return transactions.where(is_purchase() & isnotnull("transaction_date")).select(
        "store_id",
        month_start("transaction_date").alias("month"),
        lit(sign).alias("purchase_count"),
        (to_cents("total") * sign).alias("cents"),
    )
