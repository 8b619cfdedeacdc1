"""Materialized transaction history view, incrementally updated from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, lit
from pyspark.sql.types import StructType

from punchcard.mirror.replica import Replica
from punchcard.operators.joins import skew_join
from punchcard.operators.relational import union_all
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.schemas import BOOLEAN, SCHEMAS, columns
from punchcard.sources.storage import (
    Target,
    child,
    run_concurrently,
    resolve_output_folder,
    save_tables,
)
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.streaming.run import build_change_feed_writer, run_streams
from punchcard.views.activity import select_member_attributes, select_store_attributes
from punchcard.views.publish import VIEW_COLUMNS

_MEMBERS_PER_RANGE = 1 << 14
_FLAGS_SCHEMA = columns(has_transaction=BOOLEAN, has_member=BOOLEAN, has_store=BOOLEAN)


def live_transaction_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Apply transaction and member changes to the materialized transaction history and return it.

    Name and tier updates propagate to all of a member's transactions. A transaction whose member
    is deleted, or has not arrived yet, is excluded until the member exists.
    """
    tables = open_tables(spark, source)
    folder = child(
        resolve_output_folder(spark, target, "live_history"), "transaction_history"
    )
    history = StoredHistory(tables, folder)
    history.seed()
    run_streams(
        folder, every, {"history": build_change_feed_writer(tables, history.merge)}
    )
    return history.read()


class StoredHistory:
    """Transactions joined to their member and store, with an existence flag for each of the three.

    Rows are range-partitioned by member, so reassigning a transaction leaves a tombstone under the
    previous member. A batch rewrites its own transactions and those of members whose attributes it
    changes. The replicas commit last, so until then it can be retried from the same pending rows.
    """

    def __init__(self, tables: Tables, folder: str):
        self.tables = tables
        self.folder = folder
        spark = tables.spark
        self.members = Replica(spark, folder, "loyalty_members")
        self.transactions = Replica(spark, folder, "member_transactions")
        schema = StructType(
            [*StructType.fromDDL(VIEW_COLUMNS["v_transaction_history"]), *_FLAGS_SCHEMA]
        )
        key = ["member_id", "transaction_id"]
        ranges = RangePartitioning("member_id", _MEMBERS_PER_RANGE)
        self.rows = KeyedTable(
            spark, child(folder, "by_member"), schema, key, ranges=ranges
        )

    def seed(self) -> None:
        """Initialize the replicas and the view from the snapshot, skipping any already seeded."""
        replicas = [self.members, self.transactions]
        run_concurrently(
            self.tables.spark,
            lambda replica: replica.seed(self.tables[replica.table]),
            replicas,
        )
        if self.rows.version() == 0:
            transactions = _transactions_with_flag(self.transactions.rows.read())
            self.rows.replace(
                self._joined(
                    transactions, _member_attributes_with_flag(self.members.rows.read())
                )
            )

    def merge(self, feed: DataFrame) -> None:
        """Apply a micro-batch from the change feed."""
        member_changes, txn_changes = save_tables(
            child(self.folder, "pending"),
            members=self.members.pending(feed, "first_name", "last_name", "tier").drop(
                "payload"
            ),
            sales=self.transactions.pending(feed, "member_id").drop("payload"),
        ).values()

        changed_txns = _transactions_with_flag(txn_changes)
        changed_attrs = _member_attributes_with_flag(member_changes).subtract(
            _member_attributes_with_flag(member_changes.select("stored.*"))
        )
        stale_txns = (
            self.rows.look_up(changed_attrs)
            .where("has_transaction")
            .select(*changed_txns.columns)
        )
        affected_txns = union_all(
            [changed_txns, stale_txns.join(txn_changes, "transaction_id", "left_anti")]
        )
        unchanged_members = self.members.rows.look_up(txn_changes).join(
            member_changes, "member_id", "left_anti"
        )
        member_attrs = union_all(
            [
                _member_attributes_with_flag(member_changes),
                _member_attributes_with_flag(unchanged_members),
            ]
        )
        is_reassigned = isnotnull("stored") & ~equal_null(
            "member_id", "stored.member_id"
        )
        tombstone_flag = lit(False).alias("has_transaction")
        tombstones = txn_changes.where(is_reassigned).select(
            "transaction_id", "stored.member_id", tombstone_flag
        )
        self.rows.upsert(
            union_all([self._joined(affected_txns, member_attrs), tombstones])
        )

        pending = {self.members: member_changes, self.transactions: txn_changes}
        run_concurrently(
            self.tables.spark,
            lambda replica: replica.commit(pending[replica], feed),
            pending,
        )

    def read(self) -> DataFrame:
        """Return the current view: rows whose transaction, member and store all exist."""
        return (
            self.rows.read()
            .where(" AND ".join(_FLAGS_SCHEMA.names))
            .drop(*_FLAGS_SCHEMA.names)
        )

    def _joined(self, transactions: DataFrame, member_attrs: DataFrame) -> DataFrame:
        stores = select_store_attributes(self.tables["stores"]).withColumn(
            "has_store", lit(True)
        )
        enriched_txns = skew_join(
            transactions, member_attrs, "member_id", "transaction_id", "left"
        )
        return enriched_txns.join(stores, "store_id", "left")


def _member_attributes_with_flag(members: DataFrame) -> DataFrame:
    return select_member_attributes(
        members, (col("op") != "delete").alias("has_member")
    )


def _transactions_with_flag(transactions: DataFrame) -> DataFrame:
    exists = (col("op") != "delete").alias("has_transaction")
    return transactions.select(*SCHEMAS["member_transactions"].names, exists)
