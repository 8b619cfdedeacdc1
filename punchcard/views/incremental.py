"""Materialised member and store views, refreshed incrementally from change feed batches."""

import json
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import only, or_zero
from punchcard.functions.codes import is_purchase, is_refund
from punchcard.functions.dates import utc_date
from punchcard.functions.money import from_cents, to_cents
from punchcard.mirror.feed import rejected_changes
from punchcard.mirror.replica import IDS_PER_RANGE, Replica
from punchcard.operators.relational import union_all
from punchcard.operators.retractable import RetractableTotals
from punchcard.sources import storage
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.schemas import BIGINT, SCHEMAS, columns
from punchcard.sources.storage import Target, child
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.summaries import aggregate_points_by_member
from punchcard.views.members import summary_columns
from punchcard.views.performance import performance_columns
from punchcard.views.publish import VIEW_COLUMNS

MEMBER_VIEW = "v_member_summary"
STORE_VIEW = "v_store_performance"

# Start dates (UTC) of the second and third change feed batches.
LOAD_DAYS = (date(2026, 4, 16), date(2026, 4, 17))

_SALE_COLUMNS = (
    "member_id",
    "store_id",
    "transaction_date",
    "transaction_type",
    "total",
)
_POINTS_COLUMNS = ["points_balance", "points_gained", "points_spent"]
_SUM_COLUMNS = ["purchase_count", "return_count", "priced_purchases", "revenue_cents"]

# KPIs for each view. A row's ``last_refresh`` is the latest refresh that changed any of them.
_KPI_COLUMNS = (
    "segment total_transactions revenue first_date last_date unique_members".split()
)
_KPI_SQL_BY_VIEW = {
    MEMBER_VIEW: """tier, total_transactions, coalesce(total_spend, 0), first_purchase_date,
        last_purchase_date, CAST(NULL AS bigint)""",
    STORE_VIEW: """region, total_transactions, total_revenue, first_transaction_date,
        last_transaction_date, unique_members""",
}


def incremental_view_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    load_days: Sequence[date | str] = LOAD_DAYS,
) -> DataFrame:
    """Refresh the materialised member and store views batch by batch and return their KPIs.

    The feed is split into batches by ``received_at``. Each date in ``load_days`` starts a new
    batch, and changes with a null timestamp go in the last one. Refreshes are numbered from 1, and
    ``last_refresh`` records which one inserted a row or last changed its KPIs. Changes that were
    already applied are skipped, so the job can be rerun as the feed grows.
    """
    tables = open_tables(spark, source)
    views = StoredViews(
        spark, storage.resolve_output_folder(spark, target, "incremental_views")
    )
    views.seed(tables)
    start_dates = lit([str(day) for day in load_days]).cast("array<date>")
    later_batch_count = size(
        F.filter(start_dates, lambda day: utc_date("received_at") < day)
    )
    for refresh_id, remaining in enumerate(reversed(range(len(load_days) + 1)), 1):
        views.refresh(
            tables["mirror_changes"].where(later_batch_count == remaining), refresh_id
        )
    return union_all(map(views.headlines, _KPI_SQL_BY_VIEW))


class StoredViews:
    """Materialised member and store views, with the state needed to refresh them incrementally.

    Replicas provide the previous version of each changed row. That version is retracted from the
    member and store totals, the new version is added, and only the affected members and stores are
    rewritten. Totals are also maintained for unknown members, whose records may arrive late.

    Each refresh first stages its pending rows, so it can be resumed without the feed. An
    interrupted refresh is completed before the next one starts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_keyed_table(name: str, schema: StructType) -> KeyedTable:
            ranges = RangePartitioning(schema.names[0], IDS_PER_RANGE)
            return KeyedTable(
                spark, child(folder, name), schema, [ranges.column], ranges=ranges
            )

        def open_totals(group_key: str, *distinct: str) -> RetractableTotals:
            metrics = {
                "sums": _SUM_COLUMNS,
                "extremes": ["transaction_date"],
                "distinct": distinct,
            }
            path = child(folder, f"by_{group_key}")
            schema = SCHEMAS["member_transactions"]
            return RetractableTotals(spark, path, schema, group_key, **metrics)

        def open_view(name: str) -> KeyedTable:
            ddl = f"{VIEW_COLUMNS[name]}, is_listed boolean, last_refresh int"
            return open_keyed_table(name, StructType.fromDDL(ddl))

        self.spark = spark
        self.folder = folder
        self.members = Replica(spark, child(folder, "replicas"), "loyalty_members")
        self.sales = Replica(spark, child(folder, "replicas"), "member_transactions")
        points_schema = columns(
            **dict.fromkeys(["member_id", *_POINTS_COLUMNS], BIGINT)
        )
        self.points = open_keyed_table("points", points_schema)
        self.by_member = open_totals("member_id")
        self.by_store = open_totals("store_id", "member_id")
        self.views = {name: open_view(name) for name in _KPI_SQL_BY_VIEW}
        self._retention = storage.RetentionPolicy(spark, keep=0)

    def read(self, name: str) -> DataFrame:
        """Read a view, excluding soft-deleted rows and tracking columns."""
        return (
            self.views[name].read().where("is_listed").drop("is_listed", "last_refresh")
        )

    def publish(self) -> None:
        """Register the current version of each view as a temporary view."""
        for name in self.views:
            self.read(name).createOrReplaceTempView(name)

    def headlines(self, name: str) -> DataFrame:
        """Return a view's KPIs, using column names common to both views."""
        table = self.views[name]
        df = table.read().where("is_listed").withColumn("headline", _kpi_struct(name))
        kpis = df.select(lit(name), *table.key, "headline.*", "last_refresh")
        return kpis.toDF("view_name", "row_id", *_KPI_COLUMNS, "last_refresh")

    def log(self) -> DataFrame:
        """Return each refresh's start time, duration and changed row count across both replicas."""
        schema = (
            "refresh int, started_at timestamp, seconds double, changed_rows bigint"
        )
        return self.spark.read.json(child(self.folder, "refreshes"), schema)

    def seed(self, snapshot: Tables) -> None:
        """Initialise the views and their state from a snapshot, skipping tables already seeded."""
        deltas = _sales_deltas(snapshot["member_transactions"], 1)

        def seed_member_view() -> None:
            self.by_member.apply(deltas, 1)
            if not self.points.version():
                self.points.replace(
                    aggregate_points_by_member(snapshot["member_points"])
                )
            members = snapshot["loyalty_members"].withColumn("op", lit("insert"))
            totals = self.by_member.totals.read()
            points = self.points.read()
            init_view(MEMBER_VIEW, _build_member_view(members, totals, points))

        def seed_store_view() -> None:
            self.by_store.apply(deltas, 1)
            init_view(
                STORE_VIEW,
                _build_store_view(snapshot["stores"], self.by_store.totals.read()),
            )

        def init_view(name: str, df: DataFrame) -> None:
            if not self.views[name].version():
                self.views[name].replace(df.withColumn("last_refresh", lit(0)))

        self._side_by_side(
            seed_member_view,
            seed_store_view,
            lambda: self.members.seed(snapshot["loyalty_members"]),
            lambda: self.sales.seed(snapshot["member_transactions"]),
        )

    def refresh(self, feed: DataFrame, refresh_id: int) -> None:
        """Apply a change feed batch and quarantine its invalid changes."""
        start_time = time.time()
        for name in storage.list_complete_tables(
            self.spark, child(self.folder, "pending")
        ):
            self._finish(*map(int, name.split("-")))
        version = self._last_step() + 1
        changed_count = self._prepare(feed, self._pending(version, refresh_id))
        if changed_count:
            storage.mark_complete(self.spark, self._pending(version, refresh_id))
            self._finish(version, refresh_id)
        log_entry = {
            "refresh": refresh_id,
            "started_at": datetime.fromtimestamp(start_time, timezone.utc).isoformat(),
            "seconds": time.time() - start_time,
            "changed_rows": changed_count,
        }
        path = child(self.folder, "refreshes", f"{time.time_ns()}.json")
        storage.write_text(self.spark, path, json.dumps(log_entry))
        self._retention.clear(())

    def _prepare(self, feed: DataFrame, folder: str) -> int:
        """Stage a batch's changed rows with their previous versions and return the row count."""

        def stage_changes(replica: Replica, *compare_cols: str) -> int:
            pending = replica.pending(feed, *compare_cols).drop("payload")
            return storage.save(pending, child(folder, replica.table)).count()

        def quarantine(replica: Replica) -> None:
            replica.quarantine.upsert(rejected_changes(feed, replica.table))

        if not storage.exists(self.spark, folder):
            self._retention.wrote(folder)
        member_count, sales_count, *_ = self._side_by_side(
            lambda: stage_changes(self.members),
            lambda: stage_changes(self.sales, *_SALE_COLUMNS),
            lambda: quarantine(self.members),
            lambda: quarantine(self.sales),
        )
        return member_count + sales_count

    def _finish(self, version: int, refresh_id: int) -> None:
        if version <= self._last_step():
            return
        folder = self._pending(version, refresh_id)
        members = self.spark.read.parquet(child(folder, self.members.table))
        sales = self.spark.read.parquet(child(folder, self.sales.table))
        not_deleted = col("op") != "delete"
        deltas = union_all(
            [
                _sales_deltas(sales.select("stored.*").where(not_deleted), -1),
                _sales_deltas(sales.where(not_deleted), 1),
            ]
        )

        def refresh_member_view() -> None:
            self._side_by_side(
                lambda: self.members.rows.upsert(members),
                lambda: self.by_member.apply(deltas, version),
            )
            keys = union_all(df.select("member_id") for df in (members, deltas))
            tables = (
                self.members.rows,
                self.by_member.totals,
                self.points,
                self.views[MEMBER_VIEW],
            )
            *inputs, old = storage.run_concurrently(
                self.spark, lambda t: t.look_up(keys), tables
            )
            upsert_view(MEMBER_VIEW, old, _build_member_view(*inputs))

        def refresh_store_view() -> None:
            self.by_store.apply(deltas, version)
            old = self.views[STORE_VIEW].look_up(deltas)
            stores = old.select(*SCHEMAS["stores"].names)
            upsert_view(
                STORE_VIEW,
                old,
                _build_store_view(stores, self.by_store.totals.look_up(deltas)),
            )

        def upsert_view(name: str, old: DataFrame, new: DataFrame) -> None:
            if self.views[name].version() < version:
                self.views[name].upsert(_get_changed_rows(name, old, new, refresh_id))

        # Write the views last, because their versions mark the refresh as committed.
        self.sales.rows.upsert(sales)
        self._side_by_side(refresh_member_view, refresh_store_view)

    def _last_step(self) -> int:
        return min(table.version() for table in self.views.values())

    def _pending(self, version: int, refresh_id: int) -> str:
        return child(self.folder, "pending", f"{version:010d}-{refresh_id}")

    def _side_by_side(self, *actions: Callable[[], object]) -> list:
        return storage.run_concurrently(self.spark, lambda action: action(), actions)


def _sales_deltas(sales: DataFrame, sign: int) -> DataFrame:
    purchase_cents = only(to_cents("total"), is_purchase())
    metrics = (is_purchase(), is_refund(), purchase_cents.isNotNull(), purchase_cents)
    metric_cols = (
        expr.cast("bigint").alias(name) for name, expr in zip(_SUM_COLUMNS, metrics)
    )
    return sales.select(*_SALE_COLUMNS[:3], *metric_cols, lit(sign).alias("sign"))


def _build_member_view(
    members: DataFrame, totals: DataFrame, points: DataFrame
) -> DataFrame:
    unpriced_purchases = col("purchase_count") - col("priced_purchases")
    metrics = {
        "transaction_count": or_zero("row_count"),
        "spend_cents": only("revenue_cents", col("row_count") > unpriced_purchases),
        "first_visit": col("min_transaction_date"),
        "last_visit": col("max_transaction_date"),
    }
    return (
        members.join(totals, "member_id", "left")
        .join(points, "member_id", "left")
        .fillna(0, _POINTS_COLUMNS)
        .withColumns(metrics)
        .select(*summary_columns(), (col("op") != "delete").alias("is_listed"))
    )


def _build_store_view(stores: DataFrame, totals: DataFrame) -> DataFrame:
    column_mapping = {
        "row_count": "transaction_count",
        "distinct_member_id": "unique_members",
        "min_transaction_date": "first_transaction_date",
        "max_transaction_date": "last_transaction_date",
    }
    return (
        stores.join(totals, "store_id", "left")
        .fillna(0, ["row_count", "distinct_member_id", *_SUM_COLUMNS])
        .withColumnsRenamed(column_mapping)
        .withColumn(
            "avg_purchase", try_divide(from_cents("revenue_cents"), "priced_purchases")
        )
        .select(*performance_columns(), lit(True).alias("is_listed"))
    )


def _kpi_struct(name: str) -> Column:
    return F.expr(f"struct({_KPI_SQL_BY_VIEW[name]})")


def _get_changed_rows(
    name: str, old: DataFrame, new: DataFrame, refresh_id: int
) -> DataFrame:
    """Return new or changed rows, keeping ``last_refresh`` where the visible KPIs are unchanged."""
    key = new.columns[0]
    row_struct = struct(*new.columns)
    kpis = only(_kpi_struct(name), col("is_listed"))
    previous = old.select(
        key, row_struct.alias("whole"), kpis.alias("shown"), "last_refresh"
    )
    retained_refresh_id = when(equal_null(kpis, "shown"), col("last_refresh"))
    return (
        new.join(previous, key, "left")
        .where(~equal_null(row_struct, "whole"))
        .withColumn("last_refresh", coalesce(retained_refresh_id, lit(refresh_id)))
    )
