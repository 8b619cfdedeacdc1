"""Streaming aggregations over new transactions and points ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import only, sum_columns
from punchcard.functions.codes import is_purchase, is_refund
from punchcard.functions.dates import utc_date
from punchcard.functions.money import from_cents, sum_money, to_cents
from punchcard.operators.relational import union_all
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.schemas import BIGINT, columns
from punchcard.sources.storage import Target, child, resolve_output_folder
from punchcard.sources.tables import Source, open_tables
from punchcard.streaming.run import run_streams
from punchcard.summaries import aggregate_points_by_member

_SECONDS_PER_RANGE = 90 * 24 * 60 * 60


def daily_sales(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate counts, revenue and refunds by date and region, from batch or streaming input."""
    return (
        transactions.where(isnotnull("transaction_date"))
        .join(stores.select("store_id", "region"), "store_id", "left")
        .groupBy("transaction_date", "region")
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_purchase()).alias("purchase_count"),
            sum_money("total", is_purchase()).alias("revenue"),
            sum_money(F.abs("total"), is_refund()).alias("refunds"),
        )
    )


def live_sales_by_region(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert sales totals by date and region into the ``daily_sales`` table and return it.

    There is no watermark: a transaction counts toward its own date however late it is posted, and
    the state is only one row per day and region. Rows with no date go to ``undated_transactions``.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "live_sales")
    transactions = tables.stream("member_transactions")
    totals = daily_sales(transactions, tables["stores"])
    sink = KeyedTable(
        spark, child(folder, "daily_sales"), totals.schema, totals.columns[:2]
    )
    undated_writer = transactions.where(isnull("transaction_date")).writeStream.format(
        "parquet"
    )
    writers = {
        "daily_sales": _build_upsert_writer(sink, totals),
        "undated_transactions": undated_writer.option(
            "path", child(folder, "undated_transactions")
        ),
    }
    run_streams(folder, every, writers)
    return sink.read()


def live_store_postings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    window: str = "1 day",
    every: str | None = None,
) -> DataFrame:
    """Upsert totals by store and tumbling ``window`` into ``store_postings`` and return the table.

    Windows use posting time, which reveals POS terminals that stop reporting or upload a backlog.
    Each batch is added to the stored totals of the affected windows. There is no watermark, so
    late rows always count and clock skew on one terminal does not affect the others. Rows without
    a posting time or a known store are quarantined in ``unposted`` with a ``reason``.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "live_postings")
    stores = tables["stores"].select(
        "store_id", "store_name", "region", lit(True).alias("known")
    )
    postings = tables.stream("member_transactions").join(stores, "store_id", "left")
    reason = when(isnull("created_at"), "no posting time")
    reason = reason.when(isnull("known"), "unknown store")
    postings = postings.withColumn("reason", reason).drop("known")
    valid_postings = postings.where("reason IS NULL").select(
        F.window("created_at", window)["start"].alias("window_start"),
        *stores.columns[:3],
        lit(1).cast("bigint").alias("transaction_count"),
        (col("transaction_date") < utc_date("created_at"))
        .cast("bigint")
        .alias("posted_late"),
        only(to_cents("total"), is_purchase()).alias("cents"),
    )
    key = ["window_start", "store_id"]
    schema = StructType([*valid_postings.schema, *columns(last_batch=BIGINT)])
    ranges = RangePartitioning("window_start", _SECONDS_PER_RANGE)
    sink = KeyedTable(
        spark, child(folder, "store_postings"), schema, key, ranges=ranges
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            union_all([batch_df, sink.look_up(batch_df)])
            .groupBy(*key)
            .agg(
                *(
                    max_by(n, isnull("last_batch")).alias(n)
                    for n in ("store_name", "region")
                ),
                *sum_columns("transaction_count", "posted_late", "cents"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        # Skip totals already tagged with this batch id, so a replay after a crash is idempotent.
        pending = totals.where(~col("last_batch").eqNullSafe(batch_id))
        sink.upsert(pending.withColumn("last_batch", lit(batch_id).cast(BIGINT)))

    quarantine_writer = postings.where("reason IS NOT NULL").writeStream.format(
        "parquet"
    )
    writers = {
        "store_postings": valid_postings.writeStream.foreachBatch(merge_batch),
        "unposted": quarantine_writer.option("path", child(folder, "unposted")),
    }
    run_streams(folder, every, writers)
    return (
        sink.read()
        .withColumn("revenue", from_cents("cents"))
        .drop("cents", "last_batch")
    )


def live_points_balance(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each member's points balance into the ``points_balances`` table and return it.

    Each batch writes only the affected members. A late entry adds to the balance but does
    not replace the balance reported on an entry with a higher id.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "live_points")
    accounts = aggregate_points_by_member(tables.stream("member_points"))
    balances = accounts.drop("points_gained", "points_spent")
    sink = KeyedTable(
        spark, child(folder, "points_balances"), balances.schema, ["member_id"]
    )
    run_streams(
        folder, every, {"points_balances": _build_upsert_writer(sink, balances)}
    )
    return sink.read()


def _build_upsert_writer(
    sink: KeyedTable, aggregated_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts the groups changed by each batch. Replays are idempotent."""
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: sink.upsert(batch_df.hint("rebalance"))
    )
