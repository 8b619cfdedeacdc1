"""Per-store daily sales close, driven by the transaction stream.

Spark's watermark is global across keys, so a single bad date would close every store's days.
Instead, each store has its own watermark, persisted with its open days as streaming state. An idle
store cannot advance its watermark, so an optional timeout on posting time can close its days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import only, or_zero, sum_columns, total
from punchcard.functions.codes import is_purchase
from punchcard.functions.dates import utc_date
from punchcard.functions.money import from_cents, to_cents
from punchcard.operators.ordered import running_max, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import BIGINT, DATE, SCHEMAS, STRING, columns
from punchcard.sources.storage import (
    Target,
    child,
    run_concurrently,
    resolve_output_folder,
    save,
)
from punchcard.sources.tables import Source, open_tables
from punchcard.streaming.run import run_streams

_STORE_DAY_KEY = ["store_id", "transaction_date"]
_ENTRY_SCHEMA = columns(
    store_id=BIGINT,
    transaction_date=DATE,
    entry_type=STRING,
    transaction_id=BIGINT,
    transaction_count=BIGINT,
    cents=BIGINT,
)


def close_store_days(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    delay_days: int = 2,
    timeout_days: int | None = None,
    max_days_ahead: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Close each store-day once, record late rows as corrections, and return all ledger entries.

    A day closes when its store receives a row dated more than ``delay_days`` after it. Its entry
    then changes permanently from 'open' to 'final'. A row that arrives for a closed day becomes a
    'correction' with its transaction id. Within a batch, rows are ordered by ``created_at`` and id.
    Rows missing a store, date or posting time close no days and are quarantined in ``set_aside``.

    With ``timeout_days``, a day also closes once any store posts a row more than that many days
    after it, based on the UTC date of ``created_at``. With ``max_days_ahead``, a row dated more
    than that many days after its posting date is quarantined, so that a bad date cannot close a
    store's future days.
    """
    tables = open_tables(spark, source)
    folder = child(
        resolve_output_folder(spark, target, "close_store_days"), "store_days"
    )
    ledger = DailyCloseLedger(spark, folder, delay_days, timeout_days, max_days_ahead)
    writer = tables.stream("member_transactions").writeStream.foreachBatch(ledger.post)
    run_streams(folder, every, {"store_days": writer})
    return ledger.read()


def restated_store_days(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    delay_days: int = 2,
    timeout_days: int = 7,
    max_days_ahead: int = 1,
) -> DataFrame:
    """Close days by watermark or timeout; return booked, late and restated totals per store-day.

    Takes the same arguments as :func:`close_store_days`, but the two jobs must not share a target.
    A day with only late rows is final, with booked totals of zero.
    """
    limits = {"timeout_days": timeout_days, "max_days_ahead": max_days_ahead}
    entries = close_store_days(spark, source, target, delay_days=delay_days, **limits)
    is_late = col("entry_type") == "correction"
    cents = to_cents("revenue")
    return entries.groupBy(*_STORE_DAY_KEY).agg(
        F.every(col("entry_type") != "open").alias("is_final"),
        total("transaction_count", ~is_late).alias("booked_count"),
        from_cents(total(cents, ~is_late)).alias("booked_revenue"),
        total("transaction_count", is_late).alias("late_count"),
        from_cents(total(cents, is_late)).alias("late_revenue"),
        from_cents(total(cents)).alias("restated_revenue"),
    )


def closing_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the late row count and revenue for each candidate delay, to help tune ``delay_days``.

    Each result row is a ``delay_days`` value, and ``rows_gained`` counts the transactions for which
    it is the minimum delay needed to be on time. An unlisted delay is equivalent to the next
    shorter one listed. Rows missing a store, date or posting time are excluded; no timeout applies.
    """
    sales = open_tables(spark, source)["member_transactions"].dropna(
        subset=[*_STORE_DAY_KEY, "created_at"]
    )
    order_cols = ["created_at", "transaction_id"]
    sales = sales.select(*_STORE_DAY_KEY, *order_cols, _revenue_cents())
    with_latest = prefix_scan(
        sales, ["store_id"], order_cols, latest=running_max("transaction_date")
    )
    by_delay = with_latest.groupBy(
        datediff("latest", "transaction_date").alias("delay_days")
    )
    longer_delays = Window.orderBy(desc("delay_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    late_rows = or_zero(F.sum("rows_gained").over(longer_delays))
    return by_delay.agg(count("*").alias("rows_gained"), *sum_columns("cents")).select(
        "delay_days",
        "rows_gained",
        late_rows.alias("late_rows"),
        (late_rows / F.sum("rows_gained").over(Window.partitionBy())).alias(
            "late_share"
        ),
        from_cents(or_zero(F.sum("cents").over(longer_delays))).alias("late_revenue"),
    )


class DailyCloseLedger:
    """Manages the append-only ``closed`` and ``set_aside`` tables and the ``open_days`` state.

    Each batch writes each table once and commits ``open_days`` last. Replays are idempotent: a
    replayed batch starts from the same state and skips the tables it has already written. The
    timeout watermark is part of that state, stored as the ``open_days`` row with a null store id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_days: int = 2,
        timeout_days: int | None = None,
        max_days_ahead: int | None = None,
    ):
        if min(delay_days, timeout_days or 0, max_days_ahead or 0) < 0:
            raise ValueError("numbers of days must not be negative")
        self.spark = spark
        self.folder = folder
        self.delay_days = delay_days
        self.timeout_days = timeout_days
        self.max_days_ahead = max_days_ahead
        self.closed = KeyedTable(
            spark, child(folder, "closed"), _ENTRY_SCHEMA, _ENTRY_SCHEMA.names[:4]
        )
        quarantine_schema = StructType(
            [*SCHEMAS["member_transactions"], *columns(reason=STRING)]
        )
        self.set_aside = KeyedTable(
            spark, child(folder, "set_aside"), quarantine_schema, ["transaction_id"]
        )
        # A store's watermark is stored on its latest day, which stays open until the timeout
        # watermark passes both.
        state_schema = StructType([*_ENTRY_SCHEMA, *columns(closed_before=DATE)])
        self.open_days = KeyedTable(
            spark, child(folder, "open_days"), state_schema, _STORE_DAY_KEY
        )

    def post(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of transactions to the ledger. Batch ids start at 0."""
        if self.open_days.version() > batch_id:
            return
        days_ahead = datediff("transaction_date", utc_date("created_at"))
        reason = (
            when(isnull("store_id"), "no store")
            .when(isnull("transaction_date"), "no date")
            .when(isnull("created_at"), "no posting time")
            .when(days_ahead > lit(self.max_days_ahead), "dated ahead")
        )
        flagged_df = batch_df.withColumn("reason", reason)
        valid_sales = flagged_df.where("reason IS NULL")
        cutoff, new_cutoff = self._timer(valid_sales)
        entries = save(
            self._entries(valid_sales, cutoff, new_cutoff), child(self.folder, "batch")
        )
        writes = {
            self.closed: entries.where("entry_type <> 'open'"),
            self.set_aside: flagged_df.where("reason IS NOT NULL"),
        }
        pending_tables = [table for table in writes if table.version() <= batch_id]
        run_concurrently(
            self.spark, lambda table: table.upsert(writes[table]), pending_tables
        )
        timeout_state = literal_table(
            self.spark, [(new_cutoff,)], "closed_before date"
        ).dropna()
        self.open_days.replace(
            union_all([entries.where("entry_type = 'open'"), timeout_state])
        )

    def read(self) -> DataFrame:
        """Return all final, open and correction entries."""
        entries = union_all([self.closed.read(), self._open().drop("closed_before")])
        return entries.withColumn("revenue", from_cents("cents")).drop("cents")

    def _open(self) -> DataFrame:
        return self.open_days.read().where("store_id IS NOT NULL")

    def _timed_out_before(self, posted_at: str) -> Column:
        """Return the earliest day not timed out at a posting time, or null if no timeout is set."""
        return date_sub(utc_date(posted_at), lit(self.timeout_days).cast("int"))

    def _timer(self, sales: DataFrame) -> tuple[date | None, date | None]:
        """Return the earliest day not timed out, before and after a batch. It never decreases."""
        stored_cutoff = (
            self.open_days.read().where("store_id IS NULL").select("closed_before")
        )
        batch_cutoffs = sales.select(
            self._timed_out_before("created_at").alias("reached")
        ).dropna()
        new_cutoff = greatest(F.max("closed_before"), F.max("reached"))
        return (
            union_all([stored_cutoff, batch_cutoffs])
            .agg(F.max("closed_before"), new_cutoff)
            .first()
        )

    def _entries(
        self, sales: DataFrame, cutoff: date | None, new_cutoff: date | None
    ) -> DataFrame:
        """Aggregate the open days and a batch of sales into ledger entries."""
        day = col("transaction_date")
        open_days = self._open()
        closings = save(
            self._closings(open_days, sales), child(self.folder, "closings")
        )
        incoming = sales.select(
            *_STORE_DAY_KEY,
            _arrival_order().alias("arrival"),
            lit(1).alias("transaction_count"),
            _revenue_cents(),
        )
        is_closed_by_store = col("was_closed") | (col("arrival") > col("closed_by"))
        is_timed_out = day < greatest(
            lit(cutoff), self._timed_out_before("arrival.created_at")
        )
        is_late = (is_closed_by_store | is_timed_out).eqNullSafe(True)
        entry_type = (
            when(is_late, "correction")
            .when(day < greatest("closed_before", lit(new_cutoff)), "final")
            .otherwise("open")
        )
        late_id = only("arrival.transaction_id", is_late).alias("transaction_id")
        return (
            union_all(
                [
                    open_days.select(*_STORE_DAY_KEY, "transaction_count", "cents"),
                    incoming,
                ]
            )
            .join(closings, _STORE_DAY_KEY)
            .groupBy(
                *_STORE_DAY_KEY,
                entry_type.alias("entry_type"),
                late_id,
                "closed_before",
            )
            .agg(*sum_columns("transaction_count", "cents"))
        )

    def _closings(self, open_days: DataFrame, sales: DataFrame) -> DataFrame:
        """Return each day's ``was_closed`` flag, closing arrival (``closed_by``) and new watermark.

        Only a day's first arrival can close another day. Rows are aggregated to first arrivals
        before the window sort, so even a skewed store sends at most one row per day to its task.
        """
        day = col("transaction_date")
        watermark = col("closed_before")
        store_window = Window.partitionBy("store_id")
        later_days = store_window.orderBy(-unix_date(day))
        later_days = later_days.rangeBetween(
            Window.unboundedPreceding, -self.delay_days - 1
        )
        new_watermark = greatest(watermark, date_sub(day, self.delay_days))
        return (
            union_all(
                [
                    open_days.select(*_STORE_DAY_KEY, watermark),
                    sales.select(*_STORE_DAY_KEY, _arrival_order().alias("at")),
                ]
            )
            .groupBy(*_STORE_DAY_KEY)
            .agg(F.min("at").alias("at"), F.max(watermark).alias("closed_before"))
            .select(
                *_STORE_DAY_KEY,
                (day < F.max(watermark).over(store_window)).alias("was_closed"),
                F.min("at").over(later_days).alias("closed_by"),
                F.max(new_watermark).over(store_window).alias("closed_before"),
            )
        )


def _revenue_cents() -> Column:
    return only(to_cents("total"), is_purchase()).alias("cents")


def _arrival_order() -> Column:
    return struct("created_at", "transaction_id")
