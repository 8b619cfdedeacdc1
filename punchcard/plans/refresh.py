"""The nightly refresh: load, apply the change feed, publish, check and summarise."""

import json
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from punchcard.functions.arithmetic import sum_columns, total
from punchcard.functions.codes import is_active_member
from punchcard.functions.money import from_cents
from punchcard.mirror.feed import MIRRORED_TABLES, apply_change_feed, rejected_changes
from punchcard.operators.relational import union_all
from punchcard.plans.load import validate_tables
from punchcard.programme import AS_OF
from punchcard.quality import checks
from punchcard.quality.limits import Limits
from punchcard.sources import storage
from punchcard.sources.schemas import SNAPSHOT_TABLES
from punchcard.sources.storage import Target, child
from punchcard.sources.tables import (
    FolderTables,
    Source,
    Tables,
    open_tables,
    write_tables,
)
from punchcard.summaries import with_points_metrics, with_purchase_metrics
from punchcard.views.publish import VIEW_COLUMNS
from punchcard.views.releases import open_releases

_PUBLISHED_RUN_FILE = "published_run.txt"


def nightly_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    run_id: str | None = None,
    schema: str | None = None,
    limits: Limits = checks.DEFAULT_LIMITS,
) -> DataFrame:
    """Load the snapshot, apply the change feed, publish views, check quality and summarise by tier.

    Each run writes to ``runs/<run_id>``: the loaded ``snapshot``, the ``merged`` members and
    transactions, quarantined changes, quality results, the summary and the ``stages`` log. Only the
    publish stage points the views in ``schema`` and :func:`open_published_tables` at the new run.
    The previous run is served until then, including when an earlier stage fails.

    Rerunning a ``run_id`` resumes from its first incomplete stage. The default ID is derived from
    ``as_of`` and the source files, so a changed extract starts a new run. A source without files
    gets a new default ID every time.
    """
    source_tables = open_tables(spark, source)
    releases = open_releases(spark, target, schema, "nightly_refresh")
    run_id = (
        run_id
        or f"{as_of}-{source_tables.edition([*SNAPSHOT_TABLES, 'mirror_changes'])}"
    )
    run_folder = child(releases.folder, "runs", run_id)
    snapshot = FolderTables(spark, child(run_folder, "snapshot"))

    def load() -> None:
        write_tables(
            source_tables,
            snapshot.folder,
            validate_tables(source_tables, SNAPSHOT_TABLES),
        )

    def merge() -> None:
        snapshot_with_feed = snapshot.replacing(
            mirror_changes=source_tables["mirror_changes"]
        )
        merged = {
            table: apply_change_feed(snapshot_with_feed, table)
            for table in MIRRORED_TABLES
        }
        write_tables(source_tables, child(run_folder, "merged"), merged)

    def quarantine() -> None:
        rejected = (
            rejected_changes(source_tables["mirror_changes"], table)
            for table in MIRRORED_TABLES
        )
        storage.save(union_all(rejected), child(run_folder, "quarantine"))

    def publish() -> None:
        releases.store(run_id, run_tables, as_of)
        with releases.switching_to(run_id):
            storage.write_text(
                spark, child(releases.folder, _PUBLISHED_RUN_FILE), run_id
            )
        for name in VIEW_COLUMNS:
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {releases.schema}.{name}"
            )

    def check() -> None:
        storage.save_tables(
            child(run_folder, "quality"),
            row_counts=checks.census_checks(spark, run_tables, limits=limits),
            foreign_keys=checks.foreign_key_checks(spark, run_tables, limits=limits),
            null_rates=checks.null_rate_checks(spark, run_tables, limits=limits),
        )

    stage_log = StageLog(spark, child(run_folder, "stages"))
    stage_log.run_once("load", load)
    stage_log.run_once("merge", merge)
    stage_log.run_once("quarantine", quarantine)
    run_tables = _open_run_tables(spark, run_folder)
    # Always publish, because a resumed run may be in a different session or catalog.
    stage_log.run("publish", publish)
    stage_log.run_once("check", check)
    summary_df = tier_summary(run_tables)
    stage_log.run_once(
        "summarise", lambda: storage.save(summary_df, child(run_folder, "summary"))
    )
    return spark.read.schema(summary_df.schema).parquet(child(run_folder, "summary"))


def open_published_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables last published to ``folder`` by a nightly refresh, for use as a job source."""
    run_id = spark.read.text(child(folder, _PUBLISHED_RUN_FILE)).first().value
    return _open_run_tables(spark, child(folder, "runs", run_id))


def _open_run_tables(spark: SparkSession, run: str) -> Tables:
    merged = FolderTables(spark, child(run, "merged"))
    snapshot = FolderTables(spark, child(run, "snapshot"))
    return snapshot.replacing(**{table: merged[table] for table in MIRRORED_TABLES})


def tier_summary(tables: Tables) -> DataFrame:
    """Aggregate member counts, transaction counts, revenue and points balances by tier."""
    members_df = with_purchase_metrics(
        tables["loyalty_members"], tables["member_transactions"]
    )
    return (
        with_points_metrics(members_df, tables["member_points"])
        .groupBy("tier")
        .agg(
            count("*").alias("members"),
            count_if(is_active_member()).alias("active_members"),
            *sum_columns("transaction_count"),
            from_cents(total("spend_cents")).alias("revenue"),
            *sum_columns("points_balance"),
        )
    )


class StageLog:
    """Log of a run's stage outcomes, stored as JSON files that ``spark.read.json`` can load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run_once(self, stage: str, action: Callable[[], object]) -> None:
        """Run a stage unless it has already succeeded."""
        if not storage.exists(self.spark, child(self.folder, f"{stage}.json")):
            self.run(stage, action)

    def run(self, stage: str, action: Callable[[], object]) -> None:
        """Run a stage and log its status and duration. Each failed attempt is logged separately."""
        started_at = time.time()

        def log_outcome(file_name: str, status: str, error: str | None = None) -> None:
            timing = {"started_at": started_at, "seconds": time.time() - started_at}
            outcome = json.dumps(
                {"stage": stage, "status": status, **timing, "error": error}
            )
            storage.write_text(
                self.spark, child(self.folder, f"{file_name}.json"), outcome
            )

        try:
            action()
        except Exception as error:
            log_outcome(
                f"{stage}-failed-{time.time_ns()}",
                "failed",
                f"{type(error).__name__}: {error}",
            )
            raise
        log_outcome(stage, "succeeded")
