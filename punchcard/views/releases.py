"""Persistent catalog views, backed by versioned releases that support switching and rollback."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from punchcard.mirror.feed import MIRRORED_TABLES, apply_change_feed
from punchcard.operators.conform import verify_schema
from punchcard.operators.relational import row_counts, union_all
from punchcard.programme import AS_OF
from punchcard.sources import storage
from punchcard.sources.schemas import SNAPSHOT_TABLES
from punchcard.sources.storage import Target, child
from punchcard.sources.tables import Source, Tables, open_tables
from punchcard.views.publish import VIEW_COLUMNS, build_business_views, verify_views

SCHEMA = "loyalty_views"


class ViewReleases:
    """Manage the nine views in a catalog schema, each pointing to Parquet data in one release.

    Each release is written once to its own folder. Switching or rolling back only redefines the
    views, so the data being served is never modified and a rollback needs no reload.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str = SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def lacking(self, release: str) -> list[str]:
        """Return the names of the views that are missing or incomplete in a release."""
        complete_tables = storage.list_complete_tables(self.spark, self._path(release))
        return [name for name in VIEW_COLUMNS if name not in complete_tables]

    def store(self, release: str, tables: Tables, as_of: date = AS_OF) -> None:
        """Materialize the views that are missing or incomplete in a release."""
        if missing := self.lacking(release):
            views = build_business_views(self.spark, tables, as_of=as_of)
            storage.save_tables(
                self._path(release), **{name: views[name] for name in missing}
            )

    def serve(self, release: str) -> SparkSession:
        """Point the views at a complete release and return the new session that verified them."""
        with self.switching_to(release) as reader_session:
            return reader_session

    @contextmanager
    def switching_to(self, release: str) -> Iterator[SparkSession]:
        """Switch releases like :meth:`serve`, running the ``with`` block as part of the switch.

        The stored schemas are validated before any view is changed. Any later failure, including
        one inside the ``with`` block, rolls all nine views back to their previous definitions.
        """
        if missing := self.lacking(release):
            raise RuntimeError(
                f"release {release} is not complete: it lacks {', '.join(missing)}"
            )

        def build_validated_query(name: str) -> str:
            path = storage.qualify_path(self.spark, child(self._path(release), name))
            query = f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
            verify_schema(
                self.spark.sql(query), StructType.fromDDL(VIEW_COLUMNS[name]), name
            )
            return query

        queries = storage.run_concurrently(
            self.spark, build_validated_query, VIEW_COLUMNS
        )
        schema_location = (
            child(self.folder, "catalog").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{schema_location}'"
        )
        previous_queries = storage.run_concurrently(
            self.spark, self._definition, VIEW_COLUMNS
        )
        try:
            self._define(queries)
            reader_session = self.spark.newSession()
            verify_views(reader_session, self.schema)
            yield reader_session
        except BaseException:
            self._define(previous_queries)
            raise

    def _definition(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.schema}.{name}"):
            return None
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.schema}.{name}").collect()
        return next(row.data_type for row in details if row.col_name == "View Text")

    def _define(self, queries: list[str | None]) -> None:
        view_queries = {
            f"{self.schema}.{name}": query for name, query in zip(VIEW_COLUMNS, queries)
        }
        statements = [
            (
                f"CREATE OR REPLACE VIEW {view} AS {query}"
                if query
                else f"DROP VIEW IF EXISTS {view}"
            )
            for view, query in view_queries.items()
        ]
        storage.run_concurrently(self.spark, self.spark.sql, statements)

    def _path(self, release: str) -> str:
        return child(self.folder, "releases", release)


def open_releases(
    spark: SparkSession, target: Target, schema: str | None, job: str
) -> ViewReleases:
    """Return the :class:`ViewReleases` for a job's output folder.

    A trial run (no target or schema given) uses an isolated schema so that it cannot overwrite
    the live views.
    """
    folder = storage.resolve_output_folder(spark, target, job)
    default_schema = SCHEMA if target is not None else f"{SCHEMA}_trial_{folder[-12:]}"
    return ViewReleases(spark, folder, schema or default_schema)


def rehearse_view_release(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    schema: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Deploy the views, switch to a release with the change feed applied, then roll back.

    After each ``stage``, a new session verifies the views and counts their rows.
    """
    tables = open_tables(spark, source)
    releases = open_releases(spark, target, schema, "view_releases")
    version = f"{as_of}-{tables.edition([*SNAPSHOT_TABLES, 'mirror_changes'])}"
    snapshot = f"{version}-snapshot"
    refreshed = f"{version}-refreshed"

    def switch_and_count(stage: str, release: str) -> DataFrame:
        with releases.switching_to(release) as reader_session:
            views = {
                name: reader_session.table(f"{releases.schema}.{name}")
                for name in VIEW_COLUMNS
            }
            counts_df = row_counts(views, "view_name").select(
                lit(stage).alias("stage"), "*"
            )
            return spark.createDataFrame(counts_df.toArrow())

    def stage_merged_table(table: str) -> DataFrame:
        return storage.stage(apply_change_feed(tables, table))

    releases.store(snapshot, tables, as_of)
    deployed_df = switch_and_count("deployed", snapshot)
    if releases.lacking(refreshed):
        merged_tables = dict(
            zip(
                MIRRORED_TABLES,
                storage.run_concurrently(spark, stage_merged_table, MIRRORED_TABLES),
            )
        )
        releases.store(refreshed, tables.replacing(**merged_tables), as_of)
    return union_all(
        [
            deployed_df,
            switch_and_count("switched", refreshed),
            switch_and_count("rolled_back", snapshot),
        ]
    )
