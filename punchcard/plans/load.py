"""Load a full snapshot of the source database into the analytics store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnull, lit

from punchcard.functions.codes import look_up
from punchcard.operators.conform import SchemaError, enforce_schema
from punchcard.operators.relational import row_counts, union_all
from punchcard.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, required_columns
from punchcard.sources.storage import (
    Target,
    run_concurrently,
    resolve_output_folder,
    require_lossless_format,
)
from punchcard.sources.tables import (
    CatalogTables,
    Source,
    Tables,
    open_tables,
    write_tables,
)

_BUCKET_KEY = "transaction_id"


def load_snapshot(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    tables: Sequence[str] = SNAPSHOT_TABLES,
    file_format: str = "parquet",
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Copy tables to a folder using their declared schemas and return row and column counts.

    Values are preserved exactly, and lossy file formats are rejected. All tables are validated
    before any is overwritten, so a bad extract leaves the previous load intact. To recover from a
    partial load, rerun the job.
    """
    source_tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "snapshot")
    loaded_tables = write_tables(
        source_tables,
        folder,
        validate_tables(source_tables, tables),
        file_format,
        partition_by,
    )
    return table_census(spark, loaded_tables, tables=tables)


def load_into_catalog(
    spark: SparkSession,
    source: Source,
    *,
    database: str,
    tables: Sequence[str] = SNAPSHOT_TABLES,
    file_format: str = "parquet",
    buckets: int | None = None,
) -> DataFrame:
    """Validate tables, copy them to a catalog database and return row and column counts.

    If ``buckets`` is set, transactions and line items are bucketed on their join key, so the largest
    join needs no shuffle. A bucket cannot be split, so leave it unset for skewed data where one
    transaction may hold a large share of the line items.
    """
    require_lossless_format(file_format)
    validated = validate_tables(open_tables(spark, source), tables)

    def write_table(name: str) -> None:
        writer = validated[name].write
        if buckets and _BUCKET_KEY in validated[name].columns:
            writer = validated[name].repartition(buckets, _BUCKET_KEY).write
            writer = writer.bucketBy(buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY)
        writer.saveAsTable(
            f"{database}.{name}", file_format, "overwrite", overwriteSchema=True
        )

    run_concurrently(spark, write_table, validated)
    return table_census(spark, CatalogTables(spark, database), tables=tables)


def validate_tables(
    source_tables: Tables, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return tables conformed to their declared schemas, or raise an error naming the violations."""

    def conform_table(name: str) -> DataFrame:
        return enforce_schema(source_tables.as_stored(name), SCHEMAS[name], name)

    conformed = dict(
        zip(names, run_concurrently(source_tables.spark, conform_table, names))
    )
    # Parquet's null-count statistics let these filters skip row groups without scanning them.
    nulls_df = union_all(
        df.where(isnull(column)).select(lit(f"{name}.{column}").alias("column"))
        for name, df in conformed.items()
        for column in required_columns(name)
    )
    if null_cols := sorted(row.column for row in nulls_df.distinct().collect()):
        raise SchemaError(f"required columns hold nulls: {', '.join(null_cols)}")
    return conformed


def table_census(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Return row and column counts for each table as stored, plus a 'TOTAL' row."""
    raw_tables = dict(
        zip(
            tables,
            run_concurrently(spark, open_tables(spark, source).as_stored, tables),
        )
    )
    column_counts = {name: len(df.columns) for name, df in raw_tables.items()}
    return (
        row_counts(raw_tables, "table_name")
        .withColumn("column_count", look_up("table_name", column_counts))
        .withColumn("table_name", explode(array("table_name", lit("TOTAL"))))
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("column_count").cast("int").alias("column_count"),
        )
    )
