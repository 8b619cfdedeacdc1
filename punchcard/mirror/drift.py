"""Schema evolution for any number of columns added to the source since the snapshot."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import only, or_zero
from punchcard.functions.json_fields import (
    extract_raw_json_fields,
    unquote_json_value,
    json_skeleton,
    json_type,
)
from punchcard.mirror.feed import MIRRORED_TABLES, get_valid_changes, get_latest_records
from punchcard.mirror.replica import Replica
from punchcard.operators.changes import apply_changes
from punchcard.operators.relational import union_all
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import SCHEMAS, STRING, columns, primary_key
from punchcard.sources.storage import (
    Target,
    child,
    run_concurrently,
    resolve_output_folder,
    stage,
)
from punchcard.sources.tables import Source, open_tables, write_tables

# Column names reserved for internal use by replicas and their merges.
_WORKING_COLUMNS = ("last_change_seq", "op", "payload", "fields", "stored")

_DOUBLE_DIGITS = 17


def schema_drift(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Detect new columns in the feed, write both replicas with them, and report their completeness.

    A column is inferred as boolean, bigint or double if all its values fit that type, and as string
    otherwise. It is null for rows that have not changed since it first appeared.
    """
    tables = open_tables(spark, source)
    feed_df = tables["mirror_changes"]
    folder = resolve_output_folder(spark, target, "schema_drift")

    def evolve_table(table: str) -> DataFrame:
        profile_df = stage(profile_new_columns(feed_df, table))
        ordered_df = profile_df.orderBy("first_change_seq", "column_name").select(
            "column_name", "kinds"
        )
        types = {
            name: _infer_sql_type(set(json_types))
            for name, json_types in ordered_df.collect()
        }
        latest_df = get_latest_records(feed_df, table)
        extended_df = _with_payload_fields(
            latest_df, _assign_column_names(types, SCHEMAS[table].names), types
        )
        evolved_df = apply_changes(
            tables[table], extended_df.drop("payload"), primary_key(table)
        )
        replica_df = write_tables(tables, folder, {table: evolved_df}).as_stored(table)

        counts_df = (
            _extract_undeclared_fields(latest_df, table)
            .groupBy("column_name")
            .agg(count("kind").alias("n"))
        )
        return profile_df.join(counts_df, "column_name", "left").select(
            lit(table).alias("table_name"),
            "column_name",
            "first_change_seq",
            "change_count",
            or_zero("n").alias("filled_rows"),
            (lit(replica_df.count()) - or_zero("n")).alias("null_rows"),
        )

    return union_all(run_concurrently(spark, evolve_table, MIRRORED_TABLES))


def profile_new_columns(feed_df: DataFrame, table: str) -> DataFrame:
    """Profile undeclared fields in valid upserts: first change, change count and JSON types."""
    return (
        _extract_undeclared_fields(
            get_valid_changes(feed_df, table), table, "change_seq"
        )
        .groupBy("column_name")
        .agg(
            F.min("change_seq").alias("first_change_seq"),
            count_distinct("change_seq").alias("change_count"),
            collect_set("kind").alias("kinds"),
        )
    )


class EvolvingReplica(Replica):
    """A replica, stored under ``<folder>/evolving``, that adds a column for each new payload field.

    Added columns are strings because a later batch may contain any type. JSON strings are unquoted
    and other values are kept as JSON text. ``added`` maps each field to its column and is persisted
    before any row that depends on it. Older rows are not rewritten and read as null in new columns.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        folder = child(folder, "evolving")
        super().__init__(spark, folder, table)
        mapping_schema = columns(field=STRING, stored_as=STRING)
        self._names = KeyedTable(
            spark, child(folder, f"{table}_columns"), mapping_schema, ["field"]
        )
        self.added: dict[str, str] = {}
        self._widen(dict(sorted(self._names.read().collect())))

    def commit(self, pending_df: DataFrame, feed_df: DataFrame) -> None:
        """Add the batch's new columns to the schema, populate them and upsert the pending rows."""
        skeleton = json_skeleton("payload").alias("payload")
        skeletons_df = (
            get_valid_changes(feed_df, self.table).select("op", skeleton).distinct()
        )
        fields_df = _extract_undeclared_fields(skeletons_df, self.table).select(
            "column_name"
        )
        new_fields = sorted(
            {name for name, in fields_df.distinct().collect()} - self.added.keys()
        )
        if new_fields:
            column_mapping = _assign_column_names(new_fields, self.rows.schema.names)
            self._names.upsert(
                literal_table(self.spark, column_mapping.items(), self._names.schema)
            )
            self._widen(column_mapping)
        super().commit(_with_payload_fields(pending_df, self.added, {}), feed_df)

    def added_cells(self) -> DataFrame:
        """Unpivot the added columns into one row per non-null value."""
        fields = lit(list(self.added)).cast("array<string>")
        values = array(*self.added.values()).cast("array<string>")
        return (
            self.read()
            .where(isnotnull("last_change_seq"))
            .select(
                self.key,
                "last_change_seq",
                posexplode(values).alias("place", "value_text"),
            )
            .where(isnotnull("value_text"))
            .select(
                lit(self.table).alias("table_name"),
                col(self.key).alias("row_id"),
                get(fields, "place").alias("column_name"),
                "last_change_seq",
                "value_text",
            )
        )

    def _widen(self, column_mapping: Mapping[str, str]) -> None:
        self.added |= column_mapping
        new_columns = columns(**dict.fromkeys(column_mapping.values(), STRING))
        self.rows.schema = StructType([*self.rows.schema, *new_columns])


def _extract_undeclared_fields(
    changes_df: DataFrame, table: str, *keep_cols: str
) -> DataFrame:
    """Explode undeclared upsert fields into ``column_name`` and ``kind`` (null for JSON nulls)."""
    value_type = _kind(col("value"))
    return (
        changes_df.where(col("op") != "delete")
        .select(
            *keep_cols,
            explode_outer(extract_raw_json_fields("payload")).alias(
                "column_name", "value"
            ),
        )
        .where(~col("column_name").isin(SCHEMAS[table].names))
        .select(
            *keep_cols,
            "column_name",
            only(value_type, value_type != "null").alias("kind"),
        )
    )


def _kind(value: Column) -> Column:
    """Return a value's JSON type, classifying numbers by the SQL type that can represent them."""
    digits = regexp_replace(value, r"^[-0.]+|\.|[eE].*", "")
    fits_double = (length(digits) <= _DOUBLE_DIGITS) & ~value.rlike(r"[eE][-+]?\d{3}")
    return (
        when(json_type(value) != "number", json_type(value))
        .when(value.rlike(r"^-?\d+$") & value.try_cast("bigint").isNotNull(), "integer")
        .when(fits_double, "number")
        .otherwise("long number")
    )


def _assign_column_names(
    fields: Iterable[str], existing_cols: Iterable[str]
) -> dict[str, str]:
    """Map each field to a column name, sanitizing special characters and resolving collisions."""
    # Spark column names are case-insensitive, so "Tier" would collide with "tier".
    used_names = {name.lower() for name in (*existing_cols, *_WORKING_COLUMNS)}
    column_mapping = {}
    for field in fields:
        name = re.sub(
            r"^(?![a-zA-Z0-9])", "field", re.sub(r"\W", "_", field, flags=re.ASCII)
        )
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_mapping[field] = name
    return column_mapping


def _with_payload_fields(
    df: DataFrame, column_mapping: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Extract payload fields into their mapped columns, cast to ``types`` (string by default)."""
    column_exprs = {
        name: unquote_json_value(col("fields")[field]).try_cast(
            types.get(field, "string")
        )
        for field, name in column_mapping.items()
    }
    fields = only(extract_raw_json_fields("payload"), col("op") != "delete")
    return df.withColumn("fields", fields).withColumns(column_exprs).drop("fields")


def _infer_sql_type(json_types: set[str]) -> str:
    if json_types == {"boolean"}:
        return "boolean"
    if json_types == {"integer"}:
        return "bigint"
    return "double" if json_types and json_types <= {"integer", "number"} else "string"
