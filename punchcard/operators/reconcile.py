"""Reconcile a migrated table against its source."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import DataType

from punchcard.functions.arithmetic import sum_columns
from punchcard.functions.money import sum_money
from punchcard.operators.conform import can_widen
from punchcard.sources.literals import literal_table


def reconcile(
    source: DataFrame, target: DataFrame, sum_cols: Collection[str] = ()
) -> DataFrame:
    """Compare data types, non-null counts and sums, returning one row per column of either table.

    ``schema_status`` is 'same', 'compatible' (widened), 'retyped', 'missing' (source only) or
    'extra' (target only). Only columns in ``sum_cols`` are summed, exact to the cent. Each
    table is read once.
    """
    source_types, target_types = (
        {f.name: f.dataType for f in df.schema} for df in (source, target)
    )
    statuses = literal_table(
        source.sparkSession,
        [
            (name, _schema_status(source_types.get(name), target_types.get(name)))
            for name in source_types | target_types
        ],
        "column_name string, schema_status string",
    )
    is_match = (
        col("schema_status").isin("same", "compatible")
        & col("source_filled").eqNullSafe(col("target_filled"))
        & col("source_sum").eqNullSafe(col("target_sum"))
    )
    return (
        statuses.join(_profile(source, "source", sum_cols), "column_name", "left")
        .join(_profile(target, "target", sum_cols), "column_name", "left")
        .select(
            "column_name",
            "schema_status",
            F.max("source_rows").over(Window.partitionBy()).alias("source_rows"),
            F.max("target_rows").over(Window.partitionBy()).alias("target_rows"),
            "source_filled",
            "target_filled",
            "source_sum",
            "target_sum",
            is_match.alias("agrees"),
        )
    )


def _schema_status(source_type: DataType | None, target_type: DataType | None) -> str:
    if source_type is None or target_type is None:
        return "extra" if source_type is None else "missing"
    if source_type.simpleString() == target_type.simpleString():
        return "same"
    return "compatible" if can_widen(source_type, target_type) else "retyped"


def _profile(df: DataFrame, side: str, sum_cols: Collection[str]) -> DataFrame:
    def build_metrics(name: str) -> Column:
        column = df[f"`{name}`"]
        total = sum_money(column.try_cast("double")) if name in sum_cols else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias(f"{side}_rows"),
            count(column).alias(f"{side}_filled"),
            total.cast("double").alias(f"{side}_sum"),
        )

    return df.agg(array(*map(build_metrics, df.columns)).alias("all")).select(
        inline("all")
    )
