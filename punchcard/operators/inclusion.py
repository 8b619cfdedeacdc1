"""Discover unique keys and foreign keys (inclusion dependencies) from table data.

One pass sketches each column as a bounded set of buckets of similar values, each with a row count
and a HyperLogLog. Sketches are partially aggregated before the shuffle. A row whose bucket is
absent from a key must be an orphan, so the sketches prune most pairs with no false negatives. Only
the remaining columns have their values shuffled, once, to compute exact overlaps for all pairs.
"""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    left,
    length,
    lit,
    log,
    pmod,
    row_number,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from punchcard.functions.arithmetic import or_zero, total
from punchcard.operators.relational import union_all
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import stage

_BUCKETS = 4096
# Numbers share a bucket if they are within about this factor of each other.
_BUCKET_RATIO = 1.02

# Reject a key candidate if its estimated distinct ratio is below the minimum, which is ten
# standard errors below the ratio of a unique column.
_ESTIMATE_ERROR = 0.05
_MIN_KEY_DISTINCT_RATIO = 0.5

_CELL_SCHEMA = "column int, number bigint, text string"


class Field(NamedTuple):
    """An integer or string column of a table."""

    table_name: str
    column_name: str
    is_text: bool


class Candidates(NamedTuple):
    """Key and foreign key candidates left after pruning, as indices into the field list."""

    keys: set[int]
    links: set[tuple[int, int]]


def comparable_fields(tables: Mapping[str, DataFrame]) -> list[Field]:
    """List every integer and string column of the tables."""
    return [
        Field(name, column.name, isinstance(column.dataType, StringType))
        for name, df in tables.items()
        for column in df.schema
        if isinstance(column.dataType, IntegralType | StringType)
    ]


def discover_keys_and_links(
    tables: Mapping[str, DataFrame], max_orphan_ratio: float
) -> DataFrame:
    """Return one row per ``finding``: a unique 'key', or a foreign key 'link' to another table.

    A key is non-empty, non-null and unique. A link joins integers to integers or strings to
    strings, and at most ``max_orphan_ratio`` of its non-null rows have no match in the key.
    ``coverage`` is the fraction of key values it references. Small integers match many keys by
    chance, so ``link_rank`` ranks a column's links by coverage, then orphan count, then key name.
    """
    spark = next(iter(tables.values())).sparkSession
    fields = comparable_fields(tables)
    keys, links = sketch_candidates(tables, max_orphan_ratio)
    overlaps = _exact_overlaps(tables, keys | {column for column, _ in links}, keys)
    column_stats = {
        column: counts
        for (column, other), counts in overlaps.items()
        if column == other
    }
    keys = {key for key in keys if column_stats[key][0] == column_stats[key][1]}

    findings = [
        ("key", *fields[key][:2], *column_stats[key], *[None] * 5) for key in keys
    ]
    for column, key in links:
        (non_null, _), (matched, referenced) = column_stats[column], overlaps.get(
            (column, key), (0, 0)
        )
        if key in keys and _within_orphan_tolerance(
            matched, non_null, max_orphan_ratio
        ):
            metrics = (
                non_null - matched,
                (non_null - matched) / non_null,
                referenced / column_stats[key][1],
            )
            findings.append(
                (
                    "link",
                    *fields[column][:2],
                    *column_stats[column],
                    *fields[key][:2],
                    *metrics,
                )
            )
    schema = """
        finding string, table_name string, column_name string, filled_rows bigint,
        distinct_values bigint, parent_table string, parent_column string, orphan_rows bigint,
        orphan_share double, coverage double"""
    rank_window = Window.partitionBy("finding", "table_name", "column_name").orderBy(
        desc("coverage"), "orphan_rows", "parent_table", "parent_column"
    )
    rank = when(col("finding") == "link", row_number().over(rank_window))
    return literal_table(spark, findings, schema).withColumn("link_rank", rank)


def sketch_candidates(
    tables: Mapping[str, DataFrame], max_orphan_ratio: float
) -> Candidates:
    """Use column sketches to find possible keys and possible (column, key) foreign key pairs."""
    fields = comparable_fields(tables)
    row_count = col("rows")
    is_not_null = isnotnull("bucket")
    approx_distinct = approx_count_distinct(xxhash64("number", "text"), _ESTIMATE_ERROR)
    sketches = stage(
        _unpivot_columns(tables, set(range(len(fields))))
        .groupBy("column", _value_bucket().alias("bucket"))
        .agg(count("*").alias("rows"), approx_distinct.alias("values"))
    )
    agg_exprs = (
        total(row_count),
        total(row_count, is_not_null),
        total("values", is_not_null),
    )
    column_stats = {
        column: counts
        for column, *counts in sketches.groupBy("column").agg(*agg_exprs).collect()
    }
    keys = {
        c
        for c, (n, non_null, distinct) in column_stats.items()
        if n == non_null <= distinct / _MIN_KEY_DISTINCT_RATIO
    }

    key_buckets = sketches.where(col("column").isin(keys)).selectExpr(
        "column AS key", "bucket"
    )
    bucket_overlaps = (
        sketches.join(key_buckets, "bucket")
        .groupBy("column", "key")
        .agg(total(row_count))
    )
    max_matches = {
        (column, key): matched for column, key, matched in bucket_overlaps.collect()
    }
    links = {
        (column, key)
        for column, (_, non_null, _) in column_stats.items()
        for key in keys
        if fields[column].table_name != fields[key].table_name
        and fields[column].is_text == fields[key].is_text
        and _within_orphan_tolerance(
            max_matches.get((column, key), 0), non_null, max_orphan_ratio
        )
    }
    return Candidates(keys, links)


def _exact_overlaps(
    tables: Mapping[str, DataFrame], columns: set[int], keys: set[int]
) -> dict[tuple[int, int], tuple[int, int]]:
    """Count each column's rows and distinct values found in each key and in the column itself."""
    columns_by_value = (
        _unpivot_columns(tables, columns)
        .dropna("all", subset=["number", "text"])
        .groupBy("number", "text", "column")
        .count()
        .groupBy("number", "text")
        .agg(collect_list(struct("column", "count")).alias("holders"))
    )
    matching_keys = array_intersect(
        "holders.column", lit(sorted(keys)).cast("array<int>")
    )
    pairs = (
        columns_by_value.select(inline("holders"), matching_keys.alias("keys"))
        .withColumn("other", explode(array_union("keys", array("column"))))
        .groupBy("column", "other")
        .agg(F.sum("count"), count("*"))
    )
    return {
        (column, other): (matched, distinct)
        for column, other, matched, distinct in pairs.collect()
    }


def _unpivot_columns(tables: Mapping[str, DataFrame], columns: set[int]) -> DataFrame:
    """Unpivot the given columns to one row per cell, with the value in ``number`` or ``text``."""
    fields = comparable_fields(tables)
    dfs = [literal_table(next(iter(tables.values())).sparkSession, [], _CELL_SCHEMA)]

    def to_struct(column: int) -> Column:
        value = col(f"`{fields[column].column_name.replace('`', '``')}`")
        null = lit(None)
        pair = (null, value) if fields[column].is_text else (value, null)
        return struct(lit(column), *pair).cast(dfs[0].schema)

    for name, df in tables.items():
        if structs := [
            to_struct(column)
            for column in sorted(columns)
            if fields[column].table_name == name
        ]:
            dfs.append(df.select(inline(array(*structs))))
    return union_all(dfs)


def _value_bucket() -> Column:
    """Bucket numbers on a log scale, and strings by a hash of their length and prefix."""
    number = col("number").cast("double")
    text = col("text")
    number_bucket = signum(number) * ceil(log(_BUCKET_RATIO, F.abs(number) + 1))
    text_bucket = pmod(xxhash64(length(text), left(text, lit(3))), lit(_BUCKETS))
    return when(text.isNotNull(), text_bucket).otherwise(number_bucket.cast("bigint"))


def _within_orphan_tolerance(
    matched: int, non_null: int, max_orphan_ratio: float
) -> bool:
    return (
        non_null > 0 and non_null - matched <= Decimal(str(max_orphan_ratio)) * non_null
    )
