"""Row-level diff of two large tables that avoids shuffling matching rows.

Rows are bucketed by key hash into a hash tree. A bucket's digest is the sum of its source row
hashes minus the sum of its target row hashes, so it is zero when both sides match and can be
partially aggregated before a shuffle. The search descends only into buckets with a non-zero digest,
and only the rows in mismatched leaf buckets are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType

from punchcard.functions.arithmetic import sum_columns
from punchcard.operators.conform import can_widen
from punchcard.operators.joins import broadcast_if_small
from punchcard.sources.storage import stage

_HASH_BITS = 64
_BUCKET_BYTES = 16


def row_differences(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    *,
    level_bits: int = 12,
    leaf_rows: int = 64,
) -> DataFrame:
    """Compare two tables on their common columns and return one row per mismatched key.

    ``difference`` is 'missing' (source only), 'extra' (target only), 'changed', or 'repeated' if
    the key has more rows on one side. ``changed_columns`` lists, alphabetically, the columns that
    differ between the first unmatched row of each side in sort order. Keys and values use null-safe
    comparison. Widened columns are compared by value, and other retyped columns as strings.

    Each tree level has ``2 ** level_bits`` times as many buckets as the previous one. The search
    stops once the mismatched buckets average at most ``leaf_rows`` rows.
    """
    common_cols = [name for name in source.columns if name in target.columns]
    if not key_cols or not set(key_cols) <= set(common_cols):
        raise ValueError(f"both tables must have the key columns {list(key_cols)}")
    value_cols = sorted(set(common_cols) - set(key_cols))

    def prepare_side(df: DataFrame, other_df: DataFrame, sign: int) -> DataFrame:
        def to_struct(names: Sequence[str]) -> Column:
            column_types = (
                (n, df.schema[n].dataType, other_df.schema[n].dataType) for n in names
            )
            return struct(*(_cast_to_common_type(*args) for args in column_types))

        sign_col = lit(sign).alias("sign")
        return df.select(
            to_struct(key_cols).alias("key"),
            to_struct(common_cols).alias("row"),
            sign_col,
        )

    union_df = prepare_side(source, target, 1).unionByName(
        prepare_side(target, source, -1)
    )
    union_df = union_df.withColumns(
        {
            "path": _null_safe_hash("key", key_cols),
            "digest": _null_safe_hash("row", common_cols),
        }
    )
    return _compare_rows(
        _find_candidate_rows(union_df, level_bits, leaf_rows), value_cols
    )


def _find_candidate_rows(
    union_df: DataFrame, level_bits: int, leaf_rows: int
) -> DataFrame:
    """Return the rows in leaf buckets with a non-zero digest."""
    digests_df = union_df.select("path", "digest", "sign")
    prefix_bits = 0
    while True:
        prefix_bits = min(prefix_bits + level_bits, _HASH_BITS)
        bucket = shiftrightunsigned("path", _HASH_BITS - prefix_bits)
        mismatched_df = stage(_find_mismatched_buckets(digests_df, bucket))
        bucket_count, row_count = mismatched_df.agg(
            count("*"), F.sum("row_count")
        ).first()
        if not bucket_count:
            return union_df.limit(0)
        join_args = (
            broadcast_if_small(mismatched_df, _BUCKET_BYTES),
            bucket == col("bucket"),
            "left_semi",
        )
        if row_count <= leaf_rows * bucket_count or prefix_bits == _HASH_BITS:
            return union_df.join(*join_args)
        digests_df = stage(digests_df.join(*join_args))


def _find_mismatched_buckets(digests_df: DataFrame, bucket: Column) -> DataFrame:
    # Sum the digests in 16-bit chunks to avoid overflow.
    chunks = (
        shiftright("digest", shift).bitwiseAND(0xFFFF)
        for shift in range(0, _HASH_BITS, 16)
    )
    sums = [F.sum("sign"), *(F.sum(col("sign") * chunk) for chunk in chunks)]
    return (
        digests_df.groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("row_count"), greatest(*map(F.abs, sums)).alias("digest"))
        .where("digest <> 0")
        .drop("digest")
    )


def _compare_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    source_count = col("source_rows")
    target_count = col("target_rows")
    before, after = col("before"), col("after")
    difference = (
        when(target_count == 0, "missing")
        .when(source_count == 0, "extra")
        .when(source_count == target_count, "changed")
        .otherwise("repeated")
    )
    changed_columns = concat_ws(
        ",", *(when(~before[n].eqNullSafe(after[n]), n) for n in value_cols)
    )
    return (
        df.groupBy("key", "row")
        .agg(
            count_if(col("sign") > 0).alias("source_rows"),
            count_if(col("sign") < 0).alias("target_rows"),
        )
        .groupBy("key")
        .agg(
            F.min(when(source_count > target_count, col("row"))).alias("before"),
            F.min(when(source_count < target_count, col("row"))).alias("after"),
            *sum_columns("source_rows", "target_rows"),
        )
        .where(before.isNotNull() | after.isNotNull())
        .select(
            "key.*",
            difference.alias("difference"),
            when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            source_count,
            target_count,
        )
    )


def _cast_to_common_type(
    name: str, data_type: DataType, other_type: DataType
) -> Column:
    column = col(f"`{name.replace('`', '``')}`")
    if not isinstance(data_type, AtomicType):
        return to_json(column).alias(name)
    if data_type == other_type or can_widen(other_type, data_type):
        return column
    return column.cast(
        other_type if can_widen(data_type, other_type) else "string"
    ).alias(name)


def _null_safe_hash(struct_col: str, field_names: Sequence[str]) -> Column:
    # Spark's hash functions skip nulls, so (x, null) and (null, x) would collide without null flags.
    fields = [col(struct_col)[name] for name in field_names]
    return xxhash64(*(part for field in fields for part in (field.isNull(), field)))
