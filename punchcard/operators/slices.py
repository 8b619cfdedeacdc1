"""Assign rows to sort-key ranges (slices) of roughly equal size without shuffling them."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from punchcard.functions import ColumnOrName, as_column

_SAMPLED_PER_SLICE = 32


def with_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based slice ID that increases with ``order_by``, nulls last.

    Slice boundaries are computed once from a bounded sample of the keys and embedded in the plan as
    literals. A row's slice therefore depends only on its key and is stable across recomputation.
    """
    keys_df = df.select(*order_by).toDF(
        *(f"key_{index}" for index in range(len(order_by)))
    )
    key_hash = xxhash64(*keys_df.columns)
    sample_df = keys_df.groupBy(
        pmod(key_hash, lit(num_slices * _SAMPLED_PER_SLICE))
    ).agg(*(min_by(column, key_hash).alias(column) for column in keys_df.columns))
    sorted_keys = sort_array(collect_list(_sort_key(keys_df.columns)))
    boundary_keys = F.filter(
        sorted_keys, lambda _, i: (i > 0) & (i % _SAMPLED_PER_SLICE == 0)
    )
    bounds_df = sample_df.agg(boundary_keys.alias("bounds"))
    bounds = json.loads(bounds_df.select(to_json("bounds")).first()[0])

    # Binary search with one projection per bit of the slice ID, holding only that level's bounds.
    sliced_df = df.withColumn(output_col, lit(0))
    slice_id = col(output_col)
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        bounds_json = lit(json.dumps(bounds[step - 1 :: 2 * step]))
        bound = get(
            from_json(bounds_json, bounds_df.schema["bounds"].dataType), slice_id
        )
        next_bit = when(bound <= _sort_key(order_by), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(output_col, 2 * slice_id + next_bit)
    return sliced_df


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    parts = (
        part for column in order_by for part in (isnull(column), as_column(column))
    )
    return struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
