"""Exact item co-occurrence counts, without exploding each basket into one row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    pmod,
    posexplode,
    size,
    xxhash64,
)

STRIPES_PER_TASK = 500_000


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item`` in the ``items`` arrays."""
    items = baskets.select(explode("items").alias("item"))
    return items.groupBy("item").agg(count("*").alias("baskets"))


def pair_counts(
    baskets: DataFrame,
    item_counts_df: DataFrame,
    min_baskets: int = 1,
    stripes_per_task: int = STRIPES_PER_TASK,
) -> DataFrame:
    """Count pairs ``item < partner`` that occur ``together`` in at least ``min_baskets`` baskets.

    ``baskets`` has a unique ``basket`` id and ``items``, a sorted array of distinct small integers.
    ``item_counts_df`` is the output of :func:`item_counts` for those baskets.

    Uses the stripes method of Lin and Dyer (2010): each basket emits one row per item, listing the
    items after it, and each item's stripes are summed as count vectors. This spreads a large basket
    across its items' tasks, and salting spreads a frequent item across tasks in proportion to its
    basket count.
    """

    def sum_stripes(batches):
        for batch in batches:
            unique_items, start_indices = np.unique(
                batch["item"].to_numpy(), return_index=True
            )
            stripes = batch["partners"]
            partners = stripes.values.to_numpy()
            offsets = stripes.offsets.to_numpy()[[*start_indices, -1]]
            partner_ids, partner_counts = [], []
            for start, end in zip(offsets, offsets[1:]):
                counts = np.bincount(partners[start:end])
                partner_ids.append(np.flatnonzero(counts).astype(np.int32))
                partner_counts.append(counts[partner_ids[-1]])
            yield pa.record_batch(
                {
                    "item": np.repeat(unique_items, [len(ids) for ids in partner_ids]),
                    "partner": np.concatenate(partner_ids),
                    "together": np.concatenate(partner_counts),
                }
            )

    frequent_items = item_counts_df.select("item", "baskets").where(
        col("baskets") >= min_baskets
    )
    salt = pmod(xxhash64("basket"), ceil(col("baskets") / stripes_per_task))
    num_partners = size("items") - col("position") - 1
    return (
        baskets.select("basket", "items", posexplode("items").alias("position", "item"))
        .where(num_partners > 0)
        .select(
            "basket",
            "item",
            F.slice("items", -num_partners, num_partners).alias("partners"),
        )
        .join(frequent_items, "item")
        .select("item", salt.alias("salt"), "partners")
        .repartition("item", "salt")
        .select("item", "partners")
        .sortWithinPartitions("item")
        .mapInArrow(sum_stripes, "item int, partner int, together bigint")
        .groupBy("item", "partner")
        .agg(F.sum("together").alias("together"))
        .where(col("together") >= min_baskets)
    )
