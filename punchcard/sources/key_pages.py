"""Parquet point lookups using predicate pushdown and page skipping.

Files are sorted by key and written in small pages, each with min/max key statistics. Each row
group also has a Bloom filter on the key. A scan with a pushed-down key filter skips row groups that
contain none of the keys, and decodes about one page per key in the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

PAGE_ROWS = 512

# Spark pushes longer IN lists down as a set, and Parquet prunes pages only by the set's min/max.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_KEYS_PER_IN_LIST = 128


def lookup_write_options(column: str) -> dict[str, str]:
    """Return Parquet write options tuned for point lookups on ``column``."""
    return {
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Keep the rate low, since every key in a batch is another chance of a false positive.
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        # With dictionary encoding, every key lookup would decode the entire dictionary.
        f"parquet.enable.dictionary#{column}": "false",
    }


def build_key_filter(spark: SparkSession, column: str, keys: Sequence[int]) -> Column:
    """Build a Parquet pushdown predicate matching ``column`` against sorted integer ``keys``.

    The predicate is a binary search tree of IN lists, which keeps the expression shallow. Long
    lists are much faster to plan, so the IN pushdown threshold is raised unless it is already set.
    """
    if spark.conf.get(_IN_FILTER_THRESHOLD_CONF, None) is None:
        spark.conf.set(_IN_FILTER_THRESHOLD_CONF, _MAX_KEYS_PER_IN_LIST)
    max_keys = max(
        min(int(spark.conf.get(_IN_FILTER_THRESHOLD_CONF)), _MAX_KEYS_PER_IN_LIST), 1
    )

    def build_predicate(keys: Sequence[int]) -> str:
        if len(keys) <= max_keys:
            return f"`{column}` IN ({', '.join(f'{key}L' for key in keys)})"
        lower = keys[: len(keys) // 2]
        upper = keys[len(keys) // 2 :]
        lower_predicate = f"`{column}` <= {lower[-1]}L AND {build_predicate(lower)}"
        return f"({lower_predicate} OR `{column}` >= {upper[0]}L AND {build_predicate(upper)})"

    return expr(build_predicate(keys))
