"""Joins that choose a strategy based on input size and key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

BROADCAST_BYTES = 32 << 20

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 200
_ROWS_PER_TASK = 500_000


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is at most ``limit`` bytes; otherwise return it unchanged.

    Use this when the other side is much wider than the join key, so that broadcasting pays off well
    above Spark's own threshold. ``df`` is scanned once to sum ``row_bytes``, so it should be
    materialized. No hint is added if the session has disabled broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    total_bytes = df.agg(F.sum(lit(row_bytes).cast("bigint"))).first()[0] or 0
    return broadcast(df) if total_bytes <= limit else df


def estimate_task_count(rows_per_task: int, *inputs: DataFrame) -> int:
    """Estimate the task count for all inputs, at least one per core. Runs a count on each input."""
    cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, sum(df.count() for df in inputs) // rows_per_task + 1)


def estimate_join_tasks(facts: DataFrame, dimension: DataFrame) -> int | None:
    """Return the task count for :func:`shuffle_hash_join`, or None for a broadcastable dimension.

    Size estimates are too low for well-compressed data, so the row count is checked too, unless it
    would be within the limit even at one byte per row. Both sides should be materialized.
    """
    if is_broadcastable(dimension):
        if (
            _estimated_bytes(dimension) <= _ROWS_PER_TASK
            or dimension.count() <= _ROWS_PER_TASK
        ):
            return None
    return estimate_task_count(_ROWS_PER_TASK, facts, dimension)


def shuffle_hash_join(
    facts: DataFrame, dimension: DataFrame, join_keys: list[str], how: str, tasks: int
) -> DataFrame:
    """Join by building a hash table per dimension partition and streaming the facts.

    Runs at least ``tasks`` tasks. The build side cannot spill, so the join keys should be unique in
    the dimension.
    """
    facts, dimension = (
        side.repartition(tasks, *join_keys) for side in (facts, dimension)
    )
    return facts.join(dimension.hint("shuffle_hash"), join_keys, how)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id_col: str,
    how: str = "inner",
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys and null keys to avoid skew.

    Unless the dimension is small enough to broadcast, hot keys are detected by sampling the facts.
    Fact rows with a hot key are salted by ``row_id_col``, and the matching dimension row is
    replicated for every salt. Sampling affects only the partitioning, never the result.

    With ``tasks``, this uses :func:`shuffle_hash_join` regardless of the dimension's size.
    Without it, Spark sizes partitions by their compressed bytes and may sort the facts in them.
    """
    if not tasks and is_broadcastable(dimension):
        return facts.join(dimension, key, how)
    is_hot = has_hot_key(facts, key)
    num_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fact_salt = when(
        is_hot | isnull(key), pmod(F.hash(row_id_col), lit(num_salts))
    ).otherwise(0)
    dimension_salts = explode(
        sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    )
    facts = facts.withColumn("_salt", fact_salt)
    dimension = dimension.withColumn("_salt", dimension_salts)
    if tasks:
        return shuffle_hash_join(facts, dimension, [key, "_salt"], how, tasks).drop(
            "_salt"
        )
    return facts.join(dimension, [key, "_salt"], how).drop("_salt")


def has_hot_key(facts: DataFrame, key: str) -> Column:
    """Return a predicate matching the most frequent keys in a sample of the facts."""
    counts = (
        facts.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_keys = counts.where("count > 1").orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return col(key).isin([value for value, _ in hot_keys])


def filter_to_key_range(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is between the minimum and maximum key in ``parents``.

    Rows outside that range cannot match. IDs mostly increase over time, so this lets the scan of a
    table with no date column skip files outside the parents' time range.
    """
    min_key, max_key = parents.agg(F.min(key), F.max(key)).first()
    return df.where(col(key).between(lit(min_key), lit(max_key)))


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan shuffles by key, which bucketed tables can avoid."""
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
