"""CDC operators. Change rows have a table's columns plus ``op``: 'insert', 'update' or 'delete'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, pmod, struct, when

from punchcard.operators.joins import shuffle_hash_join
from punchcard.operators.relational import union_all

_SALTS_PER_TASK = 16


def latest_changes(
    changes: DataFrame, key: str, sequence_col: str, *, tasks: int | None = None
) -> DataFrame:
    """Return the change with the highest sequence number for each key.

    Using an aggregate instead of a window reduces hot keys before the shuffle. It sorts full rows,
    which take many times their compressed size. If ``tasks`` is set, keys are salted to spread the
    sort evenly over that many tasks: changes are deduplicated per key and salt, then per key.
    """
    latest = max_by(
        struct(*(name for name in changes.columns if name != key)), sequence_col
    )

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        partitioned_df = df.repartition(tasks, *keys) if tasks else df
        return (
            partitioned_df.groupBy(*keys)
            .agg(latest.alias("last"))
            .select(key, "last.*")
        )

    if tasks:
        salt = pmod(F.hash(sequence_col), lit(_SALTS_PER_TASK * tasks))
        changes = deduplicate(changes.withColumn("_salt", salt), key, "_salt")
    return deduplicate(changes, key)


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: str, *, tasks: int | None = None
) -> DataFrame:
    """Apply upserts and deletes to a snapshot, given at most one change per key.

    Columns present only in the changes are added, and are null on unchanged rows. If the changes
    are small enough, Spark broadcasts their keys and the snapshot is not shuffled. If ``tasks`` is
    set, a shuffle hash join over that many tasks is used, so the snapshot is shuffled but not sorted.
    """
    if tasks:
        unchanged_df = shuffle_hash_join(
            snapshot, changes.select(key), [key], "left_anti", tasks
        )
    else:
        unchanged_df = snapshot.join(changes.select(key), key, "left_anti")
    upserts = changes.where(col("op") != "delete").drop("op")
    return union_all([unchanged_df.select(*snapshot.columns), upserts])


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the change rows that turn ``old_df`` into ``new_df``, with the new values.

    ``changed_columns`` lists an update's differing columns in alphabetical order. A column missing
    from one snapshot is treated as null there.
    """
    old_df, new_df = union_all([old_df, new_df.limit(0)]), union_all(
        [old_df.limit(0), new_df]
    )
    value_cols = [name for name in new_df.columns if name != key]
    before_df = old_df.select(key, struct(*value_cols).alias("before"))
    after_df = new_df.select(key, struct(*value_cols).alias("after"))

    before, after = col("before"), col("after")
    op = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_cols = (
        when(~before[name].eqNullSafe(after[name]), name) for name in sorted(value_cols)
    )
    return (
        before_df.join(after_df, key, "full")
        .where(~before.eqNullSafe(after))
        .select(
            key,
            op.alias("op"),
            when(op == "update", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            "after.*",
        )
    )
