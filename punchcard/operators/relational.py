"""Union, join and subtotal helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

# Maps each report level's name to its grouping columns.
Levels = Mapping[str, Sequence[str]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def merge_on_groups(
    dfs: Iterable[DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge aggregated DataFrames into one row per group with the metrics from all of them.

    Equivalent to a null-safe full outer join that also works without grouping columns.
    """
    combined = union_all(dfs)
    metric_cols = [name for name in combined.columns if name not in group_cols]
    return combined.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each DataFrame's name, in ``label_col``, and its ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(label_col), count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose key exists in ``other``."""
    return df.join(other.select(key), key, "left_semi")


def null_safe_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, so null keys match each other."""
    renames = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, "left").drop(
        *renames.values()
    )


def rollup_levels(**columns: str) -> Levels:
    """Build rollup levels: 'all', then one level per argument, each adding a grouping column."""
    hierarchy = list(columns.values())
    return {
        "all": [],
        **{name: hierarchy[: depth + 1] for depth, name in enumerate(columns)},
    }


def expand_grouping_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row per ``level``, nulling the grouping columns that level does not use.

    Grouping the result gives subtotals. Unlike ``groupingSets``, this keeps the partitioning of
    the input, so distinct counts of the partition key need no further shuffle at any level.
    """
    expanded = df.withColumn("level", explode(lit(list(levels))))
    group_cols = [
        name for name in df.columns if any(name in cols for cols in levels.values())
    ]
    levels_by_col = {
        name: [level for level in levels if name in levels[level]]
        for name in group_cols
    }
    return expanded.withColumns(
        {
            name: when(col("level").isin(levels_by_col[name]), col(name))
            for name in group_cols
        }
    )


def with_placeholder_row(df: DataFrame, **values: object) -> DataFrame:
    """Append a row with the given values and nulls in all other columns.

    Aggregates skip nulls, so this makes a group, such as a grand total, appear even without input.
    """
    single_row = df.sparkSession.range(1, numPartitions=1)
    return union_all(
        [df, single_row.select(*(lit(v).alias(name) for name, v in values.items()))]
    )
