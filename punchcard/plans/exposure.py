"""Measure re-identification risk from quasi-identifiers once names and contact details are masked.

Members are first counted by profile (identical attribute values), and only the distinct profiles
are expanded across attribute subsets. The cost of that step doubles with each additional attribute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from punchcard.functions.arithmetic import only, total
from punchcard.plans.privacy import RELEASED_ATTRIBUTES
from punchcard.sources.storage import stage
from punchcard.sources.tables import Source, open_tables


def attribute_exposure(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 10,
    attributes: Sequence[str] = RELEASED_ATTRIBUTES,
) -> DataFrame:
    """Count the members in groups smaller than ``k`` for each attribute subset.

    ``singled_out`` counts uniquely identifiable members. A subset ``is_minimal`` if it violates
    k-anonymity and none of its proper subsets do, so suppressing one attribute from each minimal
    subset makes a release k-anonymous. Null is treated as a regular value. Empty input returns no
    rows.
    """
    profile_counts_df = _count_by_profile(
        _load_member_profiles(spark, source, attributes)
    )
    group_size = col("group_size")
    subset_stats_df = stage(
        _group_sizes(_expand_attribute_subsets(profile_counts_df, attributes))
        .groupBy("mask")
        .agg(
            count("*").alias("value_groups"),
            F.min(group_size).alias("smallest_group"),
            count_if(group_size == 1).alias("singled_out"),
            total(group_size, group_size < k).alias("exposed"),
        )
    )
    bits = explode(lit([1 << index for index in range(len(attributes))]))
    supersets_df = (
        subset_stats_df.where("exposed > 0")
        .withColumn("bit", bits)
        .where("mask & bit = 0")
        .selectExpr("mask | bit AS mask", "true AS implied")
        .distinct()
    )
    return subset_stats_df.join(supersets_df, "mask", "left").select(
        *_attribute_subset_columns(attributes),
        *subset_stats_df.drop("mask").columns,
        expr("exposed > 0 AND implied IS NULL").alias("is_minimal"),
    )


def exposed_members(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 10,
    attributes: Sequence[str] = RELEASED_ATTRIBUTES,
) -> DataFrame:
    """Return each member in a group smaller than ``k``, with the fewest attributes that expose them.

    Ties are broken by smallest group size, then alphabetically. Null is treated as a regular value.
    Members who are not exposed by any attribute subset are omitted.
    """
    profiles_df = _load_member_profiles(spark, source, attributes)
    profile_counts_df = _count_by_profile(profiles_df)
    small_groups_df = _group_sizes(
        _expand_attribute_subsets(profile_counts_df, attributes)
    ).where(col("group_size") < k)
    smallest_subset = F.min(
        struct("attribute_count", "group_size", "known_attributes")
    ).alias("easiest")
    # Force sort-merge joins: attributes compress so well that Spark would broadcast millions of rows.
    exposed_df = (
        _expand_attribute_subsets(
            profile_counts_df.where(col("members") < k), attributes
        )
        .join(small_groups_df.hint("merge"), ["mask", "seen"])
        .select("profile", "group_size", *_attribute_subset_columns(attributes))
        .groupBy("profile")
        .agg(smallest_subset)
    )
    return profiles_df.join(exposed_df.hint("merge"), "profile").select(
        "member_id",
        "easiest.known_attributes",
        "easiest.attribute_count",
        "easiest.group_size",
    )


def _load_member_profiles(
    spark: SparkSession, source: Source, attributes: Sequence[str]
) -> DataFrame:
    if not attributes or len(set(attributes)) < len(attributes):
        raise ValueError("name at least one attribute, and none twice")
    members_df = open_tables(spark, source)["loyalty_members"]
    return members_df.select("member_id", struct(*attributes).alias("profile"))


def _count_by_profile(profiles_df: DataFrame) -> DataFrame:
    return stage(profiles_df.groupBy("profile").agg(count("*").alias("members")))


def _expand_attribute_subsets(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode each profile into one row per attribute subset (``mask``), with values in ``seen``."""
    subset_values = (
        only(col("profile")[a], _is_attribute_in_mask(i)).alias(a)
        for i, a in enumerate(attributes)
    )
    masks = explode(sequence(lit(1), lit(2 ** len(attributes) - 1)))
    # Repartition first: the input is a small file, so the explode would otherwise run in one task.
    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned_df.withColumn("mask", masks).withColumn(
        "seen", struct(*subset_values)
    )


def _group_sizes(expanded_df: DataFrame) -> DataFrame:
    return expanded_df.groupBy("mask", "seen").agg(F.sum("members").alias("group_size"))


def _attribute_subset_columns(attributes: Sequence[str]) -> list[Column]:
    names = concat_ws(
        ",",
        *(when(_is_attribute_in_mask(i), name) for i, name in enumerate(attributes)),
    )
    return [names.alias("known_attributes"), bit_count("mask").alias("attribute_count")]


def _is_attribute_in_mask(index: int) -> Column:
    return bit_get("mask", lit(index)) == 1
