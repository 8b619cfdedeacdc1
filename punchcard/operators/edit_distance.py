"""Fuzzy string join on Levenshtein distance, without a cross join.

If two strings are within ``k`` edits, deleting at most ``k`` characters from each makes them equal.
The same holds for their prefixes of any length ``n``. Candidate pairs therefore come from an
equi-join on these deletion neighbourhoods, and only the candidates are compared in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    xxhash64,
)

from punchcard.sources.storage import run_concurrently, stage

INDEXED_CHARACTERS = 32


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    prefix_length: int = INDEXED_CHARACTERS,
) -> DataFrame:
    """Return each left ``text`` and right ``other`` whose ``distance`` is at most ``max_distance``.

    Both inputs need a ``text`` column; nulls and duplicates are dropped. The distance is the
    minimum number of code point insertions, deletions and substitutions between the full strings.
    ``prefix_length`` limits the number of variants of a long string without losing any matches.
    """
    if max_distance < 0:
        raise ValueError("the distance must not be negative")

    def assign_text_ids(df: DataFrame) -> DataFrame:
        texts = df.select("text").dropna().distinct()
        return stage(
            texts.select(monotonically_increasing_id().alias("number"), "text")
        )

    sides = run_concurrently(
        left.sparkSession, assign_text_ids, [left] if left is right else [left, right]
    )
    left_variants, right_variants = (
        _deletion_variants(sides[i], max_distance, prefix_length) for i in (0, -1)
    )
    distance = levenshtein("text", "other", max_distance)
    return (
        left_variants.join(
            right_variants.toDF("other_number", "other_length", "variant"), "variant"
        )
        .where(F.abs(col("length") - col("other_length")) <= max_distance)
        .select("number", "other_number")
        .distinct()
        .join(sides[0], "number")
        .join(sides[-1].toDF("other_number", "other"), "other_number")
        .select("text", "other", distance.alias("distance"))
        .where("distance >= 0")
    )


def _deletion_variants(
    texts: DataFrame, max_deletions: int, prefix_length: int
) -> DataFrame:
    """Return each text's ``number`` and ``length`` with every hashed ``variant`` of its prefix."""
    variant = col("variant")
    position = col("place")
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Repartition first, because a small input explodes into many variants.
    variants = texts.repartition(num_partitions, "number").select(
        "number",
        length("text").alias("length"),
        F.left("text", lit(prefix_length)).alias("variant"),
        lit(1).alias("place"),
    )
    for _ in range(max_deletions):
        # Delete left to right to generate each combination once. Deleting past the end is a no-op.
        variants = variants.withColumn(
            "place", explode(sequence(position, length(variant) + 1))
        )
        variants = variants.withColumn(
            "variant", overlay(variant, lit(""), position, lit(1))
        )
    hashed = variants.select(
        "number", "length", xxhash64(variant).alias("variant")
    ).distinct()
    # Force a sort-merge join: Spark would size the variants like the input and broadcast them.
    return hashed.hint("merge")
