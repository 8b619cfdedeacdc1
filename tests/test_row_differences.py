import random

import pytest
from pyspark.sql.functions import array, col, create_map, lit, struct, when
from punchcard.operators.row_differences import row_differences
from punchcard.sources.literals import literal_table
from tests.support import run_with_task_metrics, to_sorted_tuples


def test_handles_nulls_duplicate_keys_and_type_changes(spark):
    source_rows = [
        (1, "x", None, 1),
        (2, "x", "y", 2),
        (3, "", "", 3),
        (None, "a", "b", 4),
    ]
    source_rows.append((6, "", "", 6))
    target_rows = [
        (1, None, "x", "1"),
        (2, "x", "y", "2"),
        (None, "a", "b", "04"),
        (5, "", "", "5"),
    ]
    source_df = literal_table(
        spark, source_rows, "id int, `a.b` string, sign string, n int"
    )
    target_df = literal_table(
        spark,
        target_rows + [(3, "", "", "3")] * 3,
        "id bigint, `a.b` string, sign string, n string",
    )
    nested_cols = {"row": create_map(lit("k"), array(lit(1)))}
    input_dfs = source_df.withColumns(nested_cols), target_df.withColumns(
        nested_cols | {"more": lit(0)}
    )
    assert to_sorted_tuples(row_differences(*input_dfs, ["id"])) == [
        (1, "changed", "a.b,sign", 1, 1),
        (3, "repeated", None, 1, 3),
        (5, "extra", None, 0, 1),
        (6, "missing", None, 1, 0),
        (None, "changed", "n", 1, 1),
    ]
    with pytest.raises(ValueError, match="key columns"):
        row_differences(*input_dfs, ["more"])


def test_deep_hash_tree_finds_same_keys_as_full_outer_join(spread_out):
    rng = random.Random(4)
    rows = [(n % 70, n // 70, rng.choice([None, 0, 1])) for n in range(5000)]
    modified_rows = [
        (a, b, rng.choice([None, 0]) if rng.random() < 0.01 else v) for a, b, v in rows
    ]
    schema = "a int, b int, v int"
    source_df, target_df = (
        literal_table(spread_out, data, schema)
        for data in (rows[9:], modified_rows[:-9])
    )
    left_df = source_df.withColumn("x", struct("v"))
    right_df = target_df.withColumn("y", struct("v"))
    expected_df = left_df.join(right_df, ["a", "b"], "full").where("NOT x <=> y")
    actual_df = row_differences(
        source_df, target_df, ["a", "b"], level_bits=4, leaf_rows=8
    )
    assert (
        to_sorted_tuples(actual_df.select("a", "b"))
        == to_sorted_tuples(expected_df.select("a", "b"))
        != []
    )


@pytest.mark.parametrize("changed", [0, 5])
def test_equal_rows_are_shuffled_only_as_digests(spark, tmp_path, changed):
    source_df = spark.range(2_000_000, numPartitions=2).withColumn(
        "v", col("id") % 1000
    )
    target_df = source_df.withColumn(
        "v", when(col("id") < changed, -1).otherwise(col("v"))
    )
    diff_rows, _, shuffle_records = run_with_task_metrics(
        spark,
        tmp_path / "log",
        lambda: row_differences(source_df, target_df, ["id"]).collect(),
    )
    assert sorted(row.id for row in diff_rows) == list(range(changed))
    assert 0 < shuffle_records < 4 * 4096 + 2000 * changed + 100
