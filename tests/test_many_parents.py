"""Test that foreign key checks partition large parent tables across tasks."""

from punchcard.definitions import get_sql_definition
from punchcard.operators import joins
from punchcard.quality.checks import foreign_key_checks
from tests.support import assert_matches_sql, get_physical_plan


def test_large_parent_table_uses_shuffled_hash_join(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 2000, raising=False)
    checks_df = foreign_key_checks(spark, data_dir / "sf0.01")
    (join_node,) = [
        line
        for line in get_physical_plan(checks_df).splitlines()
        if "Join [transaction_id" in line
    ]
    assert "ShuffledHashJoin" in join_node
    assert_matches_sql(
        checks_df, get_sql_definition(foreign_key_checks), data_dir / "sf0.01"
    )


def test_partitioned_checks_detect_all_orphans_and_null_keys(spread_out, awkward_dir):
    checks_df = foreign_key_checks(spread_out, awkward_dir)
    assert_matches_sql(checks_df, get_sql_definition(foreign_key_checks), awkward_dir)
