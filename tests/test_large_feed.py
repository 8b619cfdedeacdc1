"""Test that merging a large change feed keeps per-task memory bounded."""

import pytest

from punchcard import FolderTables
from punchcard.mirror import feed
from punchcard.mirror.feed import MIRRORED_TABLES, apply_change_feed
from punchcard.operators import joins
from punchcard.sources.storage import stage
from tests.support import (
    collect_by_key,
    make_change,
    run_with_task_log,
    get_physical_plan,
    records,
    to_sorted_tuples,
    write_folder,
)

MEMBERS_TABLE = "loyalty_members"
# Half the memory needed to sort all payloads in a single task.
TASK_BYTES = 12 << 20


def test_task_memory_is_bounded_with_large_payloads_and_skewed_key(
    spread_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "_CHANGES_PER_TASK", 250, raising=False)
    member_by_seq = {n: 7 if n % 3 else n for n in range(3000)}
    changes = [
        make_change(
            n,
            "update",
            MEMBERS_TABLE,
            {"tier": str(n), "note": "x" * 8000},
            member_id=member_id,
        )
        for n, member_id in member_by_seq.items()
    ]
    members = records("member_id tier", *((n, "old") for n in range(100)))
    source = write_folder(
        tmp_path / "source", loyalty_members=members, mirror_changes=changes
    )

    def merge():
        return stage(apply_change_feed(FolderTables(spread_out, source), MEMBERS_TABLE))

    merged_df, tasks = run_with_task_log(spread_out, tmp_path / "events", merge)
    assert max(task["Peak Execution Memory"] for task in tasks) < TASK_BYTES
    latest_tiers = {member_id: str(n) for n, member_id in member_by_seq.items()}
    assert (
        collect_by_key(merged_df, "member_id", "tier")
        == dict.fromkeys(range(100), "old") | latest_tiers
    )


def test_large_compressible_key_set_is_not_broadcast(spread_out, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 500, raising=False)
    spread_out.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    changes = [
        make_change(n, "delete", MEMBERS_TABLE, member_id=n) for n in range(2000)
    ]
    members = records("member_id", (5,), (2000,))
    source = write_folder(tmp_path, loyalty_members=members, mirror_changes=changes)
    merged_df = apply_change_feed(FolderTables(spread_out, source), MEMBERS_TABLE)
    assert list(collect_by_key(merged_df, "member_id")) == [2000]
    assert "Broadcast" not in get_physical_plan(
        merged_df
    ) and "Sort" not in get_physical_plan(merged_df)


@pytest.mark.parametrize("table", MIRRORED_TABLES)
def test_merge_result_is_independent_of_partitioning(
    spark, spread_out, awkward_dir, table
):
    baseline_df, partitioned_df = (
        apply_change_feed(FolderTables(s, awkward_dir), table)
        for s in (spark, spread_out)
    )
    assert partitioned_df.dtypes == baseline_df.dtypes
    assert to_sorted_tuples(partitioned_df) == to_sorted_tuples(baseline_df)
