"""Tests for tables partitioned by ID, with one directory per ID."""

import pytest
from pyspark.errors import PySparkException

from punchcard.plans.privacy import member_access_export
from punchcard.sources.small_partitions import save_partitioned_by_id
from tests.support import make_tables, to_sorted_tuples


def test_ids_spanning_arrow_batches_round_trip_and_overwrite_old_partitions(
    spread_out, tmp_path
):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    output_dir = tmp_path / "by owner"
    for num_owners in (9, 5):
        df = spread_out.range(70).selectExpr(
            "id", "nullif(string(id), '7') AS text", f"id % {num_owners} - 1 AS owner"
        )
        assert to_sorted_tuples(
            save_partitioned_by_id(df, str(output_dir), "owner")
        ) == to_sorted_tuples(df)
        assert to_sorted_tuples(
            spread_out.read.parquet(str(output_dir))
        ) == to_sorted_tuples(df)
    assert (output_dir / "_SUCCESS").exists()
    assert (
        save_partitioned_by_id(df.where("id < 0"), str(output_dir), "owner").count()
        == 0
    )
    assert not list(output_dir.glob("owner=*"))


def test_failed_write_leaves_no_success_marker(spark, tmp_path):
    failing_df = spark.range(3).selectExpr(
        "id", "string(raise_error('no text')) AS text"
    )
    with pytest.raises(PySparkException, match="no text"):
        save_partitioned_by_id(failing_df, str(tmp_path / "table"), "id")
    assert not (tmp_path / "table" / "_SUCCESS").exists()


def test_export_does_not_launch_one_task_per_member(spark, tmp_path):
    source = make_tables(spark, loyalty_members=[{"member_id": n} for n in range(150)])
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        exported = member_access_export(
            spark, source, source["loyalty_members"], tmp_path
        )
        assert exported.count() == 150
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 150
    assert len(list(tmp_path.glob("access_export/records/member_id=*"))) == 150
