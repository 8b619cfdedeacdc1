"""Check every exact-result job against its SQL definition on typical, edge-case and empty data."""

import pytest

from punchcard.definitions import get_sql_definition
from punchcard.jobs import discover_jobs
from punchcard.sources.storage import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, data_dir, awkward_dir, empty_dir, name):
    job = JOBS_WITH_SQL[name]

    def check_job(source_dir):
        result = job(spark.newSession(), source_dir)
        assert_matches_sql(result, get_sql_definition(job), source_dir)
        for unscalable_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert unscalable_operator not in get_physical_plan(result)

    run_concurrently(spark, check_job, [data_dir / "sf0.01", awkward_dir, empty_dir])
