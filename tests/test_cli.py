import re
from pathlib import Path

import pytest

from punchcard.cli import main
from tests.handmade import LOYALTY_TABLES
from tests.support import collect_by_key, write_folder


@pytest.fixture
def source(tmp_path):
    return str(write_folder(tmp_path / "source", **LOYALTY_TABLES))


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "nightly_refresh" in capsys.readouterr().out


def test_options_are_passed_as_job_arguments(spark, source, tmp_path):
    output = str(tmp_path / "list")
    main(
        [
            "churn_risk_list",
            source,
            "--as-of",
            "2026-03-23",
            "--idle-days",
            "0",
            "--output",
            output,
        ]
    )
    idle_days = collect_by_key(
        spark.read.parquet(output), "member_id", "days_since_last_purchase"
    )
    assert idle_days == {1: 1, 2: 171, 3: 172, 4: 999_999}


def test_accepts_table_limits_and_target_options(spark, source, tmp_path, capsys):
    spark.range(2, 3).toDF("member_id").write.parquet(str(tmp_path / "requests"))
    main(["member_lookup", source, "--requests", str(tmp_path / "requests")])
    assert "bo reed" in capsys.readouterr().out

    limits = '{"row_ranges": {"csr": [1, 2]}, "first_date_by": "2025-01-01"}'
    main(["census_checks", source, "--limits", limits])
    assert capsys.readouterr().out.count("PASS") == 2

    main(["masked_member_export", source, "--target", str(tmp_path / "export")])
    assert (tmp_path / "export" / "masked_members").is_dir()
