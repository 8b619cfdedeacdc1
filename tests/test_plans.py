import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from punchcard import CatalogTables, FolderTables, FrameTables
from punchcard.operators.conform import SchemaError
from punchcard.plans import archive, refresh
from punchcard.plans.archive import archive_old_transactions
from punchcard.plans.export import masked_member_export
from punchcard.plans.load import load_into_catalog, load_snapshot
from punchcard.sources.schemas import SNAPSHOT_TABLES
from punchcard.sources.tables import MissingTableError
from punchcard.views.members import member_summary
from punchcard.views.publish import VIEW_COLUMNS
from punchcard.views.releases import ViewReleases
from tests.handmade import LOYALTY_TABLES
from tests.support import (
    append_rows,
    collect_by_key,
    make_change,
    day,
    make_df,
    to_sorted_tuples,
    write_folder,
)


def test_load_preserves_values_and_repairs_corrupt_target(spark, awkward_dir, tmp_path):
    stale_temp_dir = tmp_path / "coupons.parquet" / "_temporary"
    stale_temp_dir.mkdir(parents=True)
    spark.range(5).write.parquet(str(tmp_path / "stores.parquet"))
    load_snapshot(spark, awkward_dir, tmp_path)
    source = FolderTables(spark, awkward_dir)
    target = FolderTables(spark, tmp_path)
    for name in SNAPSHOT_TABLES:
        assert to_sorted_tuples(target.as_stored(name)) == to_sorted_tuples(
            source[name]
        )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda stores: stores.drop("city"), "stores lacks column city"),
        (
            lambda stores: stores.withColumn("zip_code", lit(7)),
            "stores.zip_code is int",
        ),
        (lambda stores: stores.replace("Harbour", None), "nulls: stores.store_name"),
        (lambda stores: stores.replace(10, None), "nulls: stores.store_id"),
    ],
)
def test_invalid_extract_raises_schema_error_and_writes_nothing(
    spark, programme, tmp_path, damage, complaint
):
    source = programme.replacing(stores=damage(programme["stores"]))
    with pytest.raises(SchemaError, match=complaint):
        load_snapshot(spark, source, tmp_path, tables=["csr", "stores"])
    assert not list(tmp_path.iterdir())


def test_load_raises_on_missing_table(spark, programme):
    with pytest.raises(MissingTableError, match="csr"):
        load_snapshot(
            spark,
            FrameTables(spark, {"stores": programme["stores"]}),
            tables=["stores", "csr"],
        )


def test_load_supports_partitioned_orc_output(spark, programme, tmp_path):
    write_options = {"file_format": "orc", "partition_by": {"stores": ["region"]}}
    summary_df = load_snapshot(
        spark, programme, tmp_path, tables=["stores"], **write_options
    )
    assert to_sorted_tuples(summary_df) == [("TOTAL", 3, 8), ("stores", 3, 8)]
    assert (tmp_path / "stores.orc" / "region=West").is_dir()
    stored_df = FolderTables(spark, tmp_path, "orc")["stores"]
    assert collect_by_key(stored_df, "store_id") == collect_by_key(
        programme["stores"], "store_id"
    )


def test_load_into_catalog_overwrites_existing_tables(spark, programme):
    spark.sql("CREATE DATABASE IF NOT EXISTS loyalty")
    for source in (programme, programme.sliced({"csr": "is_active"})):
        load_into_catalog(spark, source, database="loyalty", tables=["csr"])
    assert CatalogTables(spark, "loyalty")["csr"].count() == 1


def test_refresh_resumes_from_failed_stage(spark, programme, tmp_path):
    changes = [
        make_change(1, "update", "loyalty_members", {"tier": "Gold"}, member_id=2),
        make_change(2, "delete", "loyalty_members", member_id=3),
        make_change(3, "delete", "member_transactions", transaction_id=101),
        make_change(4, "update", "member_transactions", "", transaction_id=100),
    ]
    source = programme.replacing(
        mirror_changes=make_df(spark, "mirror_changes", changes)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh.checks, "null_rate_checks", lambda *_, **__: 1 / 0)
        refresh.nightly_refresh(spark, source, tmp_path, run_id="first")

    # Completed stages are skipped, so the resumed run needs no source tables.
    session = spark.newSession()
    summary_df = refresh.nightly_refresh(
        session, FrameTables(session, {}), tmp_path, run_id="first"
    )
    assert to_sorted_tuples(summary_df) == [
        ("Bronze", 1, 0, 1, 0.0, 0),
        ("Gold", 2, 1, 2, 150.0, 20),
        ("Silver", 1, 1, 0, 0.0, 0),
    ]
    assert session.table("v_member_summary").count() == 4

    run_dir = tmp_path / "runs" / "first"
    stages = ("check", "load", "merge", "publish", "quarantine", "summarise")
    assert to_sorted_tuples(
        spark.read.json(str(run_dir / "stages")).select("stage", "status")
    ) == [
        ("check", "failed"),
        *((stage, "succeeded") for stage in stages),
    ]
    assert spark.read.parquet(str(run_dir / "quarantine")).first().change_seq == 4
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (run_dir / "quality").iterdir()
    }
    assert row_counts == {"row_counts": 11, "foreign_keys": 7, "null_rates": 23}


def test_refresh_publishes_latest_extract_and_keeps_previous_on_failure(
    spark, tmp_path
):
    source = write_folder(tmp_path / "source", **LOYALTY_TABLES)
    target = tmp_path / "target"

    def get_published_counts():
        reader = spark.newSession()
        tables = refresh.open_published_tables(reader, str(target))
        return (
            reader.table("nightly.v_member_summary").count(),
            tables["loyalty_members"].count(),
        )

    refresh.nightly_refresh(spark, source, target, schema="nightly")
    assert get_published_counts() == (5, 5)

    append_rows(source, "loyalty_members", [{"member_id": 6}])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "rejected_changes", lambda *_: 1 / 0)
        refresh.nightly_refresh(spark, source, target, schema="nightly")
    assert get_published_counts() == (5, 5)

    summary_df = refresh.nightly_refresh(spark, source, target, schema="nightly")
    assert (
        get_published_counts() == (6, 6)
        and sum(row.members for row in summary_df.collect()) == 6
    )
    assert len(list((target / "runs").iterdir())) == 2


def test_views_switch_only_to_a_complete_release_and_roll_back_without_a_source(
    spark, programme, tmp_path
):
    def count_published_members():
        return spark.newSession().table("released.v_member_summary").count()

    releases = ViewReleases(spark, str(tmp_path / "it's here"), "released")
    releases.store("one", programme)
    releases.serve("one")
    gold_tier_source = programme.sliced({"loyalty_members": "tier = 'Gold'"})
    error_expr = raise_error("lost").cast("string")
    failing_df = programme["coupons"].repartition(2).withColumn("status", error_expr)
    with pytest.raises(PySparkException):
        releases.store("two", gold_tier_source.replacing(coupons=failing_df))
    with pytest.raises(RuntimeError, match="not complete"):
        releases.serve("two")
    assert count_published_members() == 5

    releases.store("two", gold_tier_source)
    releases.serve("two")
    assert count_published_members() == 1
    releases.store("one", FrameTables(spark, {}))
    releases.serve("one")
    assert count_published_members() == 5


def test_release_failure_at_any_step_preserves_published_views(
    spark, programme, tmp_path, monkeypatch
):
    def get_active_releases():
        tables = map(
            spark.newSession().table, (f"guarded.{name}" for name in VIEW_COLUMNS)
        )
        return {table.inputFiles()[0].split("/")[-3] for table in tables}

    releases = ViewReleases(spark, str(tmp_path), "guarded")
    releases.store("good", programme)
    for release_name in ("narrow", "next"):
        shutil.copytree(
            tmp_path / "releases" / "good", tmp_path / "releases" / release_name
        )
    with pytest.raises(OSError), releases.switching_to("good"):
        raise OSError("the first release of all fails")
    assert not spark.catalog.tableExists("guarded.v_audit_trail")
    releases.serve("good")

    missing_tier_df = member_summary(spark, programme).drop("tier")
    missing_tier_df.write.parquet(
        str(tmp_path / "releases" / "narrow" / "v_member_summary"), "overwrite"
    )
    with pytest.raises(SchemaError, match="tier"):
        releases.serve("narrow")
    assert get_active_releases() == {"good"}

    with pytest.raises(OSError), releases.switching_to("next"):
        assert get_active_releases() == {"next"}
        raise OSError("a step after the switch fails")
    assert get_active_releases() == {"good"}

    def fail_on_store_view(statement):
        if statement.startswith("CREATE") and "next/v_store_performance" in statement:
            raise OSError("the catalog is busy")
        return type(spark).sql(spark, statement)

    monkeypatch.setattr(spark, "sql", fail_on_store_view)
    with pytest.raises(OSError):
        releases.serve("next")
    assert get_active_releases() == {"good"}


def test_corrected_transaction_and_line_items_are_removed_from_archive(
    spark, programme, tmp_path
):
    def run_archive(source, target):
        return to_sorted_tuples(
            archive_old_transactions(spark, source, target, retention_months=3)
        )

    run_archive(programme, tmp_path)
    correction = {"transaction_date": day("2026-02-02"), "total": 1.5}
    sales = [
        sale | correction if sale["transaction_id"] == 103 else sale
        for sale in LOYALTY_TABLES["member_transactions"]
    ]
    corrected = programme.replacing(
        member_transactions=make_df(spark, "member_transactions", sales)
    )
    rerun_rows = run_archive(corrected, tmp_path)
    assert rerun_rows == run_archive(corrected, None)
    assert ("member_transactions", "kept", day("2026-02-01"), 1, 1.5) in rerun_rows
    assert ("transaction_items", "kept", day("2026-02-01"), 1, 199.99) in rerun_rows

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="total"
    ):
        patch.setattr(archive, "_place", lambda *_: None)
        modified_df = corrected["member_transactions"].replace(50.0, 51.0, ["total"])
        run_archive(corrected.replacing(member_transactions=modified_df), tmp_path)


def test_archive_adds_rows_past_retention_and_keeps_rows_deleted_from_source(
    spark, programme, tmp_path
):
    def run_archive(source, as_of):
        retention_options = {"as_of": day(as_of), "retention_months": 6}
        return archive_old_transactions(spark, source, tmp_path, **retention_options)

    run_archive(programme, "2026-01-01")
    later_snapshot = programme.sliced({"member_transactions": "transaction_id <> 104"})
    for _ in range(2):
        assert to_sorted_tuples(run_archive(later_snapshot, "2026-04-03")) == [
            ("member_transactions", "archived", day("2025-01-01"), 1, -10.0),
            ("member_transactions", "archived", day("2025-10-01"), 1, 200.0),
            ("member_transactions", "kept", day("2025-10-01"), 1, 50.0),
            ("member_transactions", "kept", day("2026-03-01"), 2, 60.0),
            ("transaction_items", "archived", day("2025-10-01"), 1, 199.99),
            ("transaction_items", "kept", day("2025-10-01"), 1, 50.0),
            ("transaction_items", "kept", day("2026-03-01"), 3, 60.0),
        ]


def test_load_rejects_lossy_file_formats(spark, programme, tmp_path):
    with pytest.raises(ValueError, match="csv may change values"):
        load_snapshot(spark, programme, tmp_path, tables=["stores"], file_format="csv")
    with pytest.raises(ValueError, match="json may change values"):
        load_into_catalog(spark, programme, database="default", file_format="json")
    assert not list(tmp_path.iterdir())


def test_masked_export_excludes_contact_details(spark, programme, tmp_path):
    programme["loyalty_members"].write.parquet(str(tmp_path / "masked_members"))
    masked_member_export(spark, programme, tmp_path)
    export_df = spark.read.option("mergeSchema", True).parquet(
        str(tmp_path / "masked_members")
    )
    assert not {"first_name", "last_name", "email", "phone", "diy_account_id"} & set(
        export_df.columns
    )
    assert collect_by_key(export_df, "member_id", "email_masked") == {
        1: "ada***@***.com",
        2: "bo***@***.com",
        3: "***@***.com",
        4: "😀é😀***@***.com",
        5: None,
    }
