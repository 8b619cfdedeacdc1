from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from punchcard import FolderTables, JdbcTables
from punchcard.operators.conform import SchemaError
from punchcard.reports.stores import store_revenue_ranking
from punchcard.sources import storage
from punchcard.sources.keyed_table import KeyedTable
from punchcard.sources.literals import literal_table
from punchcard.sources.tables import MissingTableError, open_tables, write_tables
from tests.support import (
    collect_by_key,
    get_physical_plan,
    to_sorted_tuples,
    write_folder,
)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="coupons"):
        FolderTables(spark, tmp_path)["coupons"]


def test_missing_column_raises_schema_error_instead_of_reading_null(
    spark, programme, tmp_path
):
    renamed = programme["member_transactions"].withColumnRenamed("total", "grand_total")
    source_dir = write_folder(tmp_path)
    assert store_revenue_ranking(spark, source_dir).count() == 0
    renamed.write.parquet(str(source_dir / "member_transactions.parquet"), "overwrite")
    for source in (source_dir, programme.replacing(member_transactions=renamed)):
        with pytest.raises(SchemaError, match="member_transactions lacks column total"):
            store_revenue_ranking(spark, source)
    with pytest.raises(SchemaError, match="lacks column total"):
        FolderTables(spark, source_dir).stream("member_transactions")


def test_filters_propagate_only_from_parent_to_child_tables(programme):
    west_tables = programme.sliced({"stores": "region = 'West'"})
    assert to_sorted_tuples(
        west_tables["member_transactions"].select("transaction_id")
    ) == [(103,), (104,)]
    assert to_sorted_tuples(west_tables["transaction_items"].select("item_id")) == [
        (5,)
    ]
    assert (
        west_tables["transaction_items"].columns
        == programme["transaction_items"].columns
    )
    assert (west_tables["loyalty_members"].count(), west_tables["coupons"].count()) == (
        5,
        4,
    )


def test_reports_accept_sliced_tables(spark, programme):
    gold_tier_tables = programme.sliced({"loyalty_members": col("tier") == "Gold"})
    revenue = collect_by_key(
        store_revenue_ranking(spark, gold_tier_tables), "store_id", "revenue"
    )
    assert revenue == {10: 100.0, 11: 0.0, 12: 0.0}
    with pytest.raises(ValueError, match="shops"):
        programme.sliced({"shops": "true"})


def test_write_tables_rejects_overwriting_source(spark, tmp_path):
    source = FolderTables(spark, write_folder(tmp_path, csr=[{"csr_id": 1}]))
    with pytest.raises(ValueError, match="overwrite"):
        write_tables(
            source.replacing().sliced({}), f"file://{tmp_path}/", {"csr": source["csr"]}
        )
    assert source["csr"].count() == 1


def test_jdbc_reads_are_partitioned_by_key_range():
    reader = Mock()
    reader.jdbc.return_value.first.return_value = (10, 5000)
    table_names = {"coupons": "crm.coupon", "sku_reference": "crm.product"}
    tables = JdbcTables(
        SimpleNamespace(read=reader), "jdbc:example", table_names, connections=4
    )

    tables.as_stored("coupons")
    partition_options = {
        "column": "coupon_id",
        "lowerBound": 10,
        "upperBound": 5000,
        "numPartitions": 4,
    }
    assert reader.jdbc.call_args.args == ("jdbc:example", "crm.coupon")
    assert partition_options.items() <= reader.jdbc.call_args.kwargs.items()
    tables.as_stored("sku_reference")
    assert "column" not in reader.jdbc.call_args.kwargs


def test_stage_writes_to_checkpoint_dir(spark):
    staged = storage.stage(spark.range(3))
    assert staged.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in staged.inputFiles()
    )


def test_open_tables_forces_skew_join_optimization_unless_already_configured(
    spark, programme
):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.unset(conf_key)
    open_tables(session, programme)
    assert session.conf.get(conf_key) == "true"
    session.conf.set(conf_key, "false")
    open_tables(session, programme)
    assert session.conf.get(conf_key) == "false"


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), StructType.fromDDL("v string, id int"), ["id"], 3
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda values: literal_table(spark, values.items(), "id int, v string")

    def test_last_write_wins_before_and_after_compaction(self, table, rows):
        expected = {}
        assert table.read().count() == 0
        for batch in (
            {1: "a", 2: "b"},
            {2: "c"},
            {2: None, 3: "d"},
            {1: "e"},
            {3: "f"},
        ):
            table.upsert(rows(batch))
            expected |= batch
            assert collect_by_key(table.read(), "id", "v") == expected
            assert table.read().columns == ["v", "id"]
        assert table.version() == 5
        assert len(table.superseded()) == 4
        assert to_sorted_tuples(table.look_up(rows({3: "", 9: ""}))) == [("f", 3)]

    def test_small_upserts_do_not_rewrite_large_table(self, table, rows):
        expected = {n: f"value {n}" for n in range(5000)}
        table.upsert(rows(expected))
        for n in range(6):
            table.upsert(rows({n // 2: str(n)}))
            expected[n // 2] = str(n)
        assert collect_by_key(table.read(), "id", "v") == expected
        assert len(list(Path(table.folder).glob("*-whole"))) == 1
        assert len(table.superseded()) == 6

    def test_read_pushes_filters_down_to_snapshot_without_shuffling_it(
        self, table, rows
    ):
        for value in "abc":
            table.upsert(rows({1: value}))
        snapshot_plan, _ = get_physical_plan(table.read().where("v = 'x'")).split(
            "BroadcastExchange", 1
        )
        assert "EqualTo(v,x)" in snapshot_plan and "Exchange" not in snapshot_plan

    def test_retention_limits_versions_and_preserves_those_from_earlier_runs(
        self, spark, table, rows
    ):
        table.upsert(rows({None: "from an earlier run"}))
        table_with_retention = KeyedTable(
            spark, table.folder, table.schema, ["id"], 3, keep=2
        )
        for n in range(14):
            table_with_retention.upsert(rows({None: str(n), n % 2: str(n)}))
            assert len(list(Path(table.folder).iterdir())) <= 1 + 3 + 2
        assert collect_by_key(table.read(), "id", "v") == {None: "13", 0: "12", 1: "13"}
        assert Path(table.folder, "0000000001-whole").exists()

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        table.upsert(rows({1: "a"}))
        failing_df = (
            rows({1: "b"})
            .repartition(2)
            .withColumn("v", raise_error("lost").cast("string"))
        )
        for write in (table.upsert, table.replace):
            with pytest.raises(PySparkException):
                write(failing_df)
            assert to_sorted_tuples(table.read()) == [("a", 1)]
        table.upsert(rows({2: "c"}))
        assert to_sorted_tuples(table.read()) == [("a", 1), ("c", 2)]

    def test_only_new_or_changed_rows_are_written(self, spark, table, rows):
        def read_latest_part():
            return to_sorted_tuples(
                spark.read.parquet(str(max(Path(table.folder).iterdir())))
            )

        table.upsert(rows({1: None, 2: "b"}))
        table.upsert_changed(rows({1: None, 2: "c"}))
        assert read_latest_part() == [("c", 2)]
        table.insert_new(rows({2: "d", 3: "e"}))
        assert read_latest_part() == [("e", 3)]
