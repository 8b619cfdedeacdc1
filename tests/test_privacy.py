"""Tests for k-anonymous releases, subject access requests and erasure from stored copies."""

import json
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from punchcard import FolderTables
from punchcard.mirror import stored_copies
from punchcard.mirror.erasure import MEMBER_TABLES
from punchcard.mirror.stored_copies import erase_stored_copies
from punchcard.operators.median_splits import split_at_medians
from punchcard.plans.archive import open_archived_tables
from punchcard.plans.load import load_snapshot
from punchcard.plans.privacy import (
    RELEASED_ATTRIBUTES,
    anonymous_member_groups,
    member_access_export,
    verify_anonymous,
)
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import primary_key
from tests.handmade import LOYALTY_TABLES
from tests.support import collect_by_key, make_change, to_sorted_tuples, write_folder


def nulls_first_key(value):
    return value is not None, value


@pytest.mark.parametrize("folder, k", [("sf0.01", 10), ("awkward", 3)])
def test_groups_are_k_anonymous_disjoint_and_cannot_be_split(
    spark, data_dir, awkward_dir, tmp_path, folder, k
):
    source = FolderTables(
        spark, awkward_dir if folder == "awkward" else data_dir / folder
    )
    members = collect_by_key(source["loyalty_members"], "member_id")
    result_df = anonymous_member_groups(spark, source, tmp_path, k=k)
    actual = collect_by_key(result_df, "member_id")
    groups = defaultdict(list)
    assert actual.keys() == members.keys()
    for member_id, row in actual.items():
        groups[row["group_id"]].append(member_id)

    bounding_boxes = []
    for ids in groups.values():
        values_by_attr = {
            a: sorted(nulls_first_key(members[n][a]) for n in ids)
            for a in RELEASED_ATTRIBUTES
        }
        bounding_boxes.append(
            [(values[0], values[-1]) for values in values_by_attr.values()]
        )
        bounds = [value for low, high in bounding_boxes[-1] for _, value in (low, high)]
        assert all(list(actual[n].values())[2:] == [len(ids), *bounds] for n in ids)
        assert len(ids) >= k
        assert len(ids) < 2 * k or all(
            values[k - 1] == values[-k] for values in values_by_attr.values()
        )
    for left, right in combinations(bounding_boxes, 2):
        assert any(a[1] < b[0] or b[1] < a[0] for a, b in zip(left, right))
    release_df = spark.read.parquet(str(tmp_path / "anonymous_members"))
    assert to_sorted_tuples(release_df) == to_sorted_tuples(result_df.drop("member_id"))


def test_multi_round_median_split_matches_single_task_split(spark, awkward_dir):
    members_df = FolderTables(spark, awkward_dir)["loyalty_members"]
    single_task_df = split_at_medians(members_df, RELEASED_ATTRIBUTES, 4)
    multi_round_df = split_at_medians(
        members_df.repartition(5), RELEASED_ATTRIBUTES, 4, cells_per_task=15
    )
    assert to_sorted_tuples(multi_round_df) == to_sorted_tuples(single_task_df)


def test_fewer_than_k_members_form_one_group_and_invalid_release_is_rejected(
    spark, programme, empty_dir
):
    grouped_df = anonymous_member_groups(
        spark, programme, attributes=["tier", "opt_in_email"]
    )
    assert set(to_sorted_tuples(grouped_df.drop("member_id"))) == {
        (1, 5, "Bronze", "Silver", None, True)
    }
    assert anonymous_member_groups(spark, empty_dir).count() == 0
    with pytest.raises(RuntimeError, match="only 1"):
        verify_anonymous(grouped_df, 2, 5)
    with pytest.raises(RuntimeError, match="5 rows for 6"):
        verify_anonymous(grouped_df.drop("member_id"), 2, 6)
    with pytest.raises(ValueError, match="email"):
        anonymous_member_groups(spark, programme, attributes=["tier", "Email"])


def test_access_export_contains_exactly_the_requesters_rows_unchanged(
    spark, data_dir, tmp_path
):
    source = FolderTables(spark, data_dir / "sf0.001")
    table_names = (*MEMBER_TABLES, "mirror_changes", "transaction_items")
    rows = {name: source[name].toArrow().to_pylist() for name in table_names}
    buyers = {
        row["transaction_id"]: row["member_id"] for row in rows["member_transactions"]
    }
    requester_ids = {-5, *(row["member_id"] for row in rows["mirror_changes"][:20])} - {
        None
    }
    expected = {}
    for name in table_names:
        for row in rows[name]:
            owner_id = (
                row["member_id"]
                if "member_id" in row
                else buyers.get(row["transaction_id"])
            )
            if owner_id in requester_ids:
                expected[owner_id, name, row[primary_key(name)]] = row

    earlier_requests_df = source["loyalty_members"].limit(30)
    requests_df = literal_table(
        spark, zip([*requester_ids, *requester_ids, None]), "member_id int"
    )
    for batch_df in (earlier_requests_df, requests_df):
        exported = member_access_export(spark, source, batch_df, tmp_path).collect()
    assert sorted(row[:3] for row in exported) == sorted(expected)
    for *key, record_json in exported:
        record = json.loads(record_json)
        for column, value in expected[tuple(key)].items():
            parse = (
                type(value).fromisoformat
                if isinstance(value, date | datetime)
                else lambda x: x
            )
            assert parse(record.pop(column, None)) == value
        assert not record

    member_id = exported[0].member_id
    partition_df = spark.read.parquet(
        str(tmp_path / "access_export" / "records" / f"member_id={member_id}")
    )
    assert partition_df.count() == sum(
        owner_id == member_id for owner_id, *_ in expected
    )
    counts_df = spark.read.parquet(str(tmp_path / "access_export" / "record_counts"))
    assert to_sorted_tuples(counts_df) == sorted(
        (n, name, sum(key[:2] == (n, name) for key in expected))
        for n in requester_ids
        for name in table_names
    )


class TestErasingStoredCopies:
    @pytest.fixture
    def source(self, spark, programme, tmp_path):
        """Write a partitioned load and a versioned archive; return an extract deleting member 1."""
        partition_cols = {
            "member_transactions": ["channel"],
            "member_points": ["member_id"],
        }
        table_names = [*partition_cols, "transaction_items", "stores"]
        load_dir = tmp_path / "old loads" / "may"
        load_snapshot(
            spark, programme, load_dir, tables=table_names, partition_by=partition_cols
        )
        for _ in range(2):
            archived_items = open_archived_tables(spark, str(tmp_path))[
                "transaction_items"
            ]
            archived_items.replace(programme["transaction_items"])
        pq.write_table(programme["coupons"].toArrow(), tmp_path / "coupons.parquet")
        changes = [make_change(1, "delete", "loyalty_members", member_id=1)]
        return write_folder(
            tmp_path / "extract", **LOYALTY_TABLES, mirror_changes=changes
        )

    def assert_erased(self, spark, programme, root_dir):
        loaded_tables = FolderTables(spark, root_dir / "old loads" / "may")
        for name in ("member_transactions", "transaction_items"):
            expected_df = programme[name].where("transaction_id > 101")
            assert to_sorted_tuples(
                loaded_tables[name].select(*expected_df.columns)
            ) == to_sorted_tuples(expected_df)
        assert loaded_tables["member_points"].count() == 0
        versions_df = spark.read.parquet(
            str(root_dir / "archive" / "transaction_items" / "*")
        )
        assert to_sorted_tuples(versions_df.select("item_id")) == [
            (4,),
            (4,),
            (5,),
            (5,),
        ]
        assert pq.read_table(root_dir / "coupons.parquet")["coupon_id"].to_pylist() == [
            2,
            3,
            4,
        ]
        assert (
            FolderTables(spark, root_dir / "extract")["member_transactions"].count()
            == 5
        )

    def test_erases_member_and_preserves_file_paths(
        self, spark, programme, source, tmp_path
    ):
        original_paths = set(tmp_path.rglob("*"))
        assert to_sorted_tuples(erase_stored_copies(spark, source, tmp_path)) == [
            ("", "coupons", 4, 1, 3),
            ("archive", "transaction_items", 10, 6, 4),
            ("old loads/may", "member_points", 4, 4, 0),
            ("old loads/may", "member_transactions", 5, 2, 3),
            ("old loads/may", "stores", 3, 0, 3),
            ("old loads/may", "transaction_items", 5, 3, 2),
        ]
        self.assert_erased(spark, programme, tmp_path)
        assert {
            file for file in tmp_path.rglob("*") if "_erasure" not in file.parts
        } == original_paths
        assert (
            erase_stored_copies(spark, source, tmp_path)
            .where("rows_removed > 0")
            .isEmpty()
        )
        assert to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/_erasure/erased_members/*")
        ) == [(1,)]

    def test_rerun_repairs_partially_written_files(
        self, spark, programme, source, tmp_path
    ):
        def simulate_crash(*_):
            # Truncate the file to simulate a machine failure during the copy.
            (tmp_path / "coupons.parquet").write_bytes(b"PAR1")
            raise OSError("the machine went down")

        def fail_on_coupons_copy(session, staging_dir):
            moves = session.read.parquet(f"{staging_dir}/moves").collect()
            (simulate_crash if "coupons" in moves[0].old else original_copy_over)(
                session, staging_dir
            )

        original_copy_over = stored_copies._copy_over
        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
            patch.setattr(stored_copies, "_copy_over", fail_on_coupons_copy)
            erase_stored_copies(spark, source, tmp_path)
        erase_stored_copies(spark, source, tmp_path)
        self.assert_erased(spark, programme, tmp_path)

    def test_large_part_file_is_rewritten_in_chunks_preserving_row_order(
        self, spread_out, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_copies, "_ROWS_PER_PIECE", 3, raising=False)
        member_ids = [1, 1, 1, 5, 1, 4, 1, 1, 1, 3, None, 2, 7]
        arrow_table = literal_table(
            spread_out, enumerate(member_ids), "place int, member_id bigint"
        ).toArrow()
        storage_dir = tmp_path / "old store"
        (storage_dir / "visits").mkdir(parents=True)
        for name in ("visits/part-0.parquet", "alone.parquet"):
            pq.write_table(arrow_table, storage_dir / name)
        changes = [make_change(1, "delete", "loyalty_members", member_id=1)]
        source = write_folder(tmp_path / "feed", mirror_changes=changes)

        report_df = erase_stored_copies(spread_out, source, storage_dir)
        assert to_sorted_tuples(report_df) == [
            ("", "alone", 13, 7, 6),
            ("", "visits", 13, 7, 6),
        ]
        parts = [
            pq.read_table(file)["place"].to_pylist()
            for file in (storage_dir / "visits").iterdir()
        ]
        assert sorted(parts) == [[], [3, 5], [9, 10, 11], [12]]
        assert pq.read_table(storage_dir / "alone.parquet")["place"].to_pylist() == [
            3,
            5,
            9,
            10,
            11,
            12,
        ]

    def test_raises_if_erased_member_rows_remain(
        self, spark, source, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_copies, "_copy_over", lambda *_: None)
        with pytest.raises(RuntimeError, match="remain"):
            erase_stored_copies(spark, source, tmp_path)
