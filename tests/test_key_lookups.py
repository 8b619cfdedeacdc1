"""Test that a change batch looks up its keys without a full table scan."""

import random

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from punchcard.mirror.replica import Replica
from punchcard.sources import keyed_table
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.literals import literal_table
from punchcard.sources.schemas import SCHEMAS
from tests.support import make_change, make_df, run_with_task_metrics, to_sorted_tuples

TRANSACTIONS_TABLE = "member_transactions"


def test_random_key_lookups_scan_under_ten_percent_of_large_table(spark, tmp_path):
    def make_deletes_df(ids):
        changes = [
            make_change(seq, "delete", TRANSACTIONS_TABLE, transaction_id=n)
            for seq, n in enumerate(ids)
        ]
        return make_df(spark, "mirror_changes", changes)

    row_count = 10_000_000
    replica = Replica(spark, str(tmp_path), TRANSACTIONS_TABLE)
    columns = {
        field.name: lit(None).cast(field.dataType)
        for field in SCHEMAS[TRANSACTIONS_TABLE]
    }
    columns |= {
        "transaction_id": col("id") * 7919 % row_count * 2,
        "member_id": col("id"),
    }
    replica.seed(spark.range(row_count, numPartitions=8).withColumns(columns))

    member_ids = random.Random(1).sample(range(row_count), 1000)
    member_by_txn = {
        member_id * 7919 % row_count * 2: member_id for member_id in member_ids
    }

    def look_up_stored_members(ids):
        pending_df = replica.pending(make_deletes_df(ids), "member_id")
        return dict(
            to_sorted_tuples(pending_df.select("transaction_id", "stored.member_id"))
        )

    actual, rows_read, _ = run_with_task_metrics(
        spark, tmp_path / "log", lambda: look_up_stored_members(member_by_txn)
    )
    assert actual == member_by_txn
    assert 1000 <= rows_read < row_count / 10

    # Bloom filters skip most reads for new keys that fall between the stored ones.
    new_keys = [n + 1 for n in member_by_txn]
    actual, new_key_rows_read, _ = run_with_task_metrics(
        spark, tmp_path / "new", lambda: look_up_stored_members(new_keys)
    )
    assert actual == dict.fromkeys(new_keys)
    assert new_key_rows_read < rows_read / 4


@pytest.mark.parametrize("most_keys", [5, 1000])
def test_lookups_reflect_all_upserts_with_and_without_key_pushdown(
    spark, tmp_path, monkeypatch, most_keys
):
    for name, value in {
        "_BYTES_PER_KEY": 1,
        "_KEYS_PER_SCAN": 25,
        "_MOST_KEYS": most_keys,
    }.items():
        monkeypatch.setattr(keyed_table, name, value)
    schema = StructType.fromDDL("id bigint, part int, version int")
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id", "part"],
        ranges=RangePartitioning("id", 100),
    )
    ids, rng, expected = [-(2**63), *range(-150, 150), 2**63 - 1], random.Random(2), {}
    for version, upsert_ids in enumerate(
        [ids[::2], rng.sample(ids, 90), rng.sample(ids, 90)]
    ):
        rows = [
            (n, part, version)
            for n in [*upsert_ids, None]
            for part in range(version + 1)
        ]
        table.upsert(literal_table(spark, rows, schema))
        expected |= {row[:2]: row for row in rows}

    lookup_ids = [ids[0], ids[-1], 9999, *rng.choices(ids, k=70)]
    result_df = table.look_up(
        literal_table(spark, [(n,) for n in [*lookup_ids, None]], "id bigint")
    )
    assert to_sorted_tuples(result_df) == sorted(
        row for row in expected.values() if row[0] in lookup_ids
    )
    assert table.look_up(spark.range(0)).count() == 0


def test_range_partition_column_must_be_part_of_key(spark):
    with pytest.raises(ValueError, match="not part of the key"):
        KeyedTable(
            spark,
            "",
            SCHEMAS[TRANSACTIONS_TABLE],
            ["transaction_id"],
            ranges=RangePartitioning("member_id", 9),
        )
