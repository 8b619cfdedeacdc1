import json
import random
from itertools import groupby, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform_values

from punchcard import FolderTables
from punchcard.functions.json_fields import (
    extract_raw_json_fields,
    json_skeleton,
    json_type,
)
from punchcard.mirror.breaks import schema_breaks
from punchcard.mirror.drift import schema_drift
from punchcard.sources.literals import literal_table
from punchcard.streaming.replication import mirror_evolving_replicas
from tests.support import (
    collect_by_key,
    make_change,
    make_tables,
    to_sorted_tuples,
    write_folder,
)

MEMBERS_TABLE = "loyalty_members"
JSON_TYPES = {
    str: "string",
    int: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}

TEXTS = st.text('ab{}[]:,"\\ \n\x01é😀', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)


def test_detects_schema_breaks_and_ignores_sparse_fields_and_outliers(spark, tmp_path):
    def make_payload(n):
        fields = {
            "count": str(n) if n >= 40 else n,
            "total": "n/a" if n % 9 == 0 else 1.5,
        }
        fields |= {"phone": None} if n < 30 or n == 44 else {}
        fields |= {"note": "rare"} if n % 7 == 0 else {}
        return fields | ({"cars": [n]} if n >= 20 else {})

    feed = [
        make_change(10 * n, "update", MEMBERS_TABLE, make_payload(n)) for n in range(60)
    ]
    # The truncated payloads are synthetic test data.
    feed += [
        make_change(10 * n + 1, "update", MEMBERS_TABLE, '{"count": ')
        for n in range(60)
    ]
    feed += [
        make_change(1000 + n, op, "other", {})
        for n, op in enumerate(["insert", "delete"] * 9)
    ]
    source = make_tables(spark, mirror_changes=feed[::-1] + feed[44:45] * 9)
    assert to_sorted_tuples(schema_breaks(spark, source, tmp_path, min_run=5)) == [
        (MEMBERS_TABLE, "cars", "added", 200, "absent", "present"),
        (MEMBERS_TABLE, "count", "retyped", 400, "number", "string"),
        (MEMBERS_TABLE, "phone", "dropped", 300, "present", "absent"),
    ]
    columns = spark.read.parquet(str(tmp_path / "payload_columns"))
    assert collect_by_key(columns, "column_name", "json_type") == {
        "cars": "array",
        "count": "string",
        "note": "string",
        "total": "number",
    }


def test_partitioned_break_detection_matches_sequential_reference(spread_out):
    rng, feed, expected = random.Random(3), [], []
    for table in (MEMBERS_TABLE, "member_transactions"):
        payloads, fields = {}, {}
        for seq in range(len(feed), len(feed) + 900):
            name = rng.choice(["a", "A", "b.c"])
            if rng.random() < 0.3:
                fields = fields | {name: rng.choice([1, "1", True, None, [], {}])}
            elif rng.random() < 0.2:
                fields = {key: fields[key] for key in fields if key != name}
            payloads[seq] = fields
        feed += [
            make_change(seq, "insert", table, fields)
            for seq, fields in payloads.items()
        ]
        for name in ("a", "A", "b.c"):
            presence = {
                s: "present" if name in f else "absent" for s, f in payloads.items()
            }
            values = {
                s: f[name] for s, f in payloads.items() if f.get(name) is not None
            }
            for states in (
                presence,
                {s: JSON_TYPES[type(value)] for s, value in values.items()},
            ):
                runs = [
                    (state, list(seqs)) for state, seqs in groupby(states, states.get)
                ]
                for (old, _), (new, seqs) in pairwise(
                    run for run in runs if len(run[1]) >= 8
                ):
                    event = {"absent": "dropped", "present": "added"}.get(
                        new, "retyped"
                    )
                    expected += [(table, name, event, seqs[0], old, new)] * (old != new)
    actual = schema_breaks(
        spread_out, make_tables(spread_out, mirror_changes=feed), min_run=8
    )
    assert len(expected) > 100 and to_sorted_tuples(actual) == sorted(expected)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.dictionaries(TEXTS, JSON_VALUES, max_size=4), min_size=15, max_size=15)
)
def test_raw_json_extraction_preserves_values_and_types(spark, objects):
    json_strings = (
        json.dumps(o, indent=n % 3 or None, ensure_ascii=n % 2)
        for n, o in enumerate(objects)
    )
    df = literal_table(spark, enumerate(json_strings), "n int, text string")
    skeleton_types = transform_values(
        extract_raw_json_fields(json_skeleton("text")), lambda _, v: json_type(v)
    )
    for n, fields, field_types in df.select(
        "n", extract_raw_json_fields("text"), skeleton_types
    ).collect():
        assert {name: json.loads(text) for name, text in fields.items()} == objects[n]
        assert field_types == {
            name: JSON_TYPES.get(type(v), "null") for name, v in objects[n].items()
        }


def test_replicas_preserve_edge_case_json_values(spark, tmp_path):
    raw_values = {
        "huge": "123456789012345678901234567890123456789012",
        "vast": "1e400",
        "fine": "0.1000000000000000000000000000000000000001",
        "twice": '{"a":1,"a":2}',
    }
    fields = ", ".join(f'"{name}": {text}' for name, text in raw_values.items())
    payload = f'{{"y": 0, {fields}, "y": "kept?", "\\u0071": "a\\"\\n", "none": null}}'
    feed = [make_change(1, "insert", MEMBERS_TABLE, payload, member_id=1)]
    source = write_folder(tmp_path, mirror_changes=feed)
    raw_values |= {"y": "kept?", "q": 'a"\n'}
    assert (
        collect_by_key(
            mirror_evolving_replicas(spark, source), "column_name", "value_text"
        )
        == raw_values
    )

    report = schema_drift(spark, source, tmp_path / "drift")
    assert collect_by_key(report, "column_name", "filled_rows") == dict.fromkeys(
        raw_values, 1
    ) | {"none": 0}
    replica = FolderTables(spark, tmp_path / "drift").as_stored(MEMBERS_TABLE)
    assert raw_values.items() <= replica.first().asDict().items()
