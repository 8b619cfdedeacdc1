import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, explode, hll_sketch_agg, lit, sequence
from pyspark.sql.types import StructType

from punchcard.operators.allocation import allocate
from punchcard.operators.changes import apply_changes, snapshot_diff
from punchcard.operators.components import (
    connected_components,
    edges_from_shared_values,
)
from punchcard.operators.conform import (
    SchemaError,
    conform_to_schema,
    enforce_schema,
    verify_schema,
)
from punchcard.operators.cooccurrence import item_counts, pair_counts
from punchcard.operators.reconcile import reconcile
from punchcard.operators.timeline import fill_gaps, rolling_distinct_count
from punchcard.sources.literals import literal_table
from tests.support import collect_by_key, day, to_sorted_tuples


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spread_out, edges_per_task
):
    rng = random.Random(5)
    sparse_ids = rng.sample(range(-(2**62), 2**62, 2**20), 150)
    edges = [
        *zip(sparse_ids, sparse_ids[1:]),
        *((n, n + 1) for n in range(1000, 1100)),
        *((n, 5000) for n in range(4900, 5000)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(120)),
        (7000, 7000),
    ]
    edges_df = literal_table(spread_out, edges + edges[:10], "a bigint, b bigint")
    actual = collect_by_key(
        connected_components(edges_df, edges_per_task), "node", "lowest", "size"
    )
    assert actual == reference_components(edges)


def test_edge_count_is_linear_for_widely_shared_value(spark):
    nodes_df = spark.range(5000).withColumn("address", lit("shared"))
    edges_df = edges_from_shared_values(nodes_df, "id", "address")
    assert edges_df.count() == 4999
    assert to_sorted_tuples(connected_components(edges_df).drop("node").distinct()) == [
        (0, 5000)
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_match_brute_force(spread_out, min_baskets):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(9)
    baskets = [
        sorted({0, *rng.sample(range(40), rng.randrange(5))}) for _ in range(200)
    ]
    baskets += [
        list(range(120)),
        list(range(0, 120, 2)),
        list(range(0, 120, 3)),
        [],
        [500, 501],
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    baskets_df = literal_table(
        spread_out, enumerate(baskets), "basket bigint, items array<int>"
    )
    actual = to_sorted_tuples(
        pair_counts(
            baskets_df, item_counts(baskets_df), min_baskets, stripes_per_task=25
        )
    )
    assert actual == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_fill_gaps_extends_each_series_to_global_date_range(spark):
    january, february, march = (day(f"2024-0{month}-01") for month in (1, 2, 3))
    input_rows = [("a", january, 1), ("a", march, 3), (None, february, 2)]
    df = literal_table(spark, input_rows, "series string, month date, n int")
    gap_rows = [("a", february, None), (None, january, None), (None, march, None)]
    assert set(to_sorted_tuples(fill_gaps(df, "month", "month", ["series"]))) == {
        *input_rows,
        *gap_rows,
    }


@pytest.mark.parametrize("days", [7, 12])
def test_rolling_distinct_count_is_within_tolerance_with_gaps_and_high_cardinality(
    spark, days
):
    start = day("2026-01-01")
    visitor_ranges = {0: (0, 3), 1: (2, 40_000), 9: (30_000, 60_000), 30: (5, 6)}
    daily_df = (
        literal_table(
            spark,
            [(n, *ids) for n, ids in visitor_ranges.items()],
            "n int, low int, high int",
        )
        .withColumn("visitor", explode(sequence("low", col("high") - 1)))
        .groupBy(date_add(lit(start), "n").alias("day"))
        .agg(hll_sketch_agg("visitor", 14).alias("seen"))
    )
    estimates_df = rolling_distinct_count(
        fill_gaps(daily_df, "day", "day"), "day", "seen", days
    )
    actual = collect_by_key(estimates_df, "day", "seen")
    for day_offset in range(31):
        window_ranges = (
            range(*ids)
            for n, ids in visitor_ranges.items()
            if 0 <= day_offset - n < days
        )
        exact_count = len(set().union(*window_ranges))
        assert actual[start + timedelta(day_offset)] == pytest.approx(
            exact_count, rel=0.03
        )


@pytest.mark.parametrize(
    "weights, budget, quotas",
    [
        ([1, 3, 4], 20, [2, 8, 10]),
        ([1, 1, 1], 100, [34, 33, 33]),
        ([1000, 1, 0], 100, [96, 2, 2]),
        ([0, 0], 10, [8, 2]),
        ([4 * 10**18, 4 * 10**18], 10**6, [500_000, 500_000]),
    ],
)
def test_quotas_round_half_to_even_and_sum_to_budget(spark, weights, budget, quotas):
    weights_df = literal_table(spark, enumerate(weights), "n int, weight bigint")
    actual = collect_by_key(
        allocate(weights_df, "n", "weight", budget, minimum=2), "n", "quota"
    )
    assert actual == dict(enumerate(quotas))


SNAPSHOTS = st.dictionaries(
    st.integers(0, 6),
    st.tuples(st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, 1])),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(SNAPSHOTS, SNAPSHOTS)
def test_applying_diff_rebuilds_new_snapshot(spark, before, after):
    old_df, new_df = (
        literal_table(
            spark, [(key, *row) for key, row in rows.items()], "id int, s string, n int"
        )
        for rows in (before, after)
    )
    changes_df = snapshot_diff(old_df, new_df, "id").drop("changed_columns")
    assert to_sorted_tuples(
        apply_changes(old_df, changes_df, "id")
    ) == to_sorted_tuples(new_df)
    assert changes_df.count() == sum(
        before.get(key) != after.get(key) for key in before | after
    )


def test_new_column_counts_as_change_only_when_non_null(spark):
    old_df = literal_table(spark, [(1, "x"), (2, "y")], "id int, z string")
    new_df = literal_table(
        spark, [(1, "x", None), (2, None, 5)], "id int, z string, a int"
    )
    changes_df = snapshot_diff(old_df, new_df, "id")
    assert to_sorted_tuples(changes_df) == [(2, "update", "a,z", None, 5)]
    assert to_sorted_tuples(
        apply_changes(old_df, changes_df.drop("changed_columns"), "id")
    ) == to_sorted_tuples(new_df)


def test_conform_renames_casts_and_applies_defaults(spark):
    source_df = literal_table(
        spark, [("1", "7"), ("2", "many")], "`no.` string, qty string"
    )
    schema = StructType.fromDDL("id bigint, units int, note string")
    mapping = {"id": {"from": "no."}, "units": {"from": "qty", "default": 0}}
    conformed_df = conform_to_schema(source_df, mapping, schema)
    verify_schema(conformed_df, schema, "fitted")
    assert to_sorted_tuples(conformed_df) == [(1, 7, None), (2, 0, None)]


@pytest.mark.parametrize(
    "mapping, complaint",
    [
        ({"id": {"from": "key"}}, "missing column key"),
        ({"ident": {"from": "id"}}, "unknown column ident"),
        ({"id": {"form": "id"}}, "form"),
    ],
)
def test_conform_rejects_invalid_mapping(spark, mapping, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_to_schema(spark.range(1), mapping, StructType.fromDDL("id bigint"))


def test_enforce_schema_widens_types_but_rejects_narrowing(spark):
    df = literal_table(spark, [("x", 1)], "extra string, n int")
    assert enforce_schema(df, StructType.fromDDL("n bigint"), "t").dtypes == [
        ("n", "bigint")
    ]
    with pytest.raises(SchemaError, match="t.n is int"):
        enforce_schema(df, StructType.fromDDL("n smallint"), "t")


def test_reconcile_reports_types_counts_and_totals(spark):
    source_df = literal_table(
        spark,
        [(1, 0.1, 1.0, 1, "a"), (2, 0.2, 1.0, 2, None)],
        "id int, paid double, fee double, code int, gone string",
    )
    target_df = literal_table(
        spark,
        [(1, 0.3, 1.0, "1", True), (2, 0.0, 1.01, "2", True)],
        "id bigint, paid double, fee double, code string, added boolean",
    )
    report_df = reconcile(source_df, target_df, ["paid", "fee"])
    assert collect_by_key(
        report_df,
        "column_name",
        "schema_status",
        "source_filled",
        "target_sum",
        "agrees",
    ) == {
        "id": ("compatible", 2, None, True),
        "paid": ("same", 2, 0.3, True),
        "fee": ("same", 2, 2.01, False),
        "code": ("retyped", 2, None, False),
        "gone": ("missing", 1, None, False),
        "added": ("extra", None, None, False),
    }
