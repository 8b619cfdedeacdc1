import pytest

from punchcard import FolderTables, FrameTables
from punchcard.operators.inclusion import comparable_fields, sketch_candidates
from punchcard.plans.discovery import FOREIGN_TABLES, discover_source_links
from punchcard.sources.literals import literal_table
from tests.support import collect_by_key, to_sorted_tuples


@pytest.fixture
def unfamiliar(spread_out):
    shops = [(n, f"s{n}", n // 2, n or None) for n in range(4)]
    # Seven of ten visits reference one shop, so orphan keys are most distinct values but few rows.
    visits = [
        (shop, str(shop), "s1" if shop else None, None, 1.0)
        for shop in [0] * 7 + [7, 8, 9]
    ]
    table_specs = {
        "shops": (shops, "id bigint, code string, repeats int, gaps int"),
        "visits": (
            visits,
            "`shop.id` smallint, digits string, code string, unused int, x double",
        ),
        "closed": ([], "id int"),
    }
    tables = {
        name: literal_table(spread_out, *spec) for name, spec in table_specs.items()
    }
    return FrameTables(spread_out, tables)


def test_discovers_keys_and_foreign_keys_at_orphan_share_threshold(
    spread_out, unfamiliar, tmp_path
):
    def run_discovery(max_orphan_share):
        options = {
            "tables": list(unfamiliar.frames),
            "max_orphan_share": max_orphan_share,
        }
        return set(
            to_sorted_tuples(
                discover_source_links(spread_out, unfamiliar, tmp_path, **options)
            )
        )

    always_expected = {
        ("key", "shops", "id", 4, 4, None, None, None, None, None, None),
        ("key", "shops", "code", 4, 4, None, None, None, None, None, None),
        ("link", "visits", "code", 3, 1, "shops", "code", 0, 0.0, 0.25, 1),
    }
    assert run_discovery(0.29) == always_expected
    link_at_threshold = (
        "link",
        "visits",
        "shop.id",
        10,
        4,
        "shops",
        "id",
        3,
        0.3,
        0.25,
        1,
    )
    assert run_discovery(0.3) == always_expected | {link_at_threshold}
    columns_df = spread_out.read.parquet(str(tmp_path / "source_columns"))
    assert columns_df.count() == 10 and columns_df.where("is_key").count() == 2
    visit_columns_df = columns_df.where(
        "table_name = 'visits' AND position IN (1, 2, 5)"
    )
    assert collect_by_key(
        visit_columns_df, "column_name", "data_type", "parent_column"
    ) == {
        "shop.id": ("smallint", "id"),
        "digits": ("string", None),
        "x": ("double", None),
    }


def test_true_foreign_keys_in_order_database_rank_first(spark, data_dir):
    top_links_df = discover_source_links(spark, data_dir / "sf0.01").where(
        "link_rank = 1"
    )
    assert collect_by_key(
        top_links_df, "column_name", "parent_column", "orphan_share"
    ).items() >= {
        ("o_custkey", ("c_custkey", 0)),
        ("l_orderkey", ("o_orderkey", 0)),
        ("l_partkey", ("p_partkey", 0)),
        ("l_suppkey", ("s_suppkey", 0)),
        ("c_nationkey", ("n_nationkey", 0)),
        ("s_nationkey", ("n_nationkey", 0)),
        ("n_regionkey", ("r_regionkey", 0)),
    }


def test_sketches_prune_most_candidate_pairs(spark, data_dir):
    source = FolderTables(spark, data_dir / "sf0.01")
    tables = {name: source.as_stored(name) for name in FOREIGN_TABLES}
    fields, (keys, links) = comparable_fields(tables), sketch_candidates(tables, 0.1)
    assert len(links) < len(fields) ** 2 / 10
    shuffled_columns = {
        fields[n].column_name for n in keys | {column for column, _ in links}
    }
    assert not shuffled_columns & {"l_returnflag", "l_linestatus", "o_orderstatus"}
