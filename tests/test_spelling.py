import random

import pytest

from punchcard.operators.edit_distance import edit_distance_join
from punchcard.quality.spelling import suggest_code_spellings, suggest_spellings
from punchcard.reports.members import member_lookup
from punchcard.sources.literals import literal_table
from tests.support import get_physical_plan, records, make_tables, to_sorted_tuples


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize(
    "distance, indexed", [(0, 32), (1, 32), (2, 32), (2, 4), (3, 6)]
)
def test_edit_distance_join_matches_brute_force(spread_out, distance, indexed):
    rng = random.Random(distance)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"aéè😀"])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        return text

    base_strings = [
        "".join(rng.choices("abé😀", k=length)) for length in (0, 2, 5, 6, 9, 33, 40)
    ]
    left, right = (
        [add_typos(rng.choice(base_strings)) for _ in range(70)] for _ in range(2)
    )
    input_dfs = (
        literal_table(spread_out, zip([*side, None]), "text string")
        for side in (left, right)
    )
    joined = edit_distance_join(*input_dfs, distance, indexed)
    pairs = [(a, b, levenshtein(a, b)) for a in set(left) for b in set(right)]
    assert to_sorted_tuples(joined) == sorted(
        pair for pair in pairs if pair[2] <= distance
    )
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)


def test_suggestions_rank_by_distance_then_frequency_then_value(spark):
    # These names are fictional.
    long_name = "x" * 3000
    names = [
        (" ANN", "Lee "),
        ("ann", "lee"),
        ("Anne", "Lee"),
        ("Anna", "Lee"),
        ("Ánna", "Lea"),
    ]
    names += [("Ann", None), ("Zed", "Quill"), (long_name, "a"), (long_name, "b")]
    sold_skus = (
        ["AB-2"] * 2 + ["AB-3"] * 2 + ["AB-1", " ab-1", "AB-9", "AB-9", "", None]
    )
    source = make_tables(
        spark,
        loyalty_members=records("first_name last_name", *names),
        sku_reference=records("sku", *zip(["AB-1", "AB-2", "AB-3", "AB-10", "ZZZZZZ"])),
        transaction_items=records("sku", *zip(sold_skus)),
    )
    assert to_sorted_tuples(suggest_spellings(spark, source)) == [
        ("name", "ann lee", 2, 2, "anna lee", 1),
        ("name", "anna lee", 1, 3, "ann lee", 1),
        ("name", "anne lee", 1, 2, "ann lee", 1),
        ("name", f"{long_name} a", 1, 1, f"{long_name} b", 1),
        ("name", f"{long_name} b", 1, 1, f"{long_name} a", 1),
        ("name", "zed quill", 1, 0, None, None),
        ("name", "ánna lea", 1, 1, "anna lee", 2),
        ("sku", "", 1, 0, None, None),
        ("sku", " ab-1", 1, 4, "AB-1", 0),
        ("sku", "AB-9", 2, 4, "AB-2", 1),
    ]
    assert suggest_spellings(spark, make_tables(spark)).count() == 0


def test_misspelled_synonym_resolves_to_column_specific_code(spark):
    rows = [("Gold", "active"), ("Glod", "lapsd"), (" vip", "unheard of"), (None, None)]
    source = make_tables(
        spark,
        loyalty_members=records("tier member_status", *rows),
        coupons=records("status", ("lapsd",), ("lapsd",)),
    )
    assert to_sorted_tuples(suggest_code_spellings(spark, source)) == [
        ("coupons.status", "lapsd", 2, 1, "expired", 1),
        ("loyalty_members.member_status", "lapsd", 1, 1, "inactive", 1),
        ("loyalty_members.member_status", "unheard of", 1, 0, None, None),
        ("loyalty_members.tier", " vip", 1, 1, "Platinum", 0),
        ("loyalty_members.tier", "Glod", 1, 1, "Gold", 2),
    ]


def test_member_lookup_supports_fuzzy_name_matching(spark, programme):
    requests = literal_table(spark, [("Ada Stoen",)], "lookup_name string")
    assert member_lookup(spark, programme, requests).count() == 0
    matches = member_lookup(spark, programme, requests, max_distance=2)
    assert to_sorted_tuples(matches.select("member_id", "lookup_name")) == [
        (1, "ada stone"),
        (3, "ada stone"),
    ]
