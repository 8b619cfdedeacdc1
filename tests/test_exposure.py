"""Test k-anonymity checks against hand-computed cases and a brute-force reference."""

from collections import Counter
from itertools import combinations

import pytest

from punchcard import FolderTables
from punchcard.plans.exposure import attribute_exposure, exposed_members
from punchcard.plans.privacy import RELEASED_ATTRIBUTES
from tests.support import (
    collect_by_key,
    get_physical_plan,
    records,
    make_tables,
    to_sorted_tuples,
)


def test_individually_safe_attributes_expose_members_when_combined(spark):
    pairs = [("Gold", True), ("Gold", True), ("Gold", None), (None, True), (None, None)]
    members = records(
        "member_id tier opt_in_sms", *((n, *pair) for n, pair in enumerate(pairs))
    )
    source = make_tables(spark, loyalty_members=members)
    options = {"k": 2, "attributes": ["tier", "opt_in_sms"]}
    assert to_sorted_tuples(attribute_exposure(spark, source, **options)) == [
        ("opt_in_sms", 1, 2, 2, 0, 0, False),
        ("tier", 1, 2, 2, 0, 0, False),
        ("tier,opt_in_sms", 2, 4, 1, 3, 3, True),
    ]
    actual = to_sorted_tuples(exposed_members(spark, source, **options))
    assert actual == [(member_id, "tier,opt_in_sms", 2, 1) for member_id in (2, 3, 4)]


@pytest.mark.parametrize("folder, k", [("sf0.01", 10), ("awkward", 2)])
def test_reports_smallest_quasi_identifier_set_per_member(
    spread_out, data_dir, awkward_dir, folder, k
):
    source = FolderTables(
        spread_out, awkward_dir if folder == "awkward" else data_dir / folder
    )
    members = collect_by_key(source["loyalty_members"], "member_id")
    expected = {}
    for attribute_count in range(1, len(RELEASED_ATTRIBUTES) + 1):
        for attributes in combinations(RELEASED_ATTRIBUTES, attribute_count):
            group_keys = {
                n: tuple(member[name] for name in attributes)
                for n, member in members.items()
            }
            group_sizes = Counter(group_keys.values())
            for member_id in (n for n in members if group_sizes[group_keys[n]] < k):
                candidate = (
                    attribute_count,
                    group_sizes[group_keys[member_id]],
                    ",".join(attributes),
                )
                expected[member_id] = min(candidate, expected.get(member_id, candidate))
    exposed_df = exposed_members(spread_out, source, k=k)
    columns = ("attribute_count", "group_size", "known_attributes")
    assert collect_by_key(exposed_df, "member_id", *columns) == expected != {}


def test_groups_and_profiles_are_never_broadcast(spark, awkward_dir):
    exposed_df = exposed_members(spark, awkward_dir, k=2)
    assert exposed_df.toArrow().num_rows
    assert "Broadcast" not in get_physical_plan(exposed_df)
    assert "SortMergeJoin [mask" in get_physical_plan(exposed_df)


def test_handles_empty_input_and_rejects_invalid_attributes(spark, empty_dir):
    assert exposed_members(spark, empty_dir).count() == 0
    for attributes in ([], ["tier", "tier"]):
        with pytest.raises(ValueError, match="at least one"):
            attribute_exposure(spark, empty_dir, attributes=attributes)
