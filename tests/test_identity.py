"""Tests for member record linkage and fuzzy matching against brute-force results."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rxveil.plans import members as reports
from tests.brute_force import edit_distance, label_connected_components
from tests.support import query_rows, get_sample_data_dir

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_data_dir("sf0.01")


def test_linked_identities_match_connected_components_of_shared_identifiers(
    spark, data_dir
):
    members = query_rows(data_dir, "FROM named_members")
    rows_by_identifier = defaultdict(list)
    for member in members:
        if re.fullmatch(r"[0-9]{3}-[0-9]{2}-(?!0000)[0-9]{4}", member["ssn"]):
            rows_by_identifier[member["ssn"]].append(member["row_no"])
        if "@" in member["email"]:
            rows_by_identifier[member["email"].strip(" ").lower()].append(
                member["row_no"]
            )
    edges = [
        pair
        for rows in rows_by_identifier.values()
        if len(rows) <= 10
        for pair in combinations(rows, 2)
    ]
    person_ids = label_connected_components(
        edges + [(member["row_no"],) * 2 for member in members]
    )
    component_sizes = Counter(person_ids.values())
    assert max(component_sizes.values()) > 2

    assert sorted(reports.link_member_identities(spark, data_dir).collect()) == sorted(
        (
            m["row_no"],
            m["member_token"],
            person_ids[m["row_no"]],
            component_sizes[person_ids[m["row_no"]]],
        )
        for m in members
    )


def test_fuzzy_matching_finds_all_similar_pairs(spark, data_dir):
    blocks = defaultdict(list)
    for member in query_rows(data_dir, "FROM named_members ORDER BY row_no"):
        member["name"] = " ".join(member["member_name"].lower().split())
        blocking_key = (member["age_group"], member["county"], member["state"])
        if member["name"] and all(blocking_key):
            blocks[blocking_key].append(member)
    expected = [
        (
            a["row_no"],
            b["row_no"],
            distance,
            a["ssn"] == b["ssn"] and a["ssn"].strip() != "",
        )
        for block in blocks.values()
        for a, b in combinations(block, 2)
        if (distance := edit_distance(a["name"], b["name"])) <= 1
    ]
    assert {pair[2] for pair in expected} == {0, 1}
    assert sorted(reports.similar_member_pairs(spark, data_dir).collect()) == sorted(
        expected
    )
