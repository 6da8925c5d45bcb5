"""Test that an attacker cannot solve for suppressed small cells from the published values."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rxveil.operators.suppression import suppress_small_cells
from rxveil.plans.defaults import DEMO_KEY
from rxveil.privacy import release
from rxveil.sources.tables import read_sources
from tests.support import query_rows, records, get_sample_data_dir

K = 11
TOTAL = ()


def find_derivable_cells(cells: set, suppressed: set) -> set:
    """Return suppressed (table, row, column) cells that are linear combinations of published ones."""
    equations = defaultdict(dict)
    for cell in cells:
        table, row, column = cell
        equations[table, "along", row][cell] = -1 if column == TOTAL else 1
        equations[table, "down", column][cell] = -1 if row == TOTAL else 1
    unknowns = sorted(suppressed)
    constraints = [terms for terms in equations.values() if len(terms) > 1]
    matrix = np.array(
        [[terms.get(cell, 0) for cell in unknowns] for terms in constraints],
        dtype=float,
    )
    projection_diagonal = np.diag(np.linalg.pinv(matrix, rcond=1e-9) @ matrix)
    return {
        cell for cell, value in zip(unknowns, projection_diagonal) if value > 1 - 1e-6
    }


def make_random_table(rng: random.Random, name: str) -> Counter:
    """Generate member counts and marginal totals for a table of random shape and density."""
    counts = Counter()
    density = rng.choice([0.2, 0.5, 1])
    for row in range(rng.randint(1, 7)):
        for column in range(rng.randint(1, 6)):
            if rng.random() < density:
                count = rng.choice([1, 2, 6, 10, 11, 12, 40, 90, 200])
                for labels in [
                    (r, c)
                    for r in [(str(row),), TOTAL]
                    for c in [(str(column),), TOTAL]
                ]:
                    counts[name, *labels] += count
    return counts


def test_small_cells_of_random_tables_cannot_be_derived(spark):
    rng = random.Random(17)
    tables = [make_random_table(rng, f"table {number}") for number in range(300)]
    rows = [
        {"table_name": name, "row": row, "column": column, "member_count": count}
        for counts in tables
        for (name, row, column), count in counts.items()
    ]
    protected = records(
        suppress_small_cells(spark.createDataFrame(pa.Table.from_pylist(rows)), K)
    )
    status = {
        (c["table_name"], tuple(c["row"]), tuple(c["column"])): c["status"]
        for c in protected
    }
    assert len(protected) == len(rows)

    num_needing_secondary_suppression = 0
    for counts in tables:
        small = {cell for cell, count in counts.items() if count < K}
        suppressed = {cell for cell in counts if status[cell] != "published"}
        assert small == {cell for cell in counts if status[cell] == "small"}
        assert all(cell[1:] != (TOTAL, TOTAL) for cell in suppressed - small)
        if small:
            assert not find_derivable_cells(set(counts), suppressed) & small
            num_needing_secondary_suppression += bool(
                find_derivable_cells(set(counts), small)
            )
        else:
            assert not suppressed
    assert num_needing_secondary_suppression > 100


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_small_cells_of_release_are_suppressed_and_cannot_be_derived(
    spark, awkward_dir, data
):
    data_dir = awkward_dir if data == "awkward" else get_sample_data_dir("sf0.001")
    sources = read_sources(spark, data_dir)

    def get_cell_key(cell):
        return cell["table_name"], tuple(cell["row"]), tuple(cell["column"])

    original = {
        get_cell_key(cell): cell
        for cell in records(release.build_release_cells(sources, DEMO_KEY))
    }
    released = {
        get_cell_key(cell): cell
        for cell in records(release.build_protected_release(sources, DEMO_KEY))
    }
    assert released.keys() == original.keys()
    suppressed = {cell for cell, row in released.items() if row["suppressed"]}
    small = {cell for cell, row in original.items() if row["member_count"] < K}
    assert small < suppressed
    assert not find_derivable_cells(set(original), suppressed) & small
    for cell, row in released.items():
        for measure in release.MEASURE_COLUMNS:
            assert row[measure] == (
                None if cell in suppressed else original[cell][measure]
            )

    (grand_totals,) = query_rows(
        data_dir,
        "SELECT count(DISTINCT member_id), count(*), sum(paid_amount) FROM kept_claims",
    )
    for table in (
        "pbm_spend_by_plan",
        "rx_spend_by_age_group",
        "claims_trend_by_month",
        release.COUNTY_TABLE,
    ):
        assert [
            released[table, TOTAL, TOTAL][measure]
            for measure in release.MEASURE_COLUMNS
        ] == list(grand_totals.values())
        row_totals = [
            row
            for (name, labels, column), row in original.items()
            if name == table and labels and not column
        ]
        assert (
            sum(row["total_spend"] for row in row_totals)
            == original[table, TOTAL, TOTAL]["total_spend"]
        )
