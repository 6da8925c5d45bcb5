"""Tests that coverage matching scales its partition count with the input size."""

import re

from rxveil.analytics import coverage
from rxveil.sources.tables import RawSources
from tests.support import make_input_table, get_physical_plan


def test_window_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(coverage, "ENROLLMENTS_PER_TASK", 2)
    monkeypatch.setattr(coverage, "CLAIMS_PER_TASK", 3)
    dates = dict.fromkeys(("claim_date", "effective_date"), "2025-1-1")
    rows = [{"member_id": f"M{n}", "paid_amount": "1", **dates} for n in range(60)]
    sources = RawSources(
        *(make_input_table(spark, name, rows) for name in RawSources._fields)
    )
    spend_df = coverage.spend_by_covering_plan(sources)
    assert set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(spend_df))
    ) == {"30", "20"}
    assert spend_df.collect() == [(True, "", "", 60, 60, 60)]
