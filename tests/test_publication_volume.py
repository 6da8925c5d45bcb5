"""Tests for shuffle volume and intermediate storage during publishing."""

import pytest

from rxveil.analytics.metrics import all_metrics
from rxveil.functions.masking import TokenKey
from rxveil.jobs.publish import QUALITY, publish
from rxveil.plans.defaults import DEMO_KEY, DEMO_RUN_TIME
from rxveil.privacy.safe_layer import build_safe_layer
from rxveil.quality import checks
from rxveil.sources.publication import CLAIMS_TABLE, Publication
from rxveil.sources.raw_csv import scan_raw_csv
from rxveil.sources.scratch import get_shared_folder
from rxveil.sources.tables import read_sources
from tests.support import FILLER_BYTES, bag, write_padded_sources, write_tables

pytestmark = pytest.mark.usefixtures("cluster_like")


def measure_scratch_bytes(spark) -> int:
    fs, path = get_shared_folder(spark).hadoop()
    return fs.getContentSummary(path).getLength()


def test_claims_published_as_csv_are_not_copied_to_scratch(spark, tmp_path):
    sources = read_sources(spark, write_padded_sources(tmp_path / "data"))
    publication = Publication(spark, tmp_path / "out")
    bytes_before = measure_scratch_bytes(spark)
    publish(sources, publication, DEMO_KEY, DEMO_RUN_TIME)
    assert measure_scratch_bytes(spark) - bytes_before < FILLER_BYTES / 4
    assert publication.read(CLAIMS_TABLE).count() == 1000
    assert publication.read("claims_trend_by_month").collect() == [
        ("2025-01", 1000, 1000)
    ]
    assert publication.read("rx_spend_by_age_group").collect() == [("", 1, 1000, 1000)]


def test_preaggregated_metrics_match_claim_level_metrics(spark, tmp_path):
    # Synthetic data with token collisions, orphan claims, invalid values and a wide range of amounts.
    key = TokenKey("test-salt", length=1)
    member_ids = ["", " ", *[f"M{n}" for n in range(20)]]
    amounts = ["0.01", "999999.99", "1000000", "-1000000.01", "99999999.99", "n/a"]
    claims = [
        {"member_id": member_id, "claim_date": claim_date, "paid_amount": amount}
        for member_id in [*member_ids[:-1], "stranger"]
        for claim_date in ("2025-1-1", "2025-1-1", "2025-2-1", "2025-2-30")
        for amount in amounts
    ]
    tables = {
        "members": [
            {"member_id": member_id, "age_group": member_id}
            for member_id in member_ids + member_ids[:3]
        ],
        "enrollment": [
            {"member_id": m, "plan_name": m, "effective_date": "2025-1-1"}
            for m in member_ids
        ],
        "pharmacy_claims": [*claims, {"member_id": member_ids[-1], "paid_amount": "5"}],
    }
    numbered_tables = {
        t: [{"row_no": n, **row} for n, row in enumerate(tables[t])] for t in tables
    }
    sources = read_sources(spark, write_tables(tmp_path / "data", numbered_tables))
    publication = Publication(spark, tmp_path / "out")
    publish(sources, publication, key, DEMO_RUN_TIME)
    quality = checks.build_quality_summary(sources)
    assert bag(publication.read(QUALITY)) == bag(quality)
    expected = all_metrics(
        build_safe_layer(sources, key), publication.read(QUALITY), DEMO_RUN_TIME
    )
    for name, metric in expected.items():
        assert sorted(publication.read(name).collect()) == sorted(
            metric.collect()
        ), name


def test_hash_collisions_are_not_counted_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checks, "HASH_BITS", 1)
    members, _, claims = read_sources(spark, write_padded_sources(tmp_path))
    assert (
        checks.count_issues(claims, checks.CLAIM_RULES, members).first().duplicate_rows
        == 10
    )


def test_csv_record_positions_use_minimal_scratch_space(spark, tmp_path):
    source_path = tmp_path / "source.csv"
    bytes_before = measure_scratch_bytes(spark)
    source_path.write_text("status\n" + "Paid\n" * 50_000)
    parsed_df = scan_raw_csv(spark, str(source_path), ["status"])
    assert measure_scratch_bytes(spark) - bytes_before < 25_000
    assert sorted(parsed_df.collect()) == [(n + 1, "Paid") for n in range(50_000)]
