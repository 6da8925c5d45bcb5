"""Tests for published metrics derived from per-member spend."""

from pyspark.sql import DataFrameWriter

from rxveil.jobs.publish import publish
from rxveil.plans.defaults import DEMO_KEY, DEMO_RUN_TIME
from rxveil.sources.publication import Publication
from rxveil.sources.tables import read_sources
from tests.support import write_padded_sources, get_scan_shuffle_flags


def test_spend_metrics_share_single_scan_of_safe_claims(spark, tmp_path, monkeypatch):
    sources = read_sources(spark, write_padded_sources(tmp_path / "data"))
    publication = Publication(spark, tmp_path / "out")
    written_dfs = []
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: written_dfs.append(writer._df) or original_save(writer),
    )
    table_names = ["pbm_spend_by_plan", "rx_spend_by_age_group"]
    publish(sources, publication, DEMO_KEY, DEMO_RUN_TIME, table_names)
    scanned_paths = [
        path for df in written_dfs for path, _ in get_scan_shuffle_flags(df)
    ]
    assert sum("pharmacy_claims_safe" in path for path in scanned_paths) == 1
    assert publication.read("rx_spend_by_age_group").collect() == [("", 1, 1000, 1000)]
