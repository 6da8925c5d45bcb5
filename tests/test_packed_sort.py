"""Tests for sorting rows in compressed batches against Spark's built-in sort."""

from functools import partial

from pyspark.sql import functions as F

from rxveil.operators import packed_sort
from rxveil.sources.raw_csv import write_sources
from rxveil.sources.tables import read_sources
from tests.support import FILLER_BYTES, bag, write_padded_sources, measure_shuffle_bytes


def test_sorts_rows_into_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(packed_sort, "ROWS_PER_RANGE", 100)
    df = spark.range(2000).selectExpr(
        "if(id = 5, NULL, xxhash64(id % 1900)) AS number",
        "nullif(repeat('é', id % 4), 'é') AS text",
    )
    sorted_df = packed_sort.sort_by_integer_column(df, "number")
    assert (
        sorted_df.select("number").collect()
        == df.select("number").orderBy("number").collect()
    )
    assert bag(sorted_df) == bag(df)
    assert (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


def test_csv_export_shuffles_compressed_data(spark, tmp_path):
    sources = read_sources(spark, write_padded_sources(tmp_path / "data"))
    assert (
        measure_shuffle_bytes(spark, partial(write_sources, sources, tmp_path / "csv"))
        < 1.5 * FILLER_BYTES
    )
