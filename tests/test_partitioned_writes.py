"""Tests for writing partitioned output without sorting."""

import pyarrow.parquet as pq

from rxveil.sources.formats import OPEN_FILES, MAX_WRITERS_SETTING, write_partitioned
from rxveil.sources.location import Location


def test_preserves_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    original_max_writers = spark.conf.get(MAX_WRITERS_SETTING)
    num_partitions = OPEN_FILES + 2
    df = spark.range(0, 200, numPartitions=1).selectExpr(
        "id", f"id % {num_partitions} AS part"
    )
    write_partitioned(df, Location(spark, tmp_path / "rows"), "part")
    written_rows = sorted(
        pq.read_table(tmp_path / "rows").to_pylist(), key=lambda row: row["id"]
    )
    assert written_rows == [{"id": n, "part": n % num_partitions} for n in range(200)]
    assert spark.conf.get(MAX_WRITERS_SETTING) == original_max_writers
