"""Tests for tables partitioned by month and load."""

import re

import pytest

from rxveil.schemas import LONG, TEXT, extend_schema, build_schema
from rxveil.sources.location import Location
from rxveil.sources.monthly import MonthlyTable, PartitionKey
from rxveil.sources.tables import create_literal_table
from tests.support import get_file_mtimes, get_physical_plan, session_settings

SCHEMA = build_schema(note=TEXT, claim_month=TEXT, amount=LONG)
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    "spark.sql.shuffle.partitions": "199",
}


@pytest.fixture(params=["csv", "parquet"])
def table(spark, tmp_path, request):
    return MonthlyTable(Location(spark, tmp_path), SCHEMA, "claim_month", request.param)


def make_df_with_load(spark, *rows):
    return create_literal_table(spark, rows, extend_schema(SCHEMA, load=TEXT))


def test_month_filter_prunes_partitions(spark, table, tmp_path):
    rows = [
        ("a,\n", "2025-01", 1),
        ("", "2025-02", 2),
        ("c", "2025-02", 3),
        ("d", "0001-01", 4),
    ]
    assert table.write(create_literal_table(spark, rows, SCHEMA)) == 4
    assert sorted(table.read().collect()) == sorted(rows)

    # Add a corrupt file so the read fails unless the January partition is pruned.
    (tmp_path / "month=2025-01" / "load=all" / "part-spoilt").write_text(
        "header\nx,y,z,z\n"
    )
    february_df = table.read().where("claim_month = '2025-02'")
    assert re.search(
        r"PartitionFilters: \[[^\]]* = 2025-02", get_physical_plan(february_df)
    )
    assert sorted(february_df.collect()) == rows[1:3]


def test_partition_overwrite_is_idempotent_and_preserves_other_partitions(
    spark, table, tmp_path
):
    table.write(
        make_df_with_load(
            spark, *[("old", f"2025-0{month}", month, "1") for month in (1, 2, 3)]
        )
    )
    original_mtimes = get_file_mtimes(tmp_path)
    partitions = [
        PartitionKey("2025-01", "2"),
        PartitionKey("2025-02", "1"),
        PartitionKey("2025-03", "1"),
    ]
    for _ in range(2):
        table.replace(
            make_df_with_load(
                spark, ("late", "2025-01", 5, "2"), ("new", "2025-02", 6, "1")
            ),
            partitions,
        )
    assert sorted(row.amount for row in table.read().collect()) == [1, 5, 6]
    unchanged_files = original_mtimes.items() & get_file_mtimes(tmp_path).items()
    assert [str(path.parent) for path, _ in unchanged_files] == ["month=2025-01/load=1"]


def test_writes_multiple_files_for_large_month_and_one_for_small_month(spark, tmp_path):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS note",
        "IF(id % 100 = 0, '2025-01', '2025-02') claim_month",
        "id amount",
    )
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        MonthlyTable(Location(spark, tmp_path), SCHEMA, "claim_month", "parquet").write(
            df
        )
    month_dirs = [path.parts[0] for path in get_file_mtimes(tmp_path)]
    assert (
        month_dirs.count("month=2025-01") == 1 and month_dirs.count("month=2025-02") > 3
    )
