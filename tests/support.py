"""Helpers for building inputs and comparing results."""

import hashlib
import os
import random
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rxveil.plans.sql import COMMON_SQL_PATH
from rxveil.schemas import INPUT_SCHEMAS

# Force small tables through the same code paths as large ones: shuffle joins and many partitions.
# The time zone observes daylight saving time, which must not affect any result.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.session.timeZone": "Europe/Berlin",
}
# Total bytes of random, incompressible padding in the claims from ``write_padded_sources``.
FILLER_BYTES = 2_000_000


class Stop(Exception):
    """Simulated node failure in the middle of a job."""


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the shared sample dataset for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame as ``read_table`` would. The first column defaults to the row number."""
    first_column = INPUT_SCHEMAS[name].names[0]
    numbered_rows = [
        {first_column: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        to_arrow_table(name, numbered_rows), INPUT_SCHEMAS[name]
    ).fillna("")


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Run a SELECT that may reference the shared CTEs and return its rows."""
    return run_sql(
        data_dir, COMMON_SQL_PATH.read_text(encoding="utf-8") + query
    ).to_pylist()


def records(table: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return table.toArrow().to_pylist()


def bag(table: DataFrame | pa.Table) -> Counter:
    """Return a table's rows as a multiset, with doubles rounded to 11 significant digits."""
    rows = records(table) if isinstance(table, DataFrame) else table.to_pylist()
    return Counter(
        repr(
            [
                float(f"{v:.11g}") + 0.0 if isinstance(v, float) else v
                for v in row.values()
            ]
        )
        for row in rows
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(left.type) or left.type == right.type, left.name
    left, right = bag(actual), bag(expected)
    assert (list(left - right)[:5], list(right - left)[:5]) == ([], [])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under a directory, keyed by relative path."""
    return {
        path.relative_to(directory): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


def get_physical_plan(table: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().sparkPlan().toString()


def get_scan_shuffle_flags(table: DataFrame) -> list[tuple[str, bool]]:
    """Return each Parquet path the plan scans and whether its rows are shuffled before any join."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def iter_scans(node, is_shuffled: bool) -> Iterator[tuple[str, bool]]:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            for path in to_list(node.relation().location().rootPaths()):
                yield path.toString(), is_shuffled
        children = (
            [node.executedPlan()]
            if name == "AdaptiveSparkPlan"
            else to_list(node.children())
        )
        for child in children:
            yield from iter_scans(
                child, "Exchange" in name or (is_shuffled and "Join" not in name)
            )

    return list(iter_scans(table._jdf.queryExecution().executedPlan(), False))


def write_padded_sources(data_dir: Path) -> str:
    """Write synthetic sources with large random claim IDs, so a full-row shuffle is measurable.

    Of the 1,010 claims, the last 10 are duplicates, and 10 others have no matching member.
    """
    rng = random.Random(1)
    members = [{"member_id": f"M{n}"} for n in range(99)]
    valid_fields = {"claim_date": "2025-1-1", "paid_amount": "1"}
    claims = [
        {
            "claim_id": rng.randbytes(FILLER_BYTES // 1000).hex(),
            "member_id": f"M{n % 100}",
            **valid_fields,
        }
        for n in range(1000)
    ]
    tables = {"members": members, "pharmacy_claims": claims + claims[:10]}
    ingestion_metadata = [
        {"row_no": n, "received_at": datetime(2025, 1 + n // 100, 1)}
        for n in range(1010)
    ]
    return write_tables(
        data_dir,
        {n: [*map(dict.__or__, t, ingestion_metadata)] for n, t in tables.items()},
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action in a local session and return the size of the shuffle files it leaves."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes() -> Counter:
        file_sizes = Counter()
        for path in (
            p for d in local_dirs for p in Path(d.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    sizes_before = get_shuffle_file_sizes()
    action()
    return (get_shuffle_file_sizes() - sizes_before).total()


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: pa.DataType = pa.string()
) -> list:
    """Apply a column function to each value."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(function("value")).toArrow().column(0).to_pylist()


def compute_expected_token(
    member_id: str, salt: str = "test-salt", length: int = 12
) -> str:
    """Compute a member's token without Spark."""
    return "tok_" + hashlib.sha256(f"{member_id}|{salt}".encode()).hexdigest()[:length]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def fail_once(
    monkeypatch, target, method_name: str, when=lambda *args: True, after: bool = False
) -> None:
    """Make the first matching call of a method raise ``Stop``, before or after it has run."""
    original = getattr(target, method_name)
    failure_pending = [True]

    def inject_failure(*args, **kwargs):
        if not (failure_pending and when(*args)):
            return original(*args, **kwargs)
        failure_pending.clear()
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, method_name, inject_failure)
