"""Test I/O for CSV sources, typed tables, batch tables and the shared scratch folder."""

import csv
import gzip
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from rxveil.operators.relational import sum_by
from rxveil.schemas import LONG, SOURCE_FIELDS, TEXT, TIMESTAMP, build_schema
from rxveil.sources.batches import BatchLog, UpsertTable
from rxveil.sources.csv_splits import list_splits
from rxveil.sources.formats import read_files, write_files
from rxveil.sources.location import Location
from rxveil.sources.raw_csv import (
    CsvRules,
    MalformedRecordsError,
    MissingColumnsError,
    scan_raw_csv,
    scan_sources,
    write_csv,
    write_sources,
)
from rxveil.sources.scratch import IterationStager, recovery_folder, get_shared_folder
from rxveil.sources.tables import create_literal_table, read_sources
from tests.support import Stop, bag, get_physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("cluster_like")

TOTALS_SCHEMA = build_schema(key=TEXT, total=LONG)
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


def read_csv_rows(spark, path, columns=("a", "b")):
    return [
        tuple(row)
        for row in scan_raw_csv(spark, str(path), columns).orderBy("row_no").collect()
    ]


def test_csv_round_trip_preserves_source_values_and_order(spark, awkward_dir, tmp_path):
    sources = read_sources(spark, awkward_dir)
    write_sources(sources, str(tmp_path / "odd [name] *"))
    assert len(list(tmp_path.glob("*/pharmacy_claims.csv/part-*"))) > 1
    for name, df in (
        scan_sources(spark, str(tmp_path / "odd [name] *")).by_name().items()
    ):
        expected = (
            sources.by_name()[name]
            .orderBy("row_no")
            .select(*SOURCE_FIELDS[name])
            .collect()
        )
        assert sorted(df.collect()) == [
            (n, *row) for n, row in enumerate(expected, start=1)
        ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\n\r \\\0a#\N{ZERO WIDTH NO-BREAK SPACE}'
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    rows = list(zip(values, reversed(values)))
    df = spark.createDataFrame(pa.table({"a": values, "b": values[::-1]})).coalesce(1)
    write_csv(df, tmp_path / "table")

    (part_file,) = tmp_path.glob("table/part-*")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert list(map(tuple, csv.reader(file))) == [("a", "b"), *rows]
    assert (
        read_files(spark, [Location(spark, part_file)], df.schema, "csv").collect()
        == rows
    )
    assert [row[1:] for row in read_csv_rows(spark, part_file)] == rows
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert [row[1:] for row in read_csv_rows(spark, part_file)] == rows


def test_each_source_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "1 small.csv": "a,b\n007,None\n",
        "1+large.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + '"b",a\r\n'
        + "NA, x \r\n" * 50,
        "2.csv": "a,b\n",
        "3.csv": "",
        "4.csv": "note," * 9 + "b,a,a\n" + "," * 9 + '"p,\n""q""",,second\nshort',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = [("007", "None"), *[(" x ", "NA")] * 50, ("", 'p,\n"q"'), ("", "")]
    assert read_csv_rows(spark, tmp_path) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\n\n"])
@pytest.mark.parametrize(
    "odd_value", [' say "hi", \\', '\n"\r\n\n,', "long\n" * 900], ids=len
)
def test_large_file_is_read_in_parallel_and_in_order(
    spark, tmp_path, odd_value, ending
):
    rows = [(str(n), odd_value if n % 97 < 3 else "x") for n in range(1, 2001)]
    quoted = {"x": "x", odd_value: '"' + odd_value.replace('"', '""') + '"'}
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}b,a", *(f"{quoted[b]},{a}" for a, b in rows)]
    (tmp_path / "1.csv").write_bytes(ending.join(lines).encode())
    (tmp_path / "2.csv").write_text('a,b\n2001,"from a\nsmall file"\n')
    expected = [(int(a), a, b) for a, b in [*rows, ("2001", "from a\nsmall file")]]
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        assert len(list_splits(Location(spark, tmp_path))) > 6
        assert read_csv_rows(spark, tmp_path) == expected


@pytest.fixture(params=[{}, SMALL_SPLIT_SETTINGS], ids=["one split", "many splits"])
def any_split_size(spark, request):
    with session_settings(spark, request.param):
        yield


def test_line_endings_and_compression_do_not_affect_values(
    spark, tmp_path, any_split_size
):
    rows = [(str(n), ["z", "l1\r\nl2", "l1\nl2\r"][n % 3]) for n in range(300)]
    lines = ["a,b", *(f"{a},{b}" if b == "z" else f'{a},"{b}"' for a, b in rows)]
    for name, endings in {
        "1": ["\n"],
        "2": ["\r\n"],
        "3": ["\r\n"] * 99 + ["\n"],
    }.items():
        text = "".join(line + endings[n % len(endings)] for n, line in enumerate(lines))
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "5.csv").write_bytes(b"\n" * 5000 + text.encode())
    assert read_csv_rows(spark, tmp_path) == [
        (n, *row) for n, row in enumerate(rows * 5, start=1)
    ]


def test_records_with_extra_fields_are_reported_without_leaking_values(
    spark, tmp_path, any_split_size
):
    malformed = {
        7: "Doe, Jane,x",
        400: '"' + "long\n" * 900 + '",x,',
        401: "Doe, Jane,x,y",
        500: "short",
    }
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "2.csv").write_text(
        "a,b\n" + "\n".join(malformed.get(n, "1,x") for n in range(2, 900))
    )
    with pytest.raises(
        MalformedRecordsError, match="record 7 has 3 fields, not 2"
    ) as exc_info:
        read_csv_rows(spark, tmp_path)
    actual = sorted(row[1:] for row in exc_info.value.records.collect())
    assert actual == [(7, 3, 2), (400, 3, 2), (401, 4, 2)]
    assert "Doe" not in str(exc_info.value)


@pytest.mark.parametrize("fault", ['5" tube', '"never closed', '"a"b'])
def test_invalid_quoting_raises_with_record_number(
    spark, tmp_path, any_split_size, fault
):
    later_values = {700: '"quoted"'} if "tube" in fault else {}
    records = [
        f"{n},{({600: fault} | later_values).get(n, 'x')}" for n in range(1, 1500)
    ]
    (tmp_path / "1.csv").write_text("\n".join(["a,b", *records]))
    with pytest.raises(
        MalformedRecordsError, match="record 600 is badly quoted"
    ) as exc_info:
        read_csv_rows(spark, tmp_path)
    assert [row[1:] for row in exc_info.value.records.collect()] == [(600, None, 2)]


def test_stray_quote_parsing_matches_python_csv_reader(spark, tmp_path, any_split_size):
    def format_field(value: str) -> str:
        needs_quotes = value.startswith('"') or {*value} & {*",\r\n"}
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    values = [
        "".join(chars)
        for length in range(6)
        for chars in product('",\na', repeat=length)
    ]
    values += ['Robert "Bob" Lee', '5" tube', '"\n' * 3000]
    rows = list(zip(values, reversed(values)))
    path = tmp_path / "source.csv"
    path.write_text(
        'a,b,inch"es\n'
        + "".join(f"{format_field(a)},{format_field(b)},\n" for a, b in rows)
    )
    with path.open(newline="") as file:
        assert [(a, b) for a, b, _ in csv.reader(file)][1:] == rows
    actual_df = scan_raw_csv(spark, str(path), ["a", "b"], CsvRules(stray_quotes=True))
    assert sorted(actual_df.collect()) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize("allowed", [True, False])
def test_malformed_records_after_stray_quote_are_reported(
    spark, tmp_path, any_split_size, allowed
):
    malformed = {
        100: '5" tube,x',
        300: "1,2,3",
        500: '"a"b,"two\nlines"',
        700: "1,2,3,4",
        899: '1,"open',
    }
    (tmp_path / "1.csv").write_text(
        "a,b\n" + "\n".join(malformed.get(n, "1,xyz") for n in range(1, 999))
    )
    (tmp_path / "2.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(MalformedRecordsError) as exc_info:
        scan_raw_csv(spark, str(tmp_path), ["a", "b"], CsvRules(stray_quotes=allowed))
    expected = [(100, None), (300, 3), (500, None), (700, 4), (899, None), (901, 3)]
    assert (
        sorted(row[1:3] for row in exc_info.value.records.collect())
        == expected[allowed:]
    )


def test_short_record_is_padded_and_logged_or_rejected(spark, tmp_path, caplog):
    (tmp_path / "1.csv").write_text("a,b\n1,x\n2\n")
    assert read_csv_rows(spark, tmp_path) == [(1, "1", "x"), (2, "2", "")]
    assert "1 record(s) with too few fields" in caplog.text
    with pytest.raises(MalformedRecordsError, match="record 2 has 1 fields"):
        scan_raw_csv(spark, str(tmp_path), ["a", "b"], CsvRules(refuse_short=True))


@pytest.mark.parametrize("text", ["a,B\n1,2\n", "a, b\n", ""])
def test_source_missing_required_column_is_rejected(spark, tmp_path, text):
    (tmp_path / "source.csv").write_text(text)
    with pytest.raises(MissingColumnsError, match="lacks (a, )?b"):
        read_csv_rows(spark, tmp_path / "source.csv")


def test_error_lists_all_missing_sources(spark, tmp_path):
    (tmp_path / "enrollment.csv").touch()
    with pytest.raises(
        FileNotFoundError, match="lacks members.csv, pharmacy_claims.csv"
    ):
        scan_sources(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_typed_table_round_trip_preserves_types_and_values(
    spark, tmp_path, file_format
):
    df = spark.createDataFrame(
        pa.table(
            {
                "member_token": [None, "tok_1"],
                "month": ["2026-06", ""],
                "day": [date.min, None],
                "amount": [Decimal("-0.10"), Decimal("9999999999999999.99")],
                "mean": [395.69092105263155, 8.5e17],
                "at": [
                    datetime(2025, 3, 30, 2, 30).isoformat(),
                    "2025-01-01T00:00:00.000001",
                ],
            }
        )
    )
    df = df.withColumn("at", df["at"].cast(TIMESTAMP))
    target = Location(spark, tmp_path) / "table"
    write_files(df, target, file_format)
    assert bag(read_files(spark, [target], df.schema, file_format)) == bag(df)


@pytest.mark.parametrize(
    "foreign", ["table", "table/notes.txt", "table/other/part-0.csv"]
)
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_files(
            create_literal_table(spark, [], TOTALS_SCHEMA),
            Location(spark, tmp_path) / "table",
        )
    assert (tmp_path / foreign).read_text() == "keep me"


def test_batch_log_ignores_replays_and_partial_writes(spark, tmp_path):
    log = BatchLog(Location(spark, tmp_path / "log"), TOTALS_SCHEMA)
    assert log.read().collect() == []
    log.append("one", create_literal_table(spark, [("a", 1)], TOTALS_SCHEMA))
    log.append("one", create_literal_table(spark, [("replayed", 1)], TOTALS_SCHEMA))
    (tmp_path / "log" / "batch=two").mkdir()
    (tmp_path / "log" / "batch=two" / "part-0.parquet").write_text("cut short")
    assert log.read().collect() == [("a", 1)]
    log.append("two", create_literal_table(spark, [("b", 2)], TOTALS_SCHEMA))
    assert sorted(log.read().collect()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("name", ["", "../up", "a/b", "*"])
def test_batch_log_rejects_unsafe_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        BatchLog(Location(spark, tmp_path), TOTALS_SCHEMA).append(
            name, create_literal_table(spark, [], TOTALS_SCHEMA)
        )


@pytest.mark.parametrize("rewrite_every", [1, 3, 32])
def test_upsert_table_applies_each_batch_exactly_once(spark, tmp_path, rewrite_every):
    location = Location(spark, tmp_path)
    table = UpsertTable(location, TOTALS_SCHEMA, ["key"], sum_by, rewrite_every)
    for batch in ["z", "y.1", "z", "x", "w", "y.1", "v"]:
        table.upsert(
            batch,
            create_literal_table(
                spark, [("all", 1), ("all", 1), (batch, 5)], TOTALS_SCHEMA
            ),
        )
    assert table.batches() == ["z", "y.1", "x", "w", "v"]
    assert dict(table.read().collect()) == {"all": 10} | dict.fromkeys(
        table.batches(), 5
    )
    assert table.read(
        only=create_literal_table(spark, [("x",)], build_schema(key=TEXT))
    ).collect() == [("x", 5)]


def test_upsert_table_ignores_uncommitted_version(spark, tmp_path):
    folder = tmp_path / "a, b [c]"
    table = UpsertTable(Location(spark, folder), TOTALS_SCHEMA, ["key"], sum_by)
    table.upsert("a", create_literal_table(spark, [("all", 1)], TOTALS_SCHEMA))
    (folder / "batch=000000002.changes.abandoned").mkdir()
    assert table.batches() == ["a"]
    for batch in "bc":
        table.upsert(batch, create_literal_table(spark, [("all", 1)], TOTALS_SCHEMA))
    assert table.batches() == ["a", "b", "c"]
    assert table.read().collect() == [("all", 3)]


def test_write_text_overwrites_entire_file(spark, tmp_path):
    location = Location(spark, tmp_path / "new" / "note.json")
    location.write_text("a first, longer text")
    location.write_text("é")
    assert location.read_text() == "é"
    assert Location(spark, tmp_path).find("*/*") == ["new/note.json"]


def test_read_after_small_upsert_uses_broadcast_anti_join(spark, tmp_path):
    table = UpsertTable(Location(spark, tmp_path), TOTALS_SCHEMA, ["key"], sum_by)
    table.upsert(
        "base", spark.range(50_000).selectExpr("string(id) AS key", "id AS total")
    )
    table.upsert(
        "few", create_literal_table(spark, [("7", 100), ("new", 1)], TOTALS_SCHEMA)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        current_df = table.read()
        assert re.search("BroadcastHashJoin .* LeftAnti", get_physical_plan(current_df))
        expected = {str(number): number for number in range(50_000)} | {
            "7": 107,
            "new": 1,
        }
        assert sorted(current_df.collect()) == sorted(expected.items())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_recovery_folder_is_retained_only_on_failure(spark):
    with recovery_folder(spark, "test") as success_dir:
        assert success_dir.exists()
    with pytest.raises(Stop), recovery_folder(spark, "test") as failure_dir:
        raise Stop
    assert not success_dir.exists()
    assert failure_dir.exists()
    assert Path(failure_dir.path).parent == Path(get_shared_folder(spark).path)


def test_stager_retains_only_latest_iteration(spark):
    stager = IterationStager(spark, "counting")
    df = spark.range(3)
    for _ in range(3):
        df = stager.advance(df.selectExpr("id + 1 AS id"))
    assert sorted(df.collect()) == [(3,), (4,), (5,)]
    assert get_shared_folder(spark).count("counting-*") == 1
