"""Read and write the CSV sources delivered by the member, enrollment and pharmacy systems.

A source is one file, or a folder of files ordered by name. Each file has its own header on its
first line, and record order determines which of two records counts as "first".

Parsing is strict. A record with more fields than its header, or with quotes that violate RFC 4180,
would shift values into the wrong columns and could leak an SSN into a published column. A source
with such a record is rejected. Records with too few fields are padded with empty ones and counted.
``CsvRules`` can reject those too, or accept a field like ``Robert "Bob" Lee`` verbatim.
"""

import logging
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rxveil.functions.csv_records import (
    field_values,
    has_stray_quote,
    is_well_quoted,
    split_record,
    unquote,
)
from rxveil.functions.text import or_empty
from rxveil.operators.joins import lookup_join
from rxveil.operators.packed_sort import sort_by_integer_column
from rxveil.operators.relational import (
    collection_literal,
    union_all,
    with_computed_once,
)
from rxveil.schemas import LONG, SOURCE_FIELDS, source_file, build_schema
from rxveil.session import map_concurrently
from rxveil.sources.csv_splits import (
    Split,
    fixed_splits,
    list_splits,
    read_record_fragments,
)
from rxveil.sources.formats import DELTA_ENCODING, create_table_writer
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import RawSources, create_table_via_arrow

log = logging.getLogger(__name__)

MAX_REPORTED_ERRORS = 5
SPLIT_OFFSETS_SCHEMA = build_schema(before=ArrayType(LONG))


class CsvRules(NamedTuple):
    """Parsing options: whether to reject short records and to allow quotes in unquoted fields."""

    refuse_short: bool = False
    stray_quotes: bool = False


class MissingColumnsError(ValueError):
    """Raised when a source's header is missing columns declared in its schema."""


class MalformedRecordsError(ValueError):
    """Raised when records cannot be parsed safely. Field values are never included.

    ``records`` lists each one's ``file_name``, ``position``, ``field_count`` and ``header_count``.
    ``field_count`` is null for a record with invalid quoting.
    """

    def __init__(self, records: DataFrame):
        self.records = records
        examples = [
            f"{file_name} record {position} "
            + (
                "is badly quoted"
                if field_count is None
                else f"has {field_count} fields, not {header_count}"
            )
            for file_name, position, field_count, header_count in records.sort(
                records.columns
            ).head(MAX_REPORTED_ERRORS)
        ]
        super().__init__(
            f"{records.count()} malformed record(s): {'; '.join(examples)}"
        )


class LoadedSources(NamedTuple):
    """The loaded ``tables`` and a report of the fields accepted with ``stray_quotes``.

    The report has ``file_name``, ``position``, ``column_name`` and ``value``, which holds raw data.
    """

    tables: RawSources
    stray_quotes: DataFrame


class _LoadResult(NamedTuple):
    rows: DataFrame
    stray_quotes: DataFrame
    faults: DataFrame | None


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a DataFrame as CSV with a header, overwriting any existing output."""
    writer = create_table_writer(df, Location(df.sparkSession, path), "csv")
    writer.option("compression", compression).save()


def write_sources(
    sources: RawSources, source_dir: str, compression: str = "none"
) -> None:
    """Write the source fields as CSV. Range partitioning numbers the files in ``row_no`` order.

    Output written with a ``compression`` such as 'gzip' loads the same way. Such files are not
    splittable, but each holds only one range of rows, so a large source is still read in parallel.
    """
    spark = sources.members.sparkSession

    def write_source(name: str) -> None:
        source_df = sources.by_name()[name].select("row_no", *SOURCE_FIELDS[name])
        sorted_df = sort_by_integer_column(source_df, "row_no").drop("row_no")
        write_csv(
            sorted_df,
            (Location(spark, source_dir) / source_file(name)).path,
            compression,
        )

    map_concurrently(spark, write_source, SOURCE_FIELDS)


def scan_sources(
    spark: SparkSession, source_dir: str, rules: CsvRules = CsvRules()
) -> RawSources:
    """Call ``load_sources`` and return only the tables."""
    return load_sources(spark, source_dir, rules).tables


def load_sources(
    spark: SparkSession, source_dir: str, rules: CsvRules
) -> LoadedSources:
    """Load the three CSV sources, or raise an error with all missing sources or malformed records."""
    folder = Location(spark, source_dir)
    columns_by_file = {
        source_file(name): columns for name, columns in SOURCE_FIELDS.items()
    }
    if missing_files := [
        name for name in columns_by_file if not (folder / name).exists()
    ]:
        raise FileNotFoundError(f"{source_dir} lacks {', '.join(missing_files)}")

    def load(name: str) -> _LoadResult:
        return _load_source(folder / name, name, columns_by_file[name], rules)

    with fixed_splits(spark):
        results = map_concurrently(spark, load, columns_by_file)
    stray_quotes_df = union_all(result.stray_quotes for result in results)
    return LoadedSources(RawSources(*_get_rows_or_raise(results)), stray_quotes_df)


def scan_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], rules: CsvRules = CsvRules()
) -> DataFrame:
    """Load ``columns`` by header name as strings, with each record's position in ``row_no``.

    An empty field is '', and values like 'None' or 'NA' stay strings. Records may end in LF or CRLF.
    The CSV is parsed once and staged as Parquet, so later passes read only the columns they need.
    """
    source = Location(spark, path)
    with fixed_splits(spark):
        return _get_rows_or_raise([_load_source(source, source.path, columns, rules)])[
            0
        ]


def _get_rows_or_raise(sources: Sequence[_LoadResult]) -> list[DataFrame]:
    if malformed_dfs := [
        source.faults for source in sources if source.faults is not None
    ]:
        raise MalformedRecordsError(union_all(malformed_dfs))
    return [source.rows for source in sources]


def _load_source(
    source: Location, file_name: str, columns: Sequence[str], rules: CsvRules
) -> _LoadResult:
    splits = list_splits(source)
    parser = _CsvParser(source, splits, columns, rules.stray_quotes)
    records, all_match_header = _parse_records(
        parser.parse(read_record_fragments(source, splits, parser.of_split)), parser
    )
    records = records.withColumn("file_name", F.lit(file_name))

    malformed_df = None
    field_count_diff = F.col("field_count") - F.col("header_count")
    is_malformed = field_count_diff.isNull() | (
        field_count_diff != 0 if rules.refuse_short else field_count_diff > 0
    )
    if not all_match_header:
        malformed_count, short_count = records.agg(
            F.count_if(is_malformed), F.count_if(field_count_diff < 0)
        ).first()
        if malformed_count:
            error_columns = ["file_name", "position", "field_count", "header_count"]
            malformed_df = records.where(is_malformed).select(*error_columns)
        elif short_count:
            log.warning("%s has %d record(s) with too few fields", source, short_count)

    cells = {column: F.col(f"cell_{index}") for index, column in enumerate(columns)}
    rows_df = records.select(
        F.col("position").alias("row_no"), *[cells[c].alias(c) for c in cells]
    )
    stray_quotes_df = records.withColumn("place", F.explode("strays")).select(
        "file_name",
        "position",
        F.lit(list(columns))[F.col("place")].alias("column_name"),
        F.array(*cells.values())[F.col("place")].alias("value"),
    )
    return _LoadResult(rows_df, stray_quotes_df, malformed_df)


class _CsvParser:
    """Parses each file using its own header.

    A layout is a header's field count followed by the indexes of the requested columns.
    """

    def __init__(
        self,
        source: Location,
        splits: list[Split],
        columns: Sequence[str],
        stray_quotes: bool,
    ):
        self.stray_quotes = stray_quotes
        headers = {
            split.file: split.header for split in splits if split.header is not None
        }
        layout_ids: dict[tuple[int, ...], int] = {}
        layout_id_by_file = {}
        for file, header in (headers or {source.path: ""}).items():
            header_names = field_values(header, stray_quotes) or []
            if missing_columns := [
                name for name in columns if name not in header_names
            ]:
                raise MissingColumnsError(f"{file} lacks {', '.join(missing_columns)}")
            layout = (len(header_names), *map(header_names.index, columns))
            layout_id_by_file[file] = layout_ids.setdefault(layout, len(layout_ids))
        self.layouts = list(layout_ids)
        self.of_split = [layout_id_by_file.get(split.file, 0) for split in splits]

    def parse(self, fragments_df: DataFrame) -> DataFrame:
        """Parse the ``text`` of complete records into cells and stage the result as Parquet.

        Partial records keep their ``text`` and are only checked for valid quoting.
        """
        text = F.col("text")
        is_continuation = F.col("continues")
        is_unterminated = F.col("goes_on")
        has_trailing_cr = ~is_unterminated & text.endswith("\r")
        trimmed_text = F.when(
            has_trailing_cr, F.left(text, F.length(text) - 1)
        ).otherwise(text)
        is_partial = is_continuation | is_unterminated
        fields = F.col("fields")
        layout = F.col("places")
        balanced_text = F.concat_ws(
            "", F.when(is_continuation, '"'), trimmed_text, F.when(is_unterminated, '"')
        )
        temp_columns = {
            "fields": F.when(
                ~is_partial, split_record(trimmed_text, self.stray_quotes)
            ),
            "places": collection_literal(self.layouts, "array<array<int>>")[
                F.col("layout")
            ],
        }
        selected_fields = [
            F.get(fields, layout[i]) for i in range(1, len(self.layouts[0]))
        ]
        cells = {
            f"cell_{i}": or_empty(unquote(field))
            for i, field in enumerate(selected_fields)
        }
        stray_quote_indexes = F.array(
            [
                F.when(has_stray_quote(field), i)
                for i, field in enumerate(selected_fields)
            ]
        )
        is_valid_fragment = F.when(
            is_partial, is_well_quoted(balanced_text, self.stray_quotes)
        )
        validation_columns = {
            "well_quoted": is_valid_fragment.otherwise(fields.isNotNull()),
            "strays": F.when(
                text.contains('"') & self.stray_quotes,
                F.array_compact(stray_quote_indexes),
            ),
            "field_count": F.array_size(fields),
            "header_count": layout[0],
            "text": F.when(is_partial, text),
        }
        parsed_df = with_computed_once(fragments_df, temp_columns).withColumns(
            cells | validation_columns
        )
        return stage_as_parquet(parsed_df.drop(*temp_columns), "csv", **DELTA_ENCODING)


def _parse_records(
    fragments_df: DataFrame, parser: _CsvParser
) -> tuple[DataFrame, bool]:
    """Return records with their ``position``, and whether all are known to match the header width."""
    matches_header = F.col("field_count").eqNullSafe(F.col("header_count"))
    split_stats_df = fragments_df.groupBy("split").agg(
        F.max("serial").alias("begun"),
        F.bool_or(F.col("continues") | F.col("goes_on")).alias("has_parts"),
        F.bool_and(matches_header).alias("is_plain"),
    )
    split_stats = split_stats_df.collect()
    record_counts = {row.split: row.begun for row in split_stats}
    split_offsets = list(
        accumulate(
            (record_counts.get(i, 0) for i in range(len(parser.of_split))), initial=0
        )
    )
    # A scalar subquery keeps the per-split offsets out of the query plan. Unlike a join, it does
    # not distort Spark's size estimate, and it costs nothing when the position column is unused.
    offsets_subquery = create_table_via_arrow(
        fragments_df.sparkSession, [[split_offsets]], SPLIT_OFFSETS_SCHEMA
    ).scalar()
    numbered_df = fragments_df.withColumn(
        "position", offsets_subquery[F.col("split")] + F.col("serial")
    )
    record_dfs = [numbered_df.where(F.isnull("text"))]
    if any(row.has_parts for row in split_stats):
        record_dfs += _reassemble_split_records(
            numbered_df.where(F.isnotnull("text")), parser
        )
    return union_all(record_dfs, fill_missing=True), all(
        row.is_plain for row in split_stats
    )


def _reassemble_split_records(
    fragments_df: DataFrame, parser: _CsvParser
) -> list[DataFrame]:
    """Reassemble fragmented records, returning the parsed records and the malformed ones.

    A record with an unclosed quote may span much of a file, so it is not reassembled.
    """
    is_closed = ~F.max_by("goes_on", F.struct("split", "line"))
    quote_checks_df = fragments_df.groupBy("position").agg(
        F.min("header_count").alias("header_count"),
        (F.bool_and("well_quoted") & is_closed).alias("well_quoted"),
    )
    malformed_df = stage_as_parquet(quote_checks_df.where("NOT well_quoted"), "csv")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    reassembled_df = (
        lookup_join(
            fragments_df,
            malformed_df.select("position"),
            "position",
            "left_anti",
            spread="line",
        )
        .groupBy("position", "layout")
        .agg(F.array_join(sorted_fragments["text"], "\n").alias("text"))
        .withColumns(dict.fromkeys(("continues", "goes_on"), F.lit(False)))
    )
    return [parser.parse(reassembled_df), malformed_df]
