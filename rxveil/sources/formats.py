"""Read and write typed tables as Parquet or as CSV with a header."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxveil.schemas import TEXT, TIMESTAMP
from rxveil.sources.location import Location

FileFormat = Literal["csv", "parquet"]

# RFC 4180. By default Spark treats backslashes and NULs as escapes, and trims whitespace on write.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": True, "multiLine": True, "mode": "FAILFAST"},
    "parquet": {},
}
WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": True, "emptyValue": "", "lineSep": "\n"},
    "parquet": {"compression": "zstd"},
}
# The Parquet v2 writer uses delta encoding, which suits increasing numbers and ids.
DELTA_ENCODING = {"parquet.writer.version": "v2"}
# Spark writes this file once all tasks of a write have succeeded.
SUCCESS_MARKER = "_SUCCESS"
# Matches the entries that Spark and its output committers create in a table folder.
TABLE_FILES_GLOB = (
    "{part-*,month=*,_SUCCESS,_temporary,__magic*,.*.crc,.spark-staging-*}"
)
# CSV cannot distinguish null from ''. This is the only stored text column where empty means null.
NULLABLE_TEXT_COLUMN = "member_token"
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task buffers one row group for each file that it has open.
OPEN_FILES, ROW_GROUP_BYTES = 16, 16 << 20


def create_table_writer(
    df: DataFrame, target: Location, file_format: FileFormat = "parquet"
) -> DataFrameWriter:
    """Create a writer that overwrites ``target`` with a folder of part files.

    Overwrite mode deletes anything at the target, so raise if it exists and is not a table folder.
    """
    if target.exists() and not _is_table_folder(target):
        raise FileExistsError(f"{target} was not written by Spark and is left alone")
    if file_format == "csv":
        df = _with_iso_timestamps(df)
    return (
        df.write.format(file_format)
        .mode("overwrite")
        .options(**WRITE_OPTIONS[file_format], path=target.path)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def write_files(
    df: DataFrame, target: Location, file_format: FileFormat = "parquet", **options
) -> None:
    """Write ``df`` using ``create_table_writer`` and any additional writer ``options``."""
    create_table_writer(df, target, file_format).options(**options).save()


def write_and_count_rows(
    df: DataFrame, target: Location, file_format: FileFormat = "parquet"
) -> int:
    """Write ``df`` using ``write_files`` and return the row count observed during the write."""
    observation = Observation()
    write_files(
        df.observe(observation, F.count("*").alias("rows")), target, file_format
    )
    return observation.get["rows"]


def write_partitioned(df: DataFrame, target: Location, partition_column: str) -> None:
    """Write Parquet partitioned by a low-cardinality column, without a shuffle.

    By default each task first sorts all its rows. Here it sorts only beyond ``OPEN_FILES`` files.
    """
    writer = create_table_writer(df, target).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with _allow_concurrent_writers(df.sparkSession):
        writer.partitionBy(partition_column).save()


def read_files(
    spark: SparkSession,
    folders: list[Location],
    schema: StructType,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read the output of ``write_files`` with an explicit schema.

    Schema inference would parse a month like 2026-06 as a timestamp.
    """
    reader = (
        spark.read.format(file_format)
        .options(**READ_OPTIONS[file_format])
        .schema(schema)
    )
    df = reader.load([folder.pattern for folder in folders])
    if file_format == "parquet":
        return df
    text_columns = [field.name for field in schema if field.dataType == TEXT]
    return df.fillna(
        "", [name for name in text_columns if name != NULLABLE_TEXT_COLUMN]
    )


def store(df: DataFrame, target: Location, **options) -> DataFrame:
    """Materialize ``df`` as Parquet with the given writer ``options`` and read it back."""
    write_files(df, target, **options)
    return read_files(df.sparkSession, [target], df.schema)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(MAX_WRITERS_SETTING)
    spark.conf.set(MAX_WRITERS_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(MAX_WRITERS_SETTING, previous_value)


def _is_table_folder(target: Location) -> bool:
    return target.is_folder() and target.count("*") == target.count(TABLE_FILES_GLOB)


def _with_iso_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamps as ISO 8601 (2026-01-01T08:30:00), with fractional seconds if nonzero."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TIMESTAMP
    ]
    return df.withColumns(
        {
            name: F.translate(F.col(name).cast("string"), " ", "T")
            for name in timestamp_columns
        }
    )
