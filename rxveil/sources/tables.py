"""Read raw Parquet tables and create small DataFrames from in-memory rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxveil.functions.parsing import declare_date_formats
from rxveil.schemas import DATE_FIELDS, INPUT_SCHEMAS
from rxveil.sources.location import Location


class RawSources(NamedTuple):
    """The three payer source tables: string columns with '' for empty fields, plus ``row_no``."""

    members: DataFrame
    enrollment: DataFrame
    pharmacy_claims: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by source name."""
        return self._asdict()

    def with_date_formats(self, formats: Mapping[str, Sequence[str]]) -> "RawSources":
        """Return the sources with ``formats``, keyed by source name, declared on their date columns.

        The quality checks, the safe layer and everything downstream parse dates with these formats.
        """
        tables = self.by_name()
        for name, patterns in formats.items():
            for column in DATE_FIELDS[name]:
                tables[name] = declare_date_formats(tables[name], column, patterns)
        return RawSources(**tables)


def read_parquet(
    spark: SparkSession,
    path: str,
    name: str,
    keep_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Read an input table with the schema for ``name``, filling null strings with '' by default.

    Filters applied after the fill cannot be pushed down to the scan. Pass a predicate as ``where``
    if it treats null and '' the same, such as an equality check against a non-empty string.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(Location(spark, path).pattern)
    df = df if where is None else df.where(where)
    return df if keep_nulls else df.fillna("")


def read_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, forwarding ``options`` to ``read_parquet``."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    return read_parquet(spark, location.path, name, **options)


def read_sources(spark: SparkSession, data_dir: str, **where: Column) -> RawSources:
    """Read the three payer sources from ``data_dir``, with optional filters keyed by source name."""
    names = RawSources._fields
    return RawSources(
        *(read_table(spark, data_dir, name, where=where.get(name)) for name in names)
    )


def with_zero_rows(metrics_df: DataFrame, keys: Iterable[Sequence]) -> DataFrame:
    """Append a zero-valued row per key so that keys with no data still appear in grouped sums."""
    zero_rows = [(*key, *[0] * (len(metrics_df.columns) - len(key))) for key in keys]
    return metrics_df.unionByName(
        create_literal_table(metrics_df.sparkSession, zero_rows, metrics_df.schema)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    if not structs:
        return (
            spark.range(0).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)
        )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_table_via_arrow(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Like ``create_literal_table``, but use Arrow for data too large to embed in a query plan."""
    if not rows:
        return create_literal_table(spark, [], schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
