"""A stored table partitioned by month and then by load.

Filters on the month benefit from partition pruning. A new load adds its own partitions, and a
correction replaces only the affected ones. Both use Spark's dynamic partition overwrite, so they
are safe to retry after a failure. Every data file still contains all schema columns.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxveil.schemas import TEXT, extend_schema, columns_of_type
from rxveil.session import map_concurrently
from rxveil.sources.formats import (
    FileFormat,
    read_files,
    create_table_writer,
    write_files,
)
from rxveil.sources.location import Location
from rxveil.sources.tables import create_literal_table

FULL_LOAD = "all"


class PartitionKey(NamedTuple):
    """Identifies a partition by month and load. The field names are the partition column names."""

    month: str
    load: str


class MonthlyTable:
    """A table partitioned by month and load.

    ``month_column`` holds months like '2025-03'. Input rows may include a ``load`` column.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        month_column: str,
        file_format: FileFormat,
    ):
        self.location = location
        self.schema = schema
        self.month_column = month_column
        self.file_format = file_format

    def write(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self._overwrite(df, "static")["rows"]

    def replace(self, df: DataFrame, partitions: Collection[PartitionKey]) -> None:
        """Overwrite the given partitions with ``df``, leaving the rest of the table unchanged.

        Spark only overwrites partitions that receive rows, so any listed partition without rows
        is explicitly written as empty.
        """
        spark = self.location.spark
        written_partitions = set(
            map(PartitionKey._make, self._overwrite(df, "dynamic")["parts"])
        )

        def truncate_partition(partition: PartitionKey) -> None:
            folder = (
                self.location / f"month={partition.month}" / f"load={partition.load}"
            )
            write_files(
                create_literal_table(spark, [], self.schema), folder, self.file_format
            )

        map_concurrently(
            spark, truncate_partition, set(partitions) - written_partitions
        )

    def read(self) -> DataFrame:
        """Read all rows, taking the month from the partition column to enable partition pruning."""
        stored_schema = extend_schema(
            self.schema, **columns_of_type(TEXT, *PartitionKey._fields)
        )
        df = read_files(
            self.location.spark, [self.location], stored_schema, self.file_format
        )
        return df.withColumn(self.month_column, F.col("month")).select(
            *self.schema.names
        )

    def _overwrite(self, df: DataFrame, mode: str) -> dict:
        load = F.col("load") if "load" in df.columns else F.lit(FULL_LOAD)
        keyed_df = df.select(
            *self.schema.names,
            F.col(self.month_column).alias("month"),
            load.alias("load"),
        )
        # Rebalance so that a small month produces one file and a large one is split across tasks.
        rebalanced_df = keyed_df.hint("rebalance", *PartitionKey._fields)
        observation = Observation()
        partitions = F.collect_set(F.array(*PartitionKey._fields)).alias("parts")
        observed_df = rebalanced_df.observe(
            observation, F.count("*").alias("rows"), partitions
        )
        writer = create_table_writer(
            observed_df, self.location, self.file_format
        ).partitionBy(*PartitionKey._fields)
        writer.option("partitionOverwriteMode", mode).save()
        return observation.get
