"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxveil.schemas import INPUT_SCHEMAS
from rxveil.sources.location import Location

# State never expires, so store it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir)).fillna("")


def start(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[str, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's name and DataFrame.

    On restart, Spark replays the last batch under the same name, which the output tables use to
    keep writes idempotent. The checkpoint is stored alongside them in ``output_dir``. If ``every``
    is a trigger interval such as '1 minute', the query keeps running; otherwise it stops after
    processing all available data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_location = Location(stream_df.sparkSession, output_dir) / "_progress"
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(f"stream-{batch_id:09d}", df)
        )
        .option("checkpointLocation", checkpoint_location.path)
        .trigger(**trigger)
    )
    with _override_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch and discard the output; Spark only commits state on evaluation."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings.

    A streaming query copies the settings on start, so they can be restored immediately after.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
