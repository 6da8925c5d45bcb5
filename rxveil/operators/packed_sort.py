"""Sort wide rows by an integer key, with a small shuffle and a fixed number of rows per task.

Text takes about three times as much space in a row-based shuffle as in a columnar format, so each
task serialises its rows for a key range into a single compressed Parquet buffer.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rxveil.session import get_shuffle_partitions

ROWS_PER_RANGE = 500_000
# Skip dictionary encoding if over this fraction of a string column's first values are distinct.
VARIED_SHARE, VALUES_JUDGED = 0.25, 10_000


def sort_by_integer_column(df: DataFrame, number: str) -> DataFrame:
    """Sort globally, like ``orderBy``, by an integer column that has no hot keys."""
    spark = df.sparkSession
    row_limit = ROWS_PER_RANGE
    row_count = df.count()
    if not row_count:
        return df
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_partitions = max(math.ceil(row_count / row_limit), parallelism)
    quantiles = [n / num_partitions for n in range(1, num_partitions)]
    bounds = (
        df.approxQuantile(number, quantiles, 0.1 / num_partitions) if quantiles else []
    )

    def is_high_cardinality_string(column: pa.ChunkedArray) -> bool:
        sample = column[:VALUES_JUDGED]
        return pa.types.is_string(column.type) and len(
            sample.unique()
        ) > VARIED_SHARE * len(sample)

    def encode_by_partition(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        sort_keys = table[number].cast(pa.float64(), safe=False).fill_null(-math.inf)
        partition_ids = np.searchsorted(bounds, sort_keys.to_numpy())
        order = np.argsort(partition_ids, kind="stable")
        high_cardinality_cols = [
            name
            for name in table.column_names
            if is_high_cardinality_string(table[name])
        ]
        encodings = dict.fromkeys(high_cardinality_cols, "DELTA_BYTE_ARRAY") | {
            number: "DELTA_BINARY_PACKED"
        }
        dictionary_cols = [name for name in table.column_names if name not in encodings]
        options = {
            "column_encoding": encodings,
            "use_dictionary": dictionary_cols,
            "compression": "zstd",
        }
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(table.take(indices), sink, write_statistics=False, **options)
            partition_id = pa.array(partition_ids[indices[:1]], pa.int32())
            yield pa.record_batch(
                {"place": partition_id, "parcel": [sink.getvalue().to_pybytes()]}
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches, buffered_rows = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= row_limit:
                yield from encode_by_partition(buffered_batches)
                buffered_batches, buffered_rows = [], 0
        if buffered_rows:
            yield from encode_by_partition(buffered_batches)

    def unpack_and_sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            pq.ParquetFile(blob.as_buffer())
            for batch in batches
            for blob in batch["parcel"]
        )
        if tables := [file.read(use_threads=False) for file in files]:
            table = pa.concat_tables(tables).combine_chunks()
            sort_keys = (
                table[number].fill_null(0).to_numpy(),
                table[number].is_valid().to_numpy(),
            )
            yield from table.take(np.lexsort(sort_keys)).to_batches(
                max_chunksize=10_000
            )

    packed = df.mapInArrow(pack, "place int, parcel binary")
    return packed.repartitionById(num_partitions, "place").mapInArrow(
        unpack_and_sort, df.schema
    )
