"""Convert between Arrow batches and Python rows for libraries that process one text at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa

CHUNK_ROWS = 256
BATCH_ROWS = 10_000


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield rows as small chunks of tuples to avoid holding two copies of a batch in memory."""
    for chunk in slice_batches(batches, CHUNK_ROWS):
        yield list(zip(*(column.to_pylist() for column in chunk.columns)))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values follow the schema's field order."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream small tuples through ``to_record_batch``, holding one batch in memory at a time."""
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield to_record_batch(chunk, schema)
