"""Batch very small records into messages for shuffling, one row per sender and receiver.

Shuffling a five-byte record as its own row would cost several times the space and CPU time.
"""

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int64(), "sender": pa.int64(), "records": pa.binary()}
)


def build_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array, zero-filling omitted fields. The first value must be an array."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_messages(
    sender_key: tuple[pa.Scalar], receiver_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialize the records of the group ``sender_key`` into one message per receiver."""
    order = np.argsort(receiver_ids, kind="stable")
    receivers, starts = np.unique(receiver_ids[order], return_index=True)
    offsets = np.append(starts, len(receiver_ids)).astype(np.int64) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(receivers), buffers)
    columns = [
        receivers,
        pa.repeat(sender_key[0], len(receivers)),
        payloads.cast(pa.binary()),
    ]
    return pa.table(columns, schema=MESSAGE_SCHEMA)


def deserialize_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of sender ids and records."""
    payloads = messages["records"].to_pylist()
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    return np.repeat(messages["sender"].to_numpy(), counts), np.frombuffer(
        b"".join(payloads), dtype
    )
