"""Pack small records to reduce shuffle overhead: each task emits one binary row per destination partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventmart.llm.arrays import run_offsets

PACKED_SCHEMA = "part int, sender int, records binary"


def pack_records(
    records: np.ndarray, partition_ids: np.ndarray, sender_id: int
) -> pa.RecordBatch:
    """Pack an array of fixed-width records into one row per destination partition in ``partition_ids``."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order].astype(np.int32)
    offsets = run_offsets(partition_ids)
    buffers = [
        None,
        pa.py_buffer(offsets * records.itemsize),
        pa.py_buffer(records.take(order).tobytes()),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
    sender_ids = np.full(len(payloads), sender_id, np.int32)
    return pa.record_batch(
        {"part": partition_ids[offsets[:-1]], "sender": sender_ids, "records": payloads}
    )


def unpack_records(
    packed: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in the packed rows, and the sender id of each record."""
    payloads = packed["records"].to_pylist()
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        np.asarray(packed["sender"], np.int64), counts
    )
