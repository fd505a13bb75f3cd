"""Pack a batch's fixed-width records into one binary row per destination address.

A suffix sort produces a record for every few bytes of text. Shuffling each record as a separate row
would cost several times more than the sort itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkloom.llm.common.batches import find_run_starts

MESSAGE_SCHEMA = "address long, records binary"


def pack_messages(records: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per distinct address, preserving input order within a row."""
    order = np.argsort(addresses, kind="stable")
    starts = find_run_starts(addresses[order])
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.record_batch(
        [addresses[order[starts]].astype(np.int64), payloads.cast(pa.binary())],
        ["address", "records"],
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of all messages into a single structured array."""
    payloads = (payload.as_buffer() for payload in messages["records"])
    return np.frombuffer(bytearray().join(payloads), dtype)


def build_records(
    dtype: np.dtype, count: int, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from columns or constants. Omitted fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
