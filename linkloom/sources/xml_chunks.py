"""Concatenate adjacent revisions into chunks within the task that read them.

A dump is read in pieces delimited by revision tags, since a whole page may not fit in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so that executors need Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVISION_TAG = "<revision"
CHUNK_SCHEMA = "file string, split long, number long, text binary, continues boolean, goes_on boolean"

_CHUNK_BYTES = 2 << 20


class _Chunk(NamedTuple):
    """Text that may start mid-record (``continues``) or end mid-record (``goes_on``)."""

    text: bytes
    continues: bool
    goes_on: bool


def join_revisions(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's ``(file, split, piece)`` rows into chunks of about ``limit`` revisions."""
    batch_columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch] for batch in batches
    )
    rows = (row for columns in batch_columns for row in zip(*columns))
    for (file, split), split_rows in groupby(rows, itemgetter(0, 1)):
        for chunk_index, chunk in enumerate(
            _iter_chunks(map(itemgetter(2), split_rows), bool(split), limit)
        ):
            row = {
                "file": file,
                "split": split,
                "number": chunk_index,
                **chunk._asdict(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _iter_chunks(
    pieces: Iterator[bytes], starts_mid_record: bool, limit: int
) -> Iterator[_Chunk]:
    """Yield one split's text in chunks, breaking at page starts unless one page fills a chunk."""
    tag = REVISION_TAG.encode()
    buffer = bytearray((tag if starts_mid_record else b"") + next(pieces))
    n_buffered = 1
    for piece in pieces:
        if n_buffered >= limit or len(buffer) >= _CHUNK_BYTES:
            last_page_start = buffer.rfind(b"<page>")
            ends_mid_record = last_page_start <= 0
            end = len(buffer) if ends_mid_record else last_page_start
            yield _Chunk(bytes(buffer[:end]), starts_mid_record, ends_mid_record)
            buffer = buffer[end:]
            n_buffered = 0
            starts_mid_record = ends_mid_record
        buffer += tag + piece
        n_buffered += 1
    yield _Chunk(bytes(buffer), starts_mid_record, goes_on=True)
