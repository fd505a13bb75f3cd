"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece belongs to size class k if k such pieces fit into a sequence and k + 1 do not. Each worker
keeps one open sequence per class and closes it at exactly k pieces. This requires no search and no
communication between workers, so a corpus is tokenized and packed in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.common.batches import split_batches, to_utf8_bytes
from linkloom.llm.common.tables import (
    ensure_file_backed,
    split_into_row_ranges,
    repartition_across_cores,
)
from linkloom.llm.tokenizing import ID_BYTES, BroadcastEncoder

# Each worker ends with a partially filled sequence; at this input size the waste is negligible.
_MIN_WORKER_BYTES = 1 << 20
_ENCODE_BATCH_BYTES = 4 << 20

_INT_COLUMNS = ("sequence_id", "offset", "doc_id", "doc_tokens", "start", "length")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_slack: int = 64,
    by_words: bool = False,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``(sequence_id, offset, doc_id, doc_tokens, start, length, ids)``.

    Each ``text`` is tokenized and terminated with ``end_id``; every token is in exactly one piece.
    ``ids`` are little-endian unsigned 32-bit integers. A document is split if it exceeds
    ``capacity``, or if its slot in a sequence would need more than ``max_slack`` padding tokens.
    ``by_words`` is much faster, but only suits tokenizers that discard whitespace.

    Sequences are built from neighbouring documents, and their ids are unique but not consecutive.
    With ``keep_order``, sequence ids increase in input file order, which preserves a mixture's
    training order. A null or empty text yields only ``end_id``. Each row is a separate document,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    encoder = BroadcastEncoder(documents.sparkSession, tokenizer_file, by_words)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, 0)
        current_worker = 0
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
            encoded = encoder.in_task().encode(batch["text"].to_pylist())
            id_columns = (batch[name].to_pylist() for name in ("worker", "doc_id"))
            for worker, doc_id, ids in zip(*id_columns, encoded):
                if worker != current_worker:
                    packer.restart((current_worker := worker) << 32)
                for piece in split_document(
                    doc_id, ids + end_id_bytes, capacity, max_slack
                ):
                    packer.add(piece)
            yield packer.take_placed()
        packer.finish()
        yield packer.take_placed()

    texts = ensure_file_backed(
        documents.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
    )
    if keep_order:
        texts_with_worker = split_into_row_ranges(texts, "worker", _MIN_WORKER_BYTES)
    else:
        repartitioned = repartition_across_cores(texts, _MIN_WORKER_BYTES)
        texts_with_worker = repartitioned.withColumn("worker", F.spark_partition_id())
    return texts_with_worker.mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad each sequence's pieces into ``(sequence_id, n_tokens, offsets, ids)``.

    ``offsets`` holds the start of each piece, for building attention masks. A sequence whose length
    is a power of two is not padded, because it can be batched with others of the same length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, F.lit(capacity * ID_BYTES), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def split_document(
    doc_id: int | None, ids: bytes, capacity: int, max_slack: int
) -> Iterator[Piece]:
    """Split a document into pieces. All but the last have their size class's maximum length."""
    n_tokens, start = len(ids) // ID_BYTES, 0
    while length := n_tokens - start:
        k = capacity // length
        if k == 0 or capacity // k - length > max_slack:
            length = capacity // (k + 1)
        piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        yield Piece(doc_id, n_tokens, start, length, piece_ids)
        start += length


class HarmonicPacker:
    """Harmonic bin packer for one worker, with at most ``2 * sqrt(capacity)`` open sequences."""

    def __init__(self, capacity: int, first_id: int):
        self._capacity = capacity
        self._next_id = first_id
        self._open: dict[int, list[Piece]] = {}
        self._placed: list[tuple] = []

    def add(self, piece: Piece) -> None:
        """Add a piece to the open sequence for its size class."""
        k = self._capacity // piece.length
        self._open.setdefault(k, []).append(piece)
        if len(self._open[k]) == k:
            self._close(self._open.pop(k))

    def finish(self) -> None:
        """Pack the pieces from all open sequences using first-fit decreasing."""
        remaining = [piece for pieces in self._open.values() for piece in pieces]
        remaining.sort(key=lambda piece: -piece.length)
        self._open.clear()
        while remaining:
            free_capacity = self._capacity
            packed = []
            deferred = []
            for piece in remaining:
                if piece.length <= free_capacity:
                    free_capacity -= piece.length
                    packed.append(piece)
                else:
                    deferred.append(piece)
            self._close(packed)
            remaining = deferred

    def restart(self, first_id: int) -> None:
        """Flush open sequences and continue as a new worker, numbering from ``first_id``."""
        self.finish()
        self._next_id = first_id

    def take_placed(self) -> pa.RecordBatch:
        """Return the pieces of all sequences closed since the last call."""
        placed, self._placed = self._placed, []
        return pa.RecordBatch.from_struct_array(
            pa.array(placed, pa.struct(_PIECES_SCHEMA))
        )

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self._placed.append((self._next_id, offset, *piece))
            offset += piece.length
        self._next_id += 1
