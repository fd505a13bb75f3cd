"""Prefilter a corpus to the text that needs suffix sorting, without missing any repeat.

A window is the ``length`` bytes starting at a given position. Its anchor (minimizer) is the
smallest hash among its shorter substrings, so identical windows have identical anchors. Consecutive
windows with the same anchor form a segment, and each segment has one of three states:

* copy: it duplicates a segment in an earlier document, which represents it in the sort;
* alone: its anchor occurs in only one document, so none of its windows can be a repeat;
* contested: different segments from several documents share its anchor and must be sorted.

Copies are detected by comparing 64-bit digests among segments with the same anchor. With
``sort_copies`` the digest is not trusted: copies are treated as contested, and only the sort
determines what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from linkloom.llm.common.batches import (
    split_batches,
    chunk_slices,
    compute_run_lengths,
    find_run_starts,
)
from linkloom.llm.repeats.parcels import (
    MESSAGE_SCHEMA,
    unpack_messages,
    build_records,
    pack_messages,
)

_ALONE, _COPY, _CONTESTED = range(3)
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_key", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("state", "u1"),
        ("anchor", "<u4"),
        ("digest", "<u8"),
    ]
)
_SHARED_SEGMENTS_SCHEMA = (
    "doc_id long, text_key int, start int, size int, anchor int, address long"
)

_SLAB_BYTES = 1 << 15
_SEND_BUFFER_BYTES = 4 << 20
_SEGMENTS_PER_BUCKET = 1 << 19
_MAX_TASKS = 1 << 18
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_segments(
    texts: DataFrame, n_bytes: int, length: int, sort_copies: bool
) -> DataFrame:
    """Return ``(doc_id, text_key, start, size, anchor, address)`` for copy and contested segments.

    ``texts`` has columns ``(doc_id, text_key, text)`` and holds ``n_bytes`` of binary text in
    total. Copies have a null anchor. Contested segments with the same anchor and address have
    similar content and form a group of bounded size.
    """
    anchor_length = (length + 1) // 2
    n_segments = 2 * n_bytes // (length - anchor_length + 2)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_segments // _SEGMENTS_PER_BUCKET, 4 * n_cores)
    messages = texts.mapInArrow(
        lambda batches: _map_segments(
            batches, length, anchor_length, n_buckets, sort_copies
        ),
        MESSAGE_SCHEMA,
    )
    buckets = messages.repartition(min(n_buckets, _MAX_TASKS), "address").groupBy(
        "address"
    )
    return buckets.applyInArrow(
        lambda bucket: _reduce_segments(bucket, sort_copies), _SHARED_SEGMENTS_SCHEMA
    )


def _map_segments(
    batches: Iterator[pa.RecordBatch],
    length: int,
    anchor_length: int,
    n_buckets: int,
    sort_copies: bool,
) -> Iterator[pa.RecordBatch]:
    """Classify segments map-side, a few megabytes of text at a time, then bucket them by anchor.

    This limits skew: for a frequent anchor, only one representative per batch reaches the anchor's
    bucket. Segments that are already resolved are sent together under a negative address.
    """
    for segments, anchors in _iter_segments(batches, length, anchor_length):
        is_representative = _classify_segments(segments, anchors, sort_copies)
        is_resolved = (segments["state"] != _ALONE) & ~is_representative
        buckets = (anchors >> np.uint64(32)).astype(np.int64) % n_buckets
        resolved_address = -1 - xxhash.xxh32_intdigest(segments[:1].tobytes())
        yield pack_messages(segments, np.where(is_resolved, resolved_address, buckets))


def _reduce_segments(messages: pa.Table, sort_copies: bool) -> pa.Table:
    address = messages["address"][0].as_py()
    segments = unpack_messages(messages, _SEGMENT_DTYPE)
    if address >= 0:
        _classify_segments(segments, segments["anchor"], sort_copies)
    shared_segments = segments.compress(segments["state"] != _ALONE)
    is_copy = shared_segments["state"] == _COPY
    return pa.table(
        {
            **{
                name: shared_segments[name].copy()
                for name in ("doc_id", "text_key", "start", "size")
            },
            "anchor": pa.array(
                shared_segments["anchor"].astype(np.int32), mask=is_copy
            ),
            "address": pa.array(np.full(len(shared_segments), address), mask=is_copy),
        }
    )


def _classify_segments(
    segments: np.ndarray, anchors: np.ndarray, sort_copies: bool
) -> np.ndarray:
    """Update states in place and return a mask of one non-copy segment per repeated anchor."""
    _, anchor_codes, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    rows = np.flatnonzero(counts[anchor_codes] > 1)
    doc_ids = segments["doc_id"]
    digests = segments["digest"]
    states = segments["state"]
    is_contested = np.zeros(len(counts), bool)
    is_contested[anchor_codes[states == _CONTESTED]] = True

    rows = rows[np.lexsort((doc_ids[rows], digests[rows], anchor_codes[rows]))]
    run_starts = find_run_starts(anchor_codes[rows], digests[rows])
    is_copy = doc_ids[rows] > np.repeat(
        doc_ids[rows[run_starts]], compute_run_lengths(run_starts, len(rows))
    )
    is_copy &= not sort_copies
    states[rows[is_copy]] = _COPY

    rows = rows[~is_copy]
    run_starts = find_run_starts(anchor_codes[rows])
    is_other_doc = doc_ids[rows] != np.repeat(
        doc_ids[rows[run_starts]], compute_run_lengths(run_starts, len(rows))
    )
    is_contested[anchor_codes[rows[is_other_doc]]] = True
    states[rows[is_contested[anchor_codes[rows]]]] = _CONTESTED
    return np.bincount(rows[run_starts], minlength=len(segments)) > 0


def _iter_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segments with their full 64-bit anchors.

    Long texts are split into chunks that overlap by ``length - 1`` bytes, so no window is lost.
    """
    for batch in split_batches(batches, _SEND_BUFFER_BYTES):
        unique_rows = dict.fromkeys(zip(*batch.to_pydict().values()))
        chunks = [
            (
                doc_id,
                text_key,
                start,
                memoryview(text)[start : start + _SLAB_BYTES + length - 1],
            )
            for doc_id, text_key, text in unique_rows
            for start in range(0, len(text) - length + 1, _SLAB_BYTES)
        ]
        sizes = np.array([len(chunk[-1]) for chunk in chunks], np.int64)
        for buffer_slice in chunk_slices(sizes, _SEND_BUFFER_BYTES):
            buffered_chunks = chunks[buffer_slice]
            parts = chunk_slices(sizes[buffer_slice], _SLAB_BYTES)
            segments, anchors = zip(
                *(
                    _split_into_segments(buffered_chunks[part], length, anchor_length)
                    for part in parts
                )
            )
            yield np.frombuffer(
                bytearray().join(segments), _SEGMENT_DTYPE
            ), np.concatenate(anchors)


def _split_into_segments(
    chunks: list[tuple], length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, text_keys, chunk_starts, texts = zip(*chunks)
    joined_text = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    anchors = _sliding_minimum(
        _rolling_hashes(joined_text, anchor_length), length - anchor_length + 1
    )

    is_boundary = np.zeros(len(joined_text) + 1, bool)
    is_boundary[np.concatenate([find_run_starts(anchors), ends, ends - length + 1])] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(ends, boundaries[:-1], "right")
    fits_in_chunk = boundaries[:-1] + length <= ends[chunk_indices]
    starts = boundaries[:-1][fits_in_chunk]
    stops = boundaries[1:][fits_in_chunk] + length - 1
    chunk_indices = chunk_indices[fits_in_chunk]

    segment_texts = map(
        joined_text.__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    segments = build_records(
        _SEGMENT_DTYPE,
        len(starts),
        doc_id=np.array(doc_ids)[chunk_indices],
        text_key=np.array(text_keys)[chunk_indices],
        start=starts + (chunk_starts - (ends - sizes))[chunk_indices],
        size=stops - starts,
        anchor=anchors[starts].astype(np.uint32),
        digest=np.fromiter(
            map(xxhash.xxh3_64_intdigest, segment_texts), np.uint64, len(starts)
        ),
    )
    return segments, anchors[starts]


def _rolling_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=(1,)).astype(
        np.uint64
    )
    hashes = np.zeros(len(text) - length + 1, np.uint64)
    for offset in [*range(0, length - width, width), length - width]:
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
