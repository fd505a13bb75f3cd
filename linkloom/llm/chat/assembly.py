"""Vectorized assembly of many conversations into one byte buffer, without looping over turns.

Each turn has four segments: the begin-of-conversation marker, a header, the text and a footer. The
cumulative sum of the segment length matrix gives the offset of every segment, and therefore of the
conversations and loss mask spans. Each segment column is then copied with a single scatter.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.chat.templates import ChatTemplate
from linkloom.llm.common.batches import compute_run_lengths

_SEGMENTS, _TEXT, _FOOTER = 4, 2, 3
# The scatter index uses eight bytes per byte copied, so long texts are copied in chunks this size.
_SCATTER_BYTES = 1 << 18


def assemble(
    turns: pa.RecordBatch,
    starts: np.ndarray,
    template: ChatTemplate,
    learned_roles: Collection[str],
    learn_footers: bool = False,
) -> tuple[pa.Array, pa.Array]:
    """Build the text and loss spans for each run of ``(part, role, text)`` rows at ``starts``."""
    roles = turns["role"].dictionary_encode()
    role_names = roles.dictionary.to_pylist()
    role_codes = roles.indices.to_numpy()
    headers, footers = (
        pa.array(markers).take(role_codes)
        for markers in zip(*map(template.marks, role_names))
    )
    is_first_turn = np.zeros(len(turns), np.int8)
    is_first_turn[starts] = turns["part"].to_numpy()[starts] == 0
    begin_markers = pa.array(["", template.begin]).take(is_first_turn)
    columns = [begin_markers, headers, template.escaped(turns["text"]), footers]

    byte_offsets = _compute_offsets([pc.binary_length(column) for column in columns])
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for segment, column in enumerate(columns):
        _scatter(
            column, byte_offsets[segment:-1:_SEGMENTS], np.frombuffer(buffer, np.uint8)
        )
    bounds = np.append(starts, len(turns))
    text_offsets = pa.py_buffer(byte_offsets[bounds * _SEGMENTS])
    texts = pa.LargeStringArray.from_buffers(len(starts), text_offsets, buffer)

    char_offsets = _compute_offsets([pc.utf8_length(column) for column in columns])
    part_offsets = np.repeat(
        char_offsets[starts * _SEGMENTS], compute_run_lengths(starts, len(turns))
    )
    loss_turns = np.flatnonzero(
        np.array([name in learned_roles for name in role_names])[role_codes]
    )
    span_segments = _TEXT, _SEGMENTS if learn_footers else _FOOTER
    span_bounds = [
        char_offsets[loss_turns * _SEGMENTS + i] - part_offsets[loss_turns]
        for i in span_segments
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, bounds).astype(np.int32), spans
    )
    return texts.cast(pa.string()), loss_spans


def _compute_offsets(lengths: list[pa.Array]) -> np.ndarray:
    """Return the start offset of each segment in turn order, followed by the total length."""
    return np.append(0, np.cumsum(np.column_stack(lengths), dtype=np.int64))


def _scatter(
    segments: pa.Array, target_offsets: np.ndarray, target: np.ndarray
) -> None:
    """Copy the bytes of each segment to its offset in ``target``."""
    segments = segments.cast(pa.large_string())
    _, offsets, values = segments.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(segments) + 1, 8 * segments.offset)
    source = np.frombuffer(values or b"", np.uint8)
    shifts = target_offsets - bounds[:-1]
    for start in range(bounds[0], bounds[-1], _SCATTER_BYTES):
        stop = min(start + _SCATTER_BYTES, bounds[-1])
        lengths = np.diff(np.clip(bounds, start, stop))
        target[np.arange(start, stop) + np.repeat(shifts, lengths)] = source[start:stop]
