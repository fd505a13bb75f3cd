"""Sort suffixes up to a given prefix length using distributed prefix doubling.

A position's rank orders it by its next h bytes. Sorting and re-ranking the pairs (rank at this
position, rank up to h bytes ahead) gives ranks for up to 2h bytes. The initial rank is the first
few bytes read as an integer, so 50 bytes take three sorts: 7, 13, 25, 50. A pair that occurs in
only one document is pruned, along with every window containing it, and the sort stops early if no
windows remain.

Positions stay grouped in blocks of text. In each round a block emits only its distinct pairs, so a
frequent pair does not become a hot key. The pairs are range-partitioned, each range is sorted, and
the new ranks are sent back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.core.frames import create_local_df
from linkloom.core.partitions import spread
from linkloom.core.scratch import LoopState
from linkloom.functions.draws import DEFAULT_SEED
from linkloom.llm.common.batches import (
    split_batches,
    compute_run_lengths,
    find_run_starts,
)
from linkloom.llm.repeats.parcels import (
    MESSAGE_SCHEMA,
    unpack_messages,
    build_records,
    pack_messages,
)

SPANS_SCHEMA = "doc_id long, text_key int, start int, size int"

_BLOCK_BYTES = 1 << 18
_PAIRS_PER_RANGE = 1 << 19
# Range bounds are collected to the driver, so cap their count. Sort at most MAX_SORT_BYTES at once.
_MAX_RANGES = 1 << 18
MAX_SORT_BYTES = _MAX_RANGES * _PAIRS_PER_RANGE
_SAMPLES_PER_RANGE, _SAMPLES_PER_BLOCK = 16, 128

_PASSAGE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("size", "<i4")]
)
_KEY_DTYPE = np.dtype([("rank", "<u8"), ("next_rank", "<u8")])
_PAIR_DTYPE = np.dtype(
    [
        *_KEY_DTYPE.descr,
        ("slot", "<i4"),
        ("first_doc", "<i8"),
        ("is_shared", "?"),
        ("block", "<i8"),
    ]
)
_RESPONSE_DTYPE = np.dtype([("slot", "<i4"), ("value", "<i8")])
_BLOCKS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("address", "n_ranks")),
        *((name, pa.binary()) for name in ("passages", "windows", "text", "ranks")),
    ]
)


def repeated_windows(passages: DataFrame, length: int) -> DataFrame:
    """Find spans of ``length``-byte windows that also occur under a smaller ``doc_id``.

    The output columns are ``(doc_id, text_key, start, size)``.

    ``passages`` holds binary ``text`` that begins at byte ``start`` of a ``(doc_id, text_key)``.
    The more similar neighbouring passages are, the fewer pairs need to be sorted.
    """
    offsets = doubling_offsets(length)
    blocks = LoopState(
        passages.mapInArrow(
            partial(_build_initial_blocks, length=length),
            from_arrow_schema(_BLOCKS_SCHEMA),
        ),
        n_blocks=F.count("*"),
        n_ranks=F.sum("n_ranks"),
    )
    while blocks.measured["n_blocks"]:
        round_output = _run_doubling_round(blocks, _DoublingRound(offsets, length))
        if len(offsets) == 1:
            return round_output
        blocks.advance(round_output)
        offsets = offsets[1:]
    return create_local_df(passages.sparkSession, [], SPANS_SCHEMA)


def doubling_offsets(length: int) -> tuple[int, ...]:
    """Return each round's lookahead offset, growing a prefix of at most 8 bytes to ``length``."""
    half = (length + 1) // 2
    return (*(doubling_offsets(half) if half > 8 else ()), length - half)


def dense_rank_pairs(ranks: np.ndarray, next_ranks: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each ``(rank, next_rank)`` pair in ascending order.

    Most ranks have only one distinct next rank, so only the others need a secondary sort.
    """
    ranks, next_ranks = map(np.ascontiguousarray, (ranks, next_ranks))
    order = np.argsort(ranks)
    is_new_rank = _change_mask(ranks.take(order))
    sorted_next = next_ranks.take(order)
    group_ids = np.cumsum(is_new_rank)
    is_split = np.zeros(len(group_ids), bool)
    is_split[group_ids.compress(_change_mask(sorted_next) & ~is_new_rank)] = True

    split_indices = np.flatnonzero(is_split.take(group_ids))
    by_next_rank = split_indices.take(np.argsort(sorted_next.take(split_indices)))
    # Packing the index into the low 32 bits keeps the sort stable and is faster than a stable sort.
    reordered = by_next_rank.take(
        np.sort((group_ids.take(by_next_rank) << 32) + np.arange(len(split_indices)))
        & 0xFFFFFFFF
    )
    order[split_indices], sorted_next[split_indices] = order.take(
        reordered
    ), sorted_next.take(reordered)

    dense_ranks = np.empty(len(order), np.int64)
    dense_ranks[order] = np.cumsum(is_new_rank | _change_mask(sorted_next))
    return dense_ranks


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor."""
    changes = np.zeros(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _run_doubling_round(blocks: LoopState, step: _DoublingRound) -> DataFrame:
    """Run one round and return the re-ranked blocks, or the repeated spans on the last round."""
    pairs = blocks.rows.mapInArrow(
        partial(step.send_pairs, _compute_range_bounds(blocks, step)), MESSAGE_SCHEMA
    )
    # Spark inspects the function's parameter count, so bound methods must be wrapped in lambdas.
    responses = pairs.groupBy("address").applyInArrow(
        lambda messages: step.sort_range(messages), MESSAGE_SCHEMA
    )
    cogrouped = (
        spread(blocks.rows, "address")
        .groupBy("address")
        .cogroup(responses.groupBy("address"))
    )
    process_block, schema = step.rerank, from_arrow_schema(_BLOCKS_SCHEMA)
    if step.is_last:
        process_block, schema = step.find_repeats, SPANS_SCHEMA
    return cogrouped.applyInArrow(
        lambda block, messages: process_block(block, messages), schema
    )


@dataclass(frozen=True)
class _Block:
    """Concatenated passages, with a rank per byte and a mask of windows that may still repeat."""

    address: int
    passages: np.ndarray
    windows: np.ndarray
    ranks: np.ndarray

    def needed(self, offsets: tuple[int, ...]) -> np.ndarray:
        """Return the positions that rounds with these offsets need to rank the windows."""
        is_needed = self.windows.copy()
        for offset in offsets:
            is_needed[offset:] |= is_needed[: len(is_needed) - offset].copy()
        return np.flatnonzero(is_needed)

    def docs(self) -> np.ndarray:
        """Return the ``doc_id`` of each position."""
        return np.repeat(self.passages["doc_id"], self.passages["size"])


@dataclass(frozen=True)
class _DoublingRound:
    """Executor-side logic for the round that looks ``offsets[0]`` bytes ahead."""

    offsets: tuple[int, ...]
    length: int

    @property
    def is_last(self) -> bool:
        return len(self.offsets) == 1

    def sample_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sample a fixed number of pairs from each block."""
        for pairs in self._distinct_pairs(batches):
            sample = np.random.default_rng(pairs["block"][0]).choice(
                pairs, _SAMPLES_PER_BLOCK
            )
            keys = build_records(
                _KEY_DTYPE,
                len(sample),
                rank=sample["rank"],
                next_rank=sample["next_rank"],
            )
            yield pack_messages(keys, sample["block"])

    def send_pairs(
        self, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each block's distinct pairs to the ranges defined by ``bounds``."""
        for pairs in self._distinct_pairs(batches):
            keys = build_records(
                _KEY_DTYPE, len(pairs), rank=pairs["rank"], next_rank=pairs["next_rank"]
            )
            range_sizes = np.diff(
                np.searchsorted(keys, bounds), prepend=0, append=len(pairs)
            )
            yield pack_messages(
                pairs, np.repeat(np.arange(len(range_sizes)), range_sizes)
            )

    def sort_range(self, messages: pa.Table) -> pa.Table:
        """Sort one range and respond to each pair that occurs in multiple documents.

        The response is the pair's new rank, or its smallest ``doc_id`` on the last round.
        """
        pairs = unpack_messages(messages, _PAIR_DTYPE)
        ranks = dense_rank_pairs(pairs["rank"], pairs["next_rank"])
        first_docs, is_shared = _find_first_documents(ranks, pairs["first_doc"])
        is_shared[ranks[pairs["is_shared"]]] = True
        base_rank = messages["address"][0].as_py() << 32
        values = first_docs[ranks] if self.is_last else base_rank + ranks
        shared_indices = np.flatnonzero(is_shared[ranks])
        responses = build_records(
            _RESPONSE_DTYPE,
            len(shared_indices),
            slot=pairs["slot"][shared_indices],
            value=values[shared_indices],
        )
        return pa.table(pack_messages(responses, pairs["block"][shared_indices]))

    def rerank(self, blocks: pa.Table, messages: pa.Table) -> pa.Table:
        """Update a block's ranks and prune windows containing a pair unique to one document."""
        block, values, is_shared = self._answered(blocks, messages)
        for offset in self.offsets[1:]:
            is_shared[:-offset] &= is_shared[offset:].copy()
        block = replace(block, windows=block.windows & is_shared)
        ranks = values[block.needed(self.offsets[1:])]
        serialized = _serialize_block(
            block, len(ranks), ranks=pa.compress(ranks, "zstd", asbytes=True)
        )
        return pa.Table.from_pylist([serialized] if len(ranks) else [], _BLOCKS_SCHEMA)

    def find_repeats(self, blocks: pa.Table, messages: pa.Table) -> pa.Table:
        """Return a block's spans of consecutive windows that first occur in an earlier document."""
        block, first_docs, is_shared = self._answered(blocks, messages)
        repeated = np.flatnonzero(is_shared & (first_docs < block.docs()))
        passage_ends = np.cumsum(block.passages["size"])
        passage_indices = np.searchsorted(passage_ends, repeated, "right")
        run_starts = find_run_starts(
            repeated - np.arange(len(repeated)), passage_indices
        )
        spans = block.passages.take(passage_indices[run_starts])
        spans["start"] += repeated[run_starts] - (
            passage_ends[passage_indices[run_starts]] - spans["size"]
        )
        spans["size"] = compute_run_lengths(run_starts, len(repeated)) + self.length - 1
        return pa.table({name: spans[name].copy() for name in _PASSAGE_DTYPE.names})

    def _load(self, row: dict) -> _Block:
        passages = np.frombuffer(row["passages"], _PASSAGE_DTYPE)
        size = passages["size"].sum()
        windows = np.unpackbits(
            np.frombuffer(row["windows"], np.uint8), count=size
        ).view(bool)
        block = _Block(row["address"], passages, windows, np.zeros(size, np.uint64))
        if row["text"]:
            prefixes = np.ndarray(size, ">u8", row["text"] + bytes(7), strides=(1,))
            block.ranks[:] = prefixes >> np.uint64(
                64 - 8 * (self.length - sum(self.offsets))
            )
        else:
            ranks = pa.decompress(row["ranks"], 8 * row["n_ranks"], "zstd")
            block.ranks[block.needed(self.offsets)] = np.frombuffer(ranks, np.uint64)
        return block

    def _slots(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to rank and their slots (dense pair ranks within the block)."""
        positions = block.needed(self.offsets[1:])
        next_positions = positions + self.offsets[0]
        return positions, dense_rank_pairs(
            block.ranks[positions], block.ranks[next_positions]
        )

    def _distinct_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        """Yield each block's distinct pairs in ascending order."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            block = self._load(row.as_py())
            positions, slots = self._slots(block)
            first_docs, is_shared = _find_first_documents(
                slots, block.docs()[positions]
            )
            position_by_slot = np.empty(len(first_docs), np.int64)
            position_by_slot[slots] = positions
            yield build_records(
                _PAIR_DTYPE,
                len(position_by_slot),
                rank=block.ranks[position_by_slot],
                next_rank=block.ranks[position_by_slot + self.offsets[0]],
                slot=np.arange(len(position_by_slot)),
                first_doc=first_docs,
                is_shared=is_shared,
                block=block.address,
            )

    def _answered(
        self, blocks: pa.Table, messages: pa.Table
    ) -> tuple[_Block, np.ndarray, np.ndarray]:
        """Return the block, each position's response value, and a mask of positions with one."""
        block = self._load(blocks.to_pylist()[0])
        positions, slots = self._slots(block)
        responses = unpack_messages(messages, _RESPONSE_DTYPE)
        index_by_slot = np.full(len(slots), -1)
        index_by_slot[responses["slot"]] = np.arange(len(responses))
        index_by_position = np.full(len(block.ranks), -1)
        index_by_position[positions] = index_by_slot[slots]
        return (
            block,
            np.append(responses["value"], 0)[index_by_position],
            index_by_position >= 0,
        )


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    first_address = TaskContext.get().partitionId() << 32
    for address, batch in enumerate(
        split_batches(batches, _BLOCK_BYTES), first_address
    ):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        key_columns = {
            name: batch[name].to_numpy() for name in ("doc_id", "text_key", "start")
        }
        passages = build_records(_PASSAGE_DTYPE, len(sizes), size=sizes, **key_columns)
        text = b"".join(batch["text"].to_pylist())
        windows = np.arange(len(text)) + length <= np.repeat(np.cumsum(sizes), sizes)
        if windows.any():
            block = _Block(address, passages, windows, np.zeros(0))
            yield pa.RecordBatch.from_pylist(
                [_serialize_block(block, len(text), text=text)], _BLOCKS_SCHEMA
            )


def _serialize_block(block: _Block, n_ranks: int, **payload: bytes) -> dict:
    return {
        "address": block.address,
        "n_ranks": n_ranks,
        "passages": block.passages.tobytes(),
        "windows": np.packbits(block.windows).tobytes(),
        **payload,
    }


def _compute_range_bounds(blocks: LoopState, step: _DoublingRound) -> np.ndarray:
    """Sample bounds that split the pairs into balanced ranges. Any bounds give the same order."""
    n_cores = blocks.rows.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        max(blocks.measured["n_ranks"] // _PAIRS_PER_RANGE, 4 * n_cores), _MAX_RANGES
    )
    n_sampled_blocks = max(8, n_ranges * _SAMPLES_PER_RANGE // _SAMPLES_PER_BLOCK)
    sampled_blocks = blocks.rows.sample(
        min(1.0, n_sampled_blocks / blocks.measured["n_blocks"]), DEFAULT_SEED
    )
    keys = unpack_messages(
        sampled_blocks.mapInArrow(step.sample_pairs, MESSAGE_SCHEMA).toArrow(),
        _KEY_DTYPE,
    )
    order = np.lexsort((keys["next_rank"], keys["rank"]))
    return keys.take(order[:: max(1, len(keys) // n_ranges)])


def _find_first_documents(
    ranks: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank's smallest ``doc_id`` and whether the rank occurs in multiple documents."""
    first_docs = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_docs, ranks, np.ascontiguousarray(doc_ids))
    is_shared = np.zeros(len(first_docs), bool)
    is_shared[ranks[doc_ids != first_docs[ranks]]] = True
    return first_docs, is_shared
