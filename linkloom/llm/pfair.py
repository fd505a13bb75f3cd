"""Pfair scheduling: assign a source to each slot of a mixture.

Block j (0-based) of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w), and each slot goes to the released block with the earliest deadline. No deadline
is ever missed, so after any t slots every source is less than one block away from w * t.

The schedule depends only on recent history. The number of pending blocks at a slot follows from
the weights, and which blocks they were stops mattering once all their deadlines have passed. A task
can therefore start from an estimated state, run a short warm-up, and compute its own slot range
exactly as a sequential run from slot 0 would.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLOTS_PER_TASK = 1 << 22
# Default limit on warm-up slots per task: about a minute of work.
MAX_LEAD = 1 << 25

_MIN_SLOTS_PER_TASK = 1 << 12
_SLOTS_PER_BATCH = 1 << 14
_COLUMNS = ("slot", "number", "block", "release", "deadline")


def pfair_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    n_slots: int,
    slots_per_task: int = SLOTS_PER_TASK,
    max_lead: float = MAX_LEAD,
) -> DataFrame:
    """Return the schedule as ``(slot, number, block, release, deadline)`` rows.

    ``number`` is the source's index in ``shares``. Each task warms up for one period of the
    smallest share. Raises ``ValueError`` if the warm-up would exceed ``max_lead`` slots.
    """
    if shares and (lead := min(_max_period(shares), n_slots)) > max_lead:
        raise ValueError(
            f"for the smallest weight, tasks would have to start {lead} slots early;"
            " leave that source out, give it more weight, or raise max_lead"
        )
    slots_per_core = -(-n_slots // spark.sparkContext.defaultParallelism)
    task_size = min(slots_per_task, max(slots_per_core, _MIN_SLOTS_PER_TASK))

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            slots = islice(
                iter_pfair_schedule(shares, start), min(task_size, n_slots - start)
            )
            for rows in batched(slots, _SLOTS_PER_BATCH):
                yield pa.record_batch(list(np.array(rows, np.int64).T), list(_COLUMNS))

    start_slots = spark.range(
        0, n_slots if shares else 0, task_size, max(1, -(-n_slots // task_size))
    )
    return start_slots.mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in _COLUMNS)
    )


def iter_pfair_schedule(
    shares: Sequence[int], start: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield :func:`pfair_schedule` rows from slot ``start``. Ties go to the lower source index."""
    total_shares = sum(shares)
    warmup_start = max(0, start - _max_period(shares))
    unreleased = sorted(
        (block * total_shares // shares[source], source, block)
        for source, block in enumerate(_apportion_slots(shares, warmup_start))
    )
    released: list[tuple[int, int, int, int]] = []
    for slot in count(warmup_start):
        while unreleased and unreleased[0][0] <= slot:
            release, source, block = heapq.heappop(unreleased)
            deadline = -(-(block + 1) * total_shares // shares[source])
            heapq.heappush(released, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(released)
        heapq.heappush(
            unreleased,
            ((block + 1) * total_shares // shares[source], source, block + 1),
        )
        if slot >= start:
            yield slot, source, block, release, deadline


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert ``weights`` to integers with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total_weight = sum(exact_weights)
    scale = math.lcm(*((weight / total_weight).denominator for weight in exact_weights))
    return [int(weight / total_weight * scale) for weight in exact_weights]


def _max_period(shares: Sequence[int]) -> int:
    return -(-sum(shares) // min(shares))


def _apportion_slots(shares: Sequence[int], n_slots: int) -> list[int]:
    """Apportion ``n_slots`` blocks among the sources using the largest remainder method."""
    total_shares = sum(shares)
    block_counts = [n_slots * share // total_shares for share in shares]
    by_remainder = sorted(
        range(len(shares)),
        key=lambda source: -(n_slots * shares[source] % total_shares),
    )
    for source in by_remainder[: n_slots - sum(block_counts)]:
        block_counts[source] += 1
    return block_counts
