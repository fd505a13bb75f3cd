"""Track each editor's earliest edited pages in Spark's state store.

A late-arriving edit can only move a page earlier in the order. A page outside an editor's earliest
N can therefore enter that set only through another edit, so no state is needed for it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle these functions by value so that executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = "pages binary, times binary, latest long, n_new long"
_OUTPUT_SCHEMA = "user_id long, page_ids array<long>, reached long, latest long, n_new long, had long"
_ROWS_HELD = 1 << 19


def track_earliest_pages(edits: DataFrame, limit: int) -> DataFrame:
    """Emit the updated state of each editor in a micro-batch.

    ``edits`` is a stream of ``(user_id, page_id, ts, is_new)``. In the output, ``page_ids`` holds
    the editor's first ``limit`` pages, ordered by first edit. ``full_since`` is the first edit time
    of the ``limit``-th page, or null if there are fewer pages. ``just_filled`` is true if the limit
    was reached in this batch. ``last_ts`` is the editor's latest edit time, and ``n_new`` is the
    running count of their rows with ``is_new`` set.
    """
    numeric_edits = edits.selectExpr(
        "user_id",
        "page_id",
        "unix_micros(ts) AS time",
        "unix_micros(ts) AS latest",
        "bigint(is_new) AS n_new",
    )
    preaggregated = numeric_edits.mapInPandas(
        partial(_preaggregate_edits, limit=limit), numeric_edits.schema
    )
    updates = preaggregated.groupBy("user_id").applyInPandasWithState(
        lambda key, frames, state: _update_editor_state(key, frames, state, limit),
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates.selectExpr(
        "user_id",
        "page_ids",
        f"if(size(page_ids) = {limit}, timestamp_micros(reached), NULL) AS full_since",
        f"size(page_ids) = {limit} AND had < {limit} AS just_filled",
        "timestamp_micros(latest) AS last_ts",
        "n_new",
    )


def _preaggregate_edits(
    frames: Iterable[pd.DataFrame], limit: int
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate a partition's edits before the shuffle to limit skew from bots."""
    buffer: list[pd.DataFrame] = []
    for pdf in frames:
        buffer.append(pdf)
        if sum(map(len, buffer)) > 2 * _ROWS_HELD:
            buffer = [_select_earliest_edits(buffer, limit)]
            if len(buffer[0]) > _ROWS_HELD:
                yield buffer.pop()
    if buffer:
        yield _select_earliest_edits(buffer, limit)


def _select_earliest_edits(frames: list[pd.DataFrame], limit: int) -> pd.DataFrame:
    """Return the earliest edit to each of an editor's first ``limit`` pages.

    Each editor's first row holds their aggregated ``latest`` and ``n_new`` values.
    """
    edits = pd.concat(frames).sort_values(["time", "page_id"], ignore_index=True)
    by_editor = edits.groupby("user_id")
    with_totals = edits.assign(
        latest=by_editor["latest"].transform("max"),
        n_new=by_editor["n_new"].transform("sum").mask(edits.duplicated("user_id"), 0),
    )
    return (
        with_totals.drop_duplicates(["user_id", "page_id"])
        .groupby("user_id")
        .head(limit)
    )


def _update_editor_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    *serialized, latest_ts, n_new = (
        state.get if state.exists else (b"", b"", -(2**63), 0)
    )
    pages, times = (np.frombuffer(array_bytes, np.int64) for array_bytes in serialized)
    n_prev_pages = len(pages)
    for pdf in frames:
        _, new_pages, new_times, latest_times, new_counts = pdf.to_numpy(np.int64).T
        pages = np.append(pages, new_pages)
        times = np.append(times, new_times)
        order = np.lexsort((pages, times))
        earliest_idx = order[
            np.sort(np.unique(pages[order], return_index=True)[1])[:limit]
        ]
        pages = pages[earliest_idx]
        times = times[earliest_idx]
        latest_ts = max(latest_ts, int(latest_times.max()))
        n_new = n_new + int(new_counts.sum())
    state.update((pages.tobytes(), times.tobytes(), latest_ts, n_new))
    output_row = {
        "user_id": key[0],
        "page_ids": [pages],
        "reached": times[-1],
        "had": n_prev_pages,
    }
    yield pd.DataFrame({**output_row, "latest": latest_ts, "n_new": n_new})
