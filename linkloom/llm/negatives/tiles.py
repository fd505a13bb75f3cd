"""Task-level scoring and top-k selection for one block of anchors against one shard of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.common.batches import to_matrix, find_run_starts
from linkloom.llm.negatives.residues import ResidueProduct

SELECTION_SCHEMA = "anchor long, positive_rank long, vec_id long, score long"

# Sentinel below any real score, so it falls outside every score window.
_EXCLUDED_SCORE = -(2**63)
_FULL_SCORE_RANGE = (_EXCLUDED_SCORE + 1, 2**63 - 1)
_SCORES_PER_BATCH = 1 << 18


def best_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each anchor's top ``k`` rows with the same label, excluding its own ``vec_id``."""
    selection = _Selection()
    if len(anchors) and len(rows):
        tile = _Tile(anchors, rows, by_label=True)
        for anchor_slice, row_slice in tile.labels():
            ids = tile.ids[row_slice]
            for anchor, scores in tile.scores(anchor_slice, row_slice):
                scores[ids == anchor["vec_id"]] = _EXCLUDED_SCORE
                selection.add(anchor, ids, scores, [_FULL_SCORE_RANGE], k)
    return selection.table()


def best_negatives(
    anchors: pa.Table, rows: pa.Table, k: int, percent: tuple[int, int]
) -> pa.Table:
    """Return the top ``k`` rows with a different label for each of an anchor's ``positive_scores``.

    ``percent`` gives the inclusive score range as percentages of the positive score.
    """
    selection, (min_percent, max_percent) = _Selection(), percent
    if len(anchors) and len(rows):
        tile = _Tile(anchors, rows, by_label=False)
        for anchor, scores in tile.scores(slice(0, len(anchors)), slice(0, len(rows))):
            scores[tile.codes == anchor["code"]] = _EXCLUDED_SCORE
            windows = [
                (
                    -(-min_percent * positive_score // 100),
                    max_percent * positive_score // 100,
                )
                for positive_score in anchor["positive_scores"]
            ]
            selection.add(anchor, tile.ids, scores, windows, k)
    return selection.table()


def top_k_in_windows(
    scores: np.ndarray, windows: Sequence[tuple[int, int]], k: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the top ``k`` scores in each inclusive ``(low, high)`` window.

    Ties go to the lower index. The scores are sorted once to find the cutoff for every window.
    """
    sorted_scores = np.sort(scores)
    for low, high in windows:
        n_up_to_high = np.searchsorted(sorted_scores, high, "right")
        cutoff = max(low, sorted_scores[n_up_to_high - k]) if n_up_to_high >= k else low
        candidates = np.flatnonzero((scores >= cutoff) & (scores <= high))
        yield candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


class _Tile:
    """Anchors sorted by label, and rows sorted by id (by label and then id if ``by_label``)."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, by_label: bool):
        anchor_labels = pc.unique(anchors["label"])
        anchors, rows = (
            table.append_column(
                "code", pc.index_in(table["label"], anchor_labels).fill_null(-1)
            )
            for table in (anchors, rows)
        )
        sort_keys = ["code", "vec_id"] if by_label else ["vec_id"]
        anchors, rows = anchors.sort_by("code"), rows.sort_by(
            [(key, "ascending") for key in sort_keys]
        )
        anchor_matrix = to_matrix(anchors["vector"])
        self._product = ResidueProduct(
            anchor_matrix, to_matrix(rows["vector"], anchor_matrix.shape[1])
        )
        self._anchors = anchors.drop_columns("vector")
        self.ids = rows["vec_id"].to_numpy()
        self.codes = rows["code"].to_numpy()

    def labels(self) -> Iterator[tuple[slice, slice]]:
        """Yield the anchor slice and row slice for each distinct anchor label."""
        code_arrays = self._anchors["code"].to_numpy(), self.codes
        for code in code_arrays[0][find_run_starts(code_arrays[0])]:
            yield tuple(
                slice(*np.searchsorted(codes, [code, code + 1]))
                for codes in code_arrays
            )

    def scores(
        self, anchors: slice, row_slice: slice
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each anchor in ``anchors`` with its exact scores for the rows in ``row_slice``."""
        batch_size = max(
            1, _SCORES_PER_BATCH // max(1, row_slice.stop - row_slice.start)
        )
        for start in range(anchors.start, anchors.stop, batch_size):
            batch = slice(start, min(start + batch_size, anchors.stop))
            yield from zip(
                self._anchors[batch].to_pylist(), self._product.block(batch, row_slice)
            )


class _Selection:
    """Accumulates selected rows. ``positive_rank`` is the 1-based index of an anchor's window."""

    def __init__(self):
        self._lists = [np.zeros((4, 0), np.int64)]

    def add(
        self,
        anchor: dict,
        ids: np.ndarray,
        scores: np.ndarray,
        windows: Sequence[tuple],
        k: int,
    ) -> None:
        for rank, indices in enumerate(top_k_in_windows(scores, windows, k), start=1):
            columns = np.broadcast_arrays(
                anchor["anchor"], rank, ids[indices], scores[indices]
            )
            self._lists.append(np.stack(columns))

    def table(self) -> pa.Table:
        columns = list(np.hstack(self._lists))
        return pa.table(columns, names=["anchor", "positive_rank", "vec_id", "score"])
