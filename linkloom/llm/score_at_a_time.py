"""Score-at-a-time search of one shard of an impact-ordered index for a batch of queries.

Segments are added to the query accumulators in descending order of impact magnitude. The unread
part of a vector, including the quantization error of its impacts, is a residual vector. By the
Cauchy-Schwarz inequality, it can add at most its norm to the score of a unit query. A query
terminates early once this bound proves that all but a few candidates are below its k-th best score.
Those candidates are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkloom.llm.common.batches import to_matrix, compute_run_lengths, find_run_starts

# Sentinel dimension whose segment lists every member of the shard, with its id as the value.
ROSTER_DIM = -1

_QUERIES_PER_BATCH = 128
_RESCORED_PER_RESULT = 16
# An early-termination check costs as much as reading many segments, so it only runs once the bounds
# have shrunk to these fractions of their previous value.
_FIRST_TRY, _NEXT_TRY = 0.3, 0.75
_INT64_INFO = np.iinfo(np.int64)


class Stage(NamedTuple):
    """The ``(dim, impact, members)`` segments to read before an early-termination check.

    ``unread`` is the upper bound on each member's remaining score after they have been read.
    """

    segments: list[tuple[int, np.float32, np.ndarray]]
    unread: np.ndarray


class Shard:
    """A shard's segments in impact order, and its vectors for exact scoring.

    Duplicate vectors that cannot appear in any top ``k`` are dropped. No bound can break their
    ties, so every nearby query would otherwise have to score all of them.
    """

    def __init__(self, segments: pa.Table, k: int):
        segments = segments.take(np.argsort(-np.abs(segments["impact"].to_numpy())))
        dims = segments["dim"].to_pylist()
        impacts = segments["impact"].to_pylist()
        posting_lists = list(
            zip(dims, impacts, _lists(segments["members"]), _lists(segments["values"]))
        )
        _, _, members, ids = posting_lists.pop(dims.index(ROSTER_DIM))
        ids, vectors = ids[np.argsort(members)], np.zeros(
            (len(ids), max(dims) + 1), np.int64
        )
        for dim, _, members, values in posting_lists:
            vectors[members, dim] = values

        is_eligible = _top_k_eligible_mask(ids, vectors, k)
        new_indices = np.cumsum(is_eligible) - 1
        posting_lists = [
            (dim, impact, new_indices[postings[is_eligible[postings]]])
            for dim, impact, postings, _ in posting_lists
        ]
        self.ids = ids[is_eligible]
        self.vectors = vectors[is_eligible]
        self._k = k
        self._lengths = np.linalg.norm(self.vectors, axis=1)
        # Accumulators are float32; this tolerance covers their rounding error with a wide margin.
        self._rounding = self._lengths * (max(dims) + 8) * 2.0**-22
        self._stages = list(self._plan(posting_lists))
        self.postings_read = 0

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the top-``k`` candidates that may reach its minimum score."""
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        unit_queries = queries / norms[:, None]
        min_scores = min_scores / norms
        accumulators = np.where(
            self.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        active_queries = np.arange(len(queries))
        for stage in self._stages:
            weights = np.ascontiguousarray(unit_queries.T, np.float32)
            for dim, impact, members in stage.segments:
                accumulators[members] = (
                    accumulators.take(members, axis=0) + impact * weights[dim]
                )
                self.postings_read += len(members) * len(active_queries)
            min_scores = np.maximum(
                min_scores, self._reached(accumulators, unit_queries, self._k)
            )
            is_candidate = (accumulators + stage.unread[:, None] >= min_scores) & (
                accumulators > -np.inf
            )
            can_terminate = is_candidate.sum(axis=0) <= _RESCORED_PER_RESULT * self._k
            is_done = can_terminate | (stage is self._stages[-1])
            yield from zip(
                active_queries[is_done], map(np.flatnonzero, is_candidate.T[is_done])
            )
            if is_done.all():
                return
            active_queries = active_queries[~is_done]
            unit_queries = unit_queries[~is_done]
            min_scores = min_scores[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)

    def exact_scores(self, query: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Compute integer inner products, using arbitrary precision if int64 could overflow."""
        if self._lengths[members].max(initial=0) * np.linalg.norm(query) < 2**62:
            return self.vectors[members] @ query
        scores = self.vectors[members].astype(object) @ query.astype(object)
        return np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def _plan(self, posting_lists: list[tuple]) -> Iterator[Stage]:
        residuals = self.vectors.astype(np.float64)
        residual_norms = self._lengths
        check_threshold = _FIRST_TRY * np.median(residual_norms)
        segments = []
        for _, impact_group in groupby(
            posting_lists, key=lambda segment: abs(segment[1])
        ):
            if segments and np.median(residual_norms) < check_threshold:
                yield Stage(
                    segments, (residual_norms + self._rounding).astype(np.float32)
                )
                check_threshold = _NEXT_TRY * np.median(residual_norms)
                segments = []
            for dim, impact, members in impact_group:
                residuals[members, dim] -= impact
                segments.append((dim, np.float32(impact), members))
            residual_norms = np.sqrt(np.einsum("ij,ij->i", residuals, residuals))
        yield Stage(segments, (residual_norms + self._rounding).astype(np.float32))

    def _reached(
        self, accumulators: np.ndarray, unit_queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum of its current top k."""
        if len(accumulators) < k:
            return np.full(len(unit_queries), -np.inf)
        partial_scores = np.ascontiguousarray(accumulators.T)
        top_k = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        scores = (
            np.einsum("qkd,qd->qk", self.vectors[top_k], unit_queries)
            - self._rounding[top_k]
        )
        scores[np.take_along_axis(partial_scores, top_k, axis=1) == -np.inf] = -np.inf
        return scores.min(axis=1)


def search_shard(segments: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` ``(query_id, vec_id, score)`` rows per ``(query_id, vector, floor)``."""
    results = [np.zeros((3, 0), np.int64)]
    shard = Shard(segments, k) if len(segments) and len(queries) else None
    for batch in (
        queries.combine_chunks().to_batches(_QUERIES_PER_BATCH) if shard else ()
    ):
        query_ids = batch["query_id"].to_numpy()
        vectors = to_matrix(batch["vector"], shard.vectors.shape[1])
        min_scores = batch["floor"].fill_null(_INT64_INFO.min).to_numpy()
        thresholds = np.where(min_scores == _INT64_INFO.min, -np.inf, min_scores)
        for query_index, candidates in shard.possible_members(
            query_ids, vectors, thresholds
        ):
            ids = shard.ids[candidates]
            scores = shard.exact_scores(vectors[query_index], candidates)
            top_k = np.lexsort((ids, ~scores))[:k]
            top_k = top_k[scores[top_k] >= min_scores[query_index]]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_ids[query_index]),
                        ids[top_k],
                        scores[top_k],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_eligible_mask(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Select up to ``k`` rows for each of the ``k + 1`` smallest ids among identical vectors.

    The extra id is needed because one of them may be the query's own, which is excluded.
    """
    vector_codes = (
        pa.array([row.tobytes() for row in vectors])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, vector_codes))
    id_starts = find_run_starts(vector_codes[order], ids[order])
    vector_starts = find_run_starts(vector_codes[order[id_starts]])
    id_ranks = np.repeat(
        _positions_in_runs(vector_starts, len(id_starts)),
        compute_run_lengths(id_starts, len(ids)),
    )
    return ((id_ranks <= k) & (_positions_in_runs(id_starts, len(ids)) < k))[
        np.argsort(order)
    ]


def _positions_in_runs(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    return np.arange(n_rows) - np.repeat(starts, compute_run_lengths(starts, n_rows))


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    list_array = column.combine_chunks()
    return np.split(
        list_array.flatten().to_numpy(), np.cumsum(list_array.value_lengths())[:-1]
    )
