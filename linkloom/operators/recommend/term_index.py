"""Per-task top-k search of one article shard for one block of editor term profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A term id stores the term's document frequency above this many low-order bits.
SERIAL_BITS = 32
# Slack added to pruning bounds, far larger than any floating-point rounding error.
_PRUNING_MARGIN = 1e-3


def idf_odds(doc_freq, n_articles: int):
    """Return the smoothed odds that an article lacks a term, for a column or array of terms."""
    return (n_articles - doc_freq + 0.5) / (doc_freq + 0.5)


def search_shard(
    profiles: pa.Table, articles: pa.Table, n_articles: int, k: int
) -> pa.Table:
    """Return each editor's top ``k`` articles as ``(user_id, pages, scores)``.

    ``profiles`` is ``(user_id, terms, own)`` and ``articles`` is ``(page_id, terms, norm)``.
    Term ids must be sorted in ascending order, which puts the rarest term first.
    """
    results = []
    if len(profiles) and len(articles):
        index = _ShardIndex(articles, n_articles, k)
        queries = _lookup_indices(profiles["terms"], index.vocabulary)
        results = list(
            map(
                index.best,
                queries,
                _lookup_indices(profiles["own"], pa.array(index.page_ids)),
            )
        )
    return pa.table(
        {
            "user_id": profiles["user_id"][: len(results)],
            "pages": pa.array([pages for pages, _ in results], pa.list_(pa.int64())),
            "scores": pa.array(
                [scores for _, scores in results], pa.list_(pa.float64())
            ),
        }
    )


class _GroupedArray:
    """Values grouped by integer id in a CSR-style layout, preserving order within each group."""

    def __init__(self, group_ids: np.ndarray, values: np.ndarray, n_groups: int):
        self.sizes = np.bincount(group_ids, minlength=n_groups)
        self.starts = self.sizes.cumsum() - self.sizes
        self.values = values[np.argsort(group_ids, kind="stable")]

    def read(
        self, group_ids: np.ndarray, limits=sys.maxsize
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather up to ``limits`` values per group as ``(indices into group_ids, values)``."""
        counts = np.minimum(self.sizes[group_ids], limits)
        group_idx = np.arange(len(group_ids)).repeat(counts)
        offsets = self.starts[group_ids] - counts.cumsum() + counts
        return group_idx, self.values[offsets[group_idx] + np.arange(len(group_idx))]


class _ShardIndex:
    """Inverted index for exact top-k search that scans rare terms fully and prunes common ones.

    Articles with the same common terms share a bucket (``_kinds``), in which the shortest articles
    score highest. Each (term, bucket) pair has an upper bound (see ``_reach_keys``): the bucket's
    maximum score when that term is the rarest one it shares with the query.
    """

    def __init__(self, articles: pa.Table, n_articles: int, k: int):
        articles = articles.sort_by([("norm", "descending"), ("page_id", "ascending")])
        self.page_ids = articles["page_id"].to_numpy()
        self._norms = articles["norm"].to_numpy()
        term_lists = articles["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        terms = encoded.indices.to_numpy()
        pages = term_lists.value_parent_indices().to_numpy()
        self.vocabulary = encoded.dictionary
        n_terms = len(encoded.dictionary)
        self._k = k
        doc_freq = self.vocabulary.to_numpy() >> SERIAL_BITS
        self._weights = np.log1p(idf_odds(doc_freq, n_articles))
        self._holders = _GroupedArray(terms, pages.astype(np.int32), n_terms)
        self._is_common = self._holders.sizes > 2 * k

        is_common = self._is_common[terms]
        common_terms = _GroupedArray(pages[is_common], terms[is_common], len(articles))
        offsets = (
            np.append(common_terms.starts, len(common_terms.values)) * terms.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(common_terms.values)]
        buckets = pa.Array.from_buffers(
            pa.large_binary(), len(articles), buffers
        ).dictionary_encode()
        self._kinds = buckets.indices.to_numpy().astype(int)
        n_buckets = len(buckets.dictionary)
        self._members = _GroupedArray(self._kinds, np.arange(len(articles)), n_buckets)
        shortest_pages = self._members.values[self._members.starts]
        buckets, terms = common_terms.read(shortest_pages)
        self._common_terms = _GroupedArray(buckets, terms.astype(int), n_buckets)
        self._best_norms = self._norms[shortest_pages]

        prefix_sums = self._weights[terms].cumsum()
        suffix_sums = (
            prefix_sums[self._common_terms.sizes.cumsum()[buckets] - 1] - prefix_sums
        )
        upper_bounds = (self._weights[terms] + suffix_sums) * self._best_norms[buckets]
        self._span = upper_bounds.max(initial=0) + 1
        order = np.lexsort((-upper_bounds, terms))
        self._reaching = _GroupedArray(terms[order], buckets[order], n_terms)
        self._reach_keys = (terms * self._span - upper_bounds)[order]
        self._asked = np.zeros(n_terms)
        self._is_met = np.zeros(len(articles), bool)

    def best(
        self, terms: np.ndarray, own_pages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top articles for ``terms``, excluding ``own_pages``."""
        rare = terms[~self._is_common[terms]]
        common = terms[self._is_common[terms]]
        depth = self._k + len(own_pages)
        self._asked[common], self._is_met[own_pages] = self._weights[common], True

        # Include the shortest articles of one common term to guarantee a pruning threshold.
        seed_terms = np.concatenate([rare, common[:1]])
        group_idx, postings = self._holders.read(seed_terms, max(2 * self._k, depth))
        visited, inverse = np.unique(postings, return_inverse=True)
        weight_sums = np.bincount(inverse, np.append(self._weights[rare], 0)[group_idx])
        visited, scores = self._new(
            visited, weight_sums + self._shared(self._kinds[visited])
        )
        self._is_met[visited], threshold = True, _kth_largest(scores, self._k)

        ends = np.searchsorted(
            self._reach_keys, common * self._span - threshold + _PRUNING_MARGIN
        )
        _, buckets = self._reaching.read(
            common, np.maximum(ends - self._reaching.starts[common], 0)
        )
        buckets = np.unique(
            buckets[self._shared(buckets) * self._best_norms[buckets] >= threshold]
        )
        weight_sums = self._shared(buckets)
        max_scores = weight_sums * self._best_norms[buckets]
        is_candidate = max_scores >= _kth_largest(max_scores, depth)
        group_idx, members = self._members.read(buckets[is_candidate], depth)
        extra_pages, extra_scores = self._new(
            members, weight_sums[is_candidate][group_idx]
        )
        self._asked[common], self._is_met[own_pages], self._is_met[visited] = (
            0,
            False,
            False,
        )

        pages = np.concatenate([visited, extra_pages])
        scores = np.concatenate([scores, extra_scores])
        is_top_k = scores >= _kth_largest(scores, self._k)
        page_ids = self.page_ids[pages[is_top_k]]
        scores = scores[is_top_k]
        order = np.lexsort((page_ids, -scores))[: self._k]
        return page_ids[order], scores[order]

    def _shared(self, buckets: np.ndarray) -> np.ndarray:
        """Sum the weights of the common terms that each bucket shares with the query."""
        group_idx, terms = self._common_terms.read(buckets)
        return np.bincount(group_idx, self._asked[terms], len(buckets))

    def _new(
        self, pages: np.ndarray, weight_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unvisited = ~self._is_met[pages]
        return pages[is_unvisited], (weight_sums * self._norms[pages])[is_unvisited]


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k > 0 else 0.0


def _lookup_indices(
    lists: pa.ChunkedArray, value_set: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the indices in ``value_set`` of each list's values, skipping unmatched values."""
    indices = pc.index_in(pc.list_flatten(lists), value_set).fill_null(-1).to_numpy()
    for start, end in pairwise(
        np.append(0, pc.list_value_length(lists).to_numpy().cumsum())
    ):
        yield indices[start:end][indices[start:end] >= 0]
