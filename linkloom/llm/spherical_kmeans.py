"""Spherical k-means: clustering by cosine similarity with unit-norm centroids."""

from __future__ import annotations

import numpy as np

SCORES_PER_BATCH = 1 << 19

_ANGLE_TOLERANCE = 1e-6


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, avoiding overflow and underflow. Zero rows stay zero."""
    normalized = vectors.astype(np.float64)
    for norm_order in (np.inf, 2):
        norms = np.linalg.norm(normalized, norm_order, axis=1, keepdims=True)
        np.divide(normalized, norms, out=normalized, where=norms > 0)
    return normalized


def fit_centroids(
    sample: np.ndarray, k: int, max_cosine: float, n_iterations: int = 8
) -> np.ndarray:
    """Fit up to ``k`` centroids to a sample of unit vectors, which must be in random order.

    No two centroids have a cosine similarity above ``max_cosine``. Without this limit, a dense
    cluster of near-duplicates would attract many centroids and be split across them.
    """
    centroids = _drop_similar_centroids(sample[:k], max_cosine)
    for _ in range(n_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample)
        centroids = _drop_similar_centroids(
            normalize_rows(np.where(sums.any(axis=1)[:, None], sums, centroids)),
            max_cosine,
        )
    return centroids


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and cosines of each unit vector's ``n`` nearest centroids, nearest first."""
    n = min(n, len(centroids))
    cells = np.empty((len(vectors), n), np.int32)
    top_cosines = np.empty((len(vectors), n))
    batch_size = max(1, SCORES_PER_BATCH // len(centroids))
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        cosines = vectors[rows] @ centroids.T
        for rank in range(n):
            cells[rows, rank] = cosines.argmax(axis=1)
            nearest = np.arange(len(cosines)), cells[rows, rank]
            top_cosines[rows, rank], cosines[nearest] = cosines[nearest], -np.inf
    return cells, top_cosines


def prune_probe_cells(
    cells: np.ndarray, cosines: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Replace the cells that a vector does not need to probe with its nearest cell.

    A cell is pruned if its angle exceeds that of the nearest cell by more than twice the angle of
    ``min_cosine``. Any matching vector that probes a pruned cell is closer to that nearest cell and
    probes it too, so no pair is lost.
    """
    angles = np.arccos(np.clip(cosines, -1, 1))
    max_angles = angles[:, :1] + 2 * np.arccos(min_cosine) + _ANGLE_TOLERANCE
    return np.where(angles <= max_angles, cells, cells[:, :1])


def _drop_similar_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    for i in range(1, len(centroids)):
        keep_mask[i] = not (centroids[:i] @ centroids[i] > max_cosine)[
            keep_mask[:i]
        ].any()
    return centroids[keep_mask]
