"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

A node partitions its points into a near and a far branch by their Hamming distance to one of them,
the vantage point. By the triangle inequality, the distances of two points that are ``reach`` bits
apart differ by at most ``reach``. If the branches overlap by that much, every close pair falls
entirely within one of them, so no cross-branch comparisons are needed.

Distances between long fingerprints concentrate around their mean, where the overlap would replicate
too many points. In that case the node builds one subtree on each half of its bits, because a close
pair is within half of ``reach`` on at least one half. This also splits dense clusters of
near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
LEAF_SIZE = 192

_MAX_OVERLAP = 0.2
_MAX_BRANCH_SHARE = 0.8
_MAX_VANTAGE_ATTEMPTS = 3


class Branch(NamedTuple):
    """The points at distance ``nearest`` to ``farthest`` from ``vantage``, on the ``mask`` bits.

    A branch covers the close pairs among its points that differ in at most ``reach`` masked bits.
    """

    mask: int
    reach: int
    vantage: int = 0
    nearest: int = 0
    farthest: int = 64

    def holds(self, points: np.ndarray) -> np.ndarray:
        """Return a boolean array indicating which points belong to this branch."""
        distances = _hamming_distances(points, self.vantage, self.mask)
        return (distances >= self.nearest) & (distances <= self.farthest)


class ShardTree(NamedTuple):
    """The top tree levels, built from a sample. Node 0 is the root, and each leaf is a shard."""

    branches: list[Branch]
    children: list[range]

    @classmethod
    def grow(cls, sample: np.ndarray, max_distance: int, leaf_size: float) -> ShardTree:
        """Build the tree by splitting distinct points until no shard exceeds ``leaf_size``."""
        tree = cls([Branch(ALL_BITS, max_distance)], [range(0)])
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size:
                child_branches = split_branch(points, tree.branches[node], max_distance)
                tree.children[node] = range(
                    len(tree.branches), len(tree.branches) + len(child_branches)
                )
                for child, branch in zip(tree.children[node], child_branches):
                    tree.branches.append(branch)
                    tree.children.append(range(0))
                    stack.append((child, points[branch.holds(points)]))
        return tree

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with its points. Points near a boundary are replicated to both sides."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if not self.children[node]:
                yield node, points
            for child in self.children[node]:
                if len(child_points := points[self.branches[child].holds(points)]):
                    stack.append((child, child_points))


def find_close_pairs(
    points: np.ndarray, root: Branch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, leaf by leaf, index pairs of distinct points at most ``max_distance`` bits apart.

    The output includes every pair covered by ``root`` and may contain duplicates.
    """
    stack = [(root, np.arange(len(points)))]
    while stack:
        branch, indices = stack.pop()
        members = points[indices]
        children = (
            split_branch(members, branch, max_distance)
            if len(members) > LEAF_SIZE
            else []
        )
        stack += [(child, indices[child.holds(members)]) for child in children]
        for start in () if children else range(0, len(members), LEAF_SIZE):
            differing_bits = members[start : start + LEAF_SIZE, None] ^ members[start:]
            matches = np.flatnonzero(np.bitwise_count(differing_bits) <= max_distance)
            left, right = np.add(np.divmod(matches, len(members) - start), start)
            yield indices[left[left < right]], indices[right[left < right]]


def split_branch(points: np.ndarray, parent: Branch, max_distance: int) -> list[Branch]:
    """Split ``parent`` into child branches that together cover all of its pairs.

    Return an empty list if so few bits vary that splitting would replicate more than it prunes.
    """
    varying_bits = int(np.bitwise_or.reduce(points ^ points[0]))
    if 2 ** (varying_bits.bit_count() / (max_distance + 1)) <= 2 * (max_distance + 1):
        return []
    mask, reach = parent.mask & varying_bits, parent.reach
    if mask.bit_count() <= reach:
        # The mask can no longer separate these points, so reset it to all the varying bits.
        mask, reach = varying_bits, max_distance
    for vantage in points[:: -(-len(points) // _MAX_VANTAGE_ATTEMPTS)].tolist():
        if branches := _split_by_vantage_point(points, vantage, mask, reach):
            return branches
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [
        Branch(sum(bits[::2]), reach // 2),
        Branch(sum(bits[1::2]), (reach - 1) // 2),
    ]


def _split_by_vantage_point(
    points: np.ndarray, vantage: int, mask: int, reach: int
) -> list[Branch]:
    """Return the most balanced split around a vantage point, or ``[]`` if it prunes too little."""
    cumulative_counts = np.cumsum(
        np.bincount(_hamming_distances(points, vantage, mask), minlength=65 + reach)
    )
    near_share = cumulative_counts[reach:] / len(points)
    far_share = 1 - cumulative_counts[:65] / len(points)
    radius = int(np.argmin(np.maximum(near_share, far_share)))
    overlap = near_share[radius] + far_share[radius] - 1
    larger_share = max(near_share[radius], far_share[radius])
    if reach and (overlap > _MAX_OVERLAP or larger_share > _MAX_BRANCH_SHARE):
        return []
    return [
        Branch(mask, reach, vantage, farthest=radius + reach),
        Branch(mask, reach, vantage, nearest=radius + 1),
    ]


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))
