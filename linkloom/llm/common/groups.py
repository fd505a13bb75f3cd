"""Group near-duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from linkloom.core.scratch import materialize
from linkloom.operators.graph.components import connected_components


class UnionFind:
    """Task-local union-find over ``size`` items, with memory use independent of the edge count."""

    def __init__(self, size: int):
        self._parents = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each item of ``left`` with the item of ``right`` at the same index."""
        if len(left):
            self._waiting.append(np.stack([left, right]))
            self._n_waiting += len(left)
        if self._n_waiting > max(len(self._parents), 1 << 16):
            self.roots()

    def roots(self) -> np.ndarray:
        """Return each item's root, which is the smallest index in its component."""
        parents = self._parents
        edges = parents[np.hstack([np.zeros((2, 0), int), *self._waiting])]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
        self._parents, self._waiting, self._n_waiting = parents, [], 0
        return parents


def find_linked_components(edges: DataFrame) -> DataFrame:
    """Return ``(member, group)``, mapping each ``(src, dst)`` endpoint to its component's min id.

    Callers pass star graphs rather than all pairs, so even huge groups contract in a pass or two.
    """
    components = connected_components(
        materialize(edges.select("src", "dst").filter("src != dst"))
    )
    return components.selectExpr("vertex_id AS member", "component_id AS `group`")
