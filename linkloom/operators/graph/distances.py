"""Hop-limited directed shortest-path distances from sets of source pages to target pages."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.partitions import with_join_hint, spread
from linkloom.core.scratch import materialize
from linkloom.core.session import run_concurrently
from linkloom.core.sieve import might_match
from linkloom.core.skew import HotKeys, RepeatedJoin, skew_join
from linkloom.operators.graph.degrees import (
    join_endpoints,
    simple_edges,
    vertex_degrees,
)
from linkloom.operators.graph.hubs import HUB_DEGREE, all_hubs

MAX_HOPS = 3


def link_distances(
    sources: DataFrame,
    targets: DataFrame,
    edges: DataFrame,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``(user_id, page_id, hops)``: each target's distance from the user's nearest source.

    Both inputs hold distinct ``(user_id, page_id)``. ``hops`` is exact up to three and null beyond.

    Enumerating everything a user reaches through a hub would replicate much of the graph per user.
    Paths through hubs are instead found with bitmasks, at a cost independent of the number of
    users, and only paths that avoid hubs are searched. The bidirectional search first expands one
    hop from both ends, then one more only for the pairs that are still unresolved.
    """
    links = materialize(simple_edges(edges))
    degrees = vertex_degrees(links).selectExpr(
        "vertex_id", "in_degree + out_degree AS degree"
    )
    hubs = all_hubs(degrees, hub_degree)
    non_hub_links, tasks = links, []
    if hubs is not None:
        non_hub_links = materialize(
            join_endpoints(links, hubs.select("vertex_id"), "left_anti")
        )
        tasks = [
            lambda: materialize(_find_distances_via_hubs(sources, targets, links, hubs))
        ]
    source_vertices = sources.selectExpr("user_id", "page_id AS at")
    target_vertices = targets.selectExpr("page_id", "page_id AS at").distinct()
    tasks += [
        partial(
            _SearchFrontier,
            "user_id",
            source_vertices,
            non_hub_links.selectExpr("src AS at", "dst AS next"),
        ),
        partial(
            _SearchFrontier,
            "page_id",
            target_vertices,
            non_hub_links.selectExpr("dst AS at", "src AS next"),
        ),
    ]
    *hub_distances, users, pages = run_concurrently(links.sparkSession, tasks)

    with_costs = targets
    for frontier in (users, pages):
        with_costs = HotKeys(targets, frontier.origin).join(
            with_costs, frontier.costs()
        )
    with_costs = materialize(with_costs)
    resolved = materialize(
        reduce(
            DataFrame.union,
            hub_distances,
            _bidirectional_search(users, pages, with_costs, 1),
        )
    )
    unresolved = materialize(
        with_costs.join(resolved, ["user_id", "page_id"], "left_anti")
    )
    null_distances = unresolved.selectExpr("user_id", "page_id", "int(NULL) AS hops")
    paths = null_distances.union(resolved).union(
        _bidirectional_search(users, pages, unresolved, 2)
    )
    return paths.groupBy("user_id", "page_id").agg(F.min("hops").alias("hops"))


def _find_distances_via_hubs(
    sources: DataFrame, targets: DataFrame, links: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return the length of the shortest path through a hub, for the targets that have one."""
    masks = _build_hub_masks(links, hubs).withColumnRenamed("vertex_id", "page_id")
    distances = range(MAX_HOPS + 1)
    user_masks = (
        skew_join(sources, masks.filter("NOT outward"), "page_id")
        .groupBy("user_id", "word")
        .agg(*(F.bit_or(f"within_{n}").alias(f"reaches_{n}") for n in distances))
    )
    lengths = [
        F.expr(
            f"if(reaches_{to_hub} & within_{from_hub} != 0, {to_hub + from_hub}, NULL)"
        )
        for to_hub in distances
        for from_hub in range(MAX_HOPS + 1 - to_hub)
    ]
    target_masks = skew_join(targets, masks.filter("outward"), "page_id")
    joined = skew_join(target_masks, user_masks, ["user_id", "word"])
    return (
        joined.groupBy("user_id", "page_id")
        .agg(F.min(F.least(*lengths)).alias("hops"))
        .dropna()
    )


def _build_hub_masks(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build ``within_n`` bitmasks of the hubs up to n hops upstream (``outward``) or downstream."""
    bidirectional_edges = links.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (outward, vertex_id, next)"
    )
    mask_cols = [f"within_{n}" for n in range(MAX_HOPS + 1)]
    masks = hubs.selectExpr(
        "explode(array(true, false)) outward",
        "vertex_id",
        "word",
        *(f"bit AS {n}" for n in mask_cols),
    )
    with RepeatedJoin(bidirectional_edges, ["outward", "vertex_id"]) as neighbors:
        for _ in range(MAX_HOPS):
            propagated = neighbors.join(masks).selectExpr(
                "outward", "next", "word", "0L", *mask_cols[:-1]
            )
            masks = materialize(
                masks.union(propagated)
                .groupBy("outward", "vertex_id", "word")
                .agg(*(F.bit_or(name).alias(name) for name in mask_cols))
            )
    return masks


def _bidirectional_search(
    users: _SearchFrontier, pages: _SearchFrontier, pairs: DataFrame, n_links: int
) -> DataFrame:
    """Find paths by expanding ``n_links`` hops from a pair's cheaper end and one from the other."""
    is_user_cheaper = F.col(f"user_id_cost_{n_links}") < F.col(
        f"page_id_cost_{n_links}"
    )
    forward_paths = users.meet(pages, pairs.filter(is_user_cheaper), n_links)
    return forward_paths.union(
        pages.meet(users, pairs.filter(~is_user_cheaper), n_links)
    )


class _SearchFrontier:
    """One side of a bidirectional search: the vertices within one hop of each ``origin``.

    ``near`` has one row per path. Duplicates are rare, so deduplication is not worth the cost.
    """

    def __init__(self, origin: str, start_vertices: DataFrame, edges: DataFrame):
        self.origin = origin
        self._steps = edges
        start_vertices = start_vertices.withColumn("hops", F.lit(0))
        self.near = materialize(
            start_vertices.unionByName(self._further(start_vertices))
        )

    def costs(self) -> DataFrame:
        """Return upper bounds on the row counts of one-hop and two-hop expansions per origin."""
        degrees = self._steps.groupBy("at").count().toDF("next", "onward")
        fan_out = (
            skew_join(self._steps, degrees, "next", "left")
            .groupBy("at")
            .agg(F.count("*").alias("first"), F.sum("onward").alias("second"))
        )
        start_vertices = skew_join(self.near.filter("hops = 0"), fan_out, "at", "left")
        return start_vertices.groupBy(self.origin).agg(
            F.expr("sum(1 + nvl(first, 0))").alias(f"{self.origin}_cost_1"),
            F.expr("sum(nvl(second, 0))").alias(f"{self.origin}_cost_2"),
        )

    def meet(self, other: _SearchFrontier, pairs: DataFrame, n_links: int) -> DataFrame:
        """Expand one or two hops from the origins in ``pairs`` and intersect with ``other``.

        Two hops are only used for pairs with no shorter path, so only three-hop paths are checked.
        """
        reached = self._near_for(pairs)
        other_reached = other._near_for(pairs)
        if n_links == 2:
            origins = pairs.select(self.origin).distinct()
            one_hop = skew_join(
                reached.filter("hops = 1"), origins, self.origin, "left_semi"
            )
            reached = spread(
                self._further(one_hop.distinct()), self.origin, "at"
            ).distinct()
            other_reached = other_reached.filter("hops = 1")
        else:
            reached = spread(reached, self.origin, "at").distinct()
        partial_paths = skew_join(pairs, reached, self.origin)
        paths = partial_paths.join(
            with_join_hint(other_reached.withColumnRenamed("hops", "rest")),
            [other.origin, "at"],
        )
        return paths.selectExpr("user_id", "page_id", "hops + rest AS hops")

    def _near_for(self, pairs: DataFrame) -> DataFrame:
        return self.near.filter(might_match(self.near, pairs, [self.origin]))

    def _further(self, reached: DataFrame) -> DataFrame:
        return skew_join(reached, self._steps, "at").selectExpr(
            self.origin, "next AS at", "hops + 1 AS hops"
        )
