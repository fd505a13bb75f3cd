"""Community detection by Louvain-style modularity optimization.

Vertices move to the neighbouring community with the highest modularity gain. On convergence, each
community is contracted to one vertex and the process repeats on the smaller graph. Every step is a
join or a partial aggregate, so no hub or giant community is ever collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import LoopState, materialize, materialize_with_count
from linkloom.core.skew import (
    LOOP_PASSES,
    RepeatedJoin,
    materialize_if_expensive,
    skew_join,
)
from linkloom.functions.draws import DEFAULT_SEED, uniform
from linkloom.operators.graph.degrees import Graph, symmetrize_edges, join_endpoints

MIN_GAIN = 0.01

# If all vertices moved at once, neighbours would oscillate between communities indefinitely.
_MOVE_FRACTION = 0.7
_MAX_PASSES_PER_LEVEL = 40


def find_communities(
    graph: Graph, min_gain: float = MIN_GAIN, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(vertex_id, community, n_members)``; a community's id is its minimum vertex id.

    Edges are treated as undirected and deduplicated, and self-loops are dropped. Isolated vertices
    are singletons. Iteration stops once the total estimated modularity gain is below ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    links, n_endpoints = materialize_with_count(
        symmetrize_edges(graph.edges).selectExpr("*", "1L AS weight")
    )
    members = graph.vertices.selectExpr("vertex_id", "vertex_id AS community")
    if n_endpoints:
        level = _LouvainLevel(links, n_endpoints)
        seeds = count(seed)
        while (assignments := level.regroup(min_gain, seeds)) is not None:
            members = materialize(_relabel_members(members, assignments))
            level = level.contracted(assignments)
    stats = members.groupBy("community").agg(
        F.expr("min(vertex_id) lowest"), F.expr("count(*) n")
    )
    with_stats = skew_join(members, stats, "community")
    return with_stats.selectExpr("vertex_id", "lowest AS community", "n AS n_members")


def summarize_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row of ``(n_communities, modularity)`` for a ``(vertex_id, community)`` table.

    Modularity is the fraction of edges within communities minus the fraction expected if endpoints
    were connected at random. It is 0 for a graph with no edges.
    """
    endpoints = join_endpoints(
        symmetrize_edges(edges), members.select("vertex_id", "community")
    ).selectExpr(
        "src_community AS community",
        "1L AS n",
        "bigint(src_community = dst_community) AS inside",
    )
    communities = (
        endpoints.union(members.selectExpr("community", "0L", "0L"))
        .groupBy("community")
        .agg(F.sum("n").cast("double").alias("n"), F.sum("inside").alias("inside"))
    )
    return communities.selectExpr(
        "count(*) AS n_communities",
        "if(sum(n) > 0, sum(inside) / sum(n) - sum(n * n) / pow(sum(n), 2), 0) AS modularity",
    )


class _LouvainLevel:
    """Symmetric ``(src, dst, weight)`` edges; self-loops count a vertex's internal endpoints."""

    def __init__(self, links: DataFrame, n_endpoints: int):
        self._n_ends = n_endpoints
        strengths = materialize(
            links.groupBy("src").agg(F.sum("weight").alias("strength"))
        )
        self._vertices = strengths.withColumnRenamed("src", "vertex_id")
        self._links = materialize(skew_join(links, strengths, "src"))

    def regroup(self, min_gain: float, seeds: Iterator[int]) -> DataFrame | None:
        """Return ``(vertex_id, community)``, or None if the initial gain is below ``min_gain``."""
        singletons = self._vertices.withColumn("community", F.col("vertex_id"))
        with RepeatedJoin(self._links.filter("src != dst"), "dst") as links:
            state = LoopState(
                self._moved(singletons, links, next(seeds)), gain=F.sum("gain")
            )
            if state.measured["gain"] < min_gain:
                return None
            for seed in islice(seeds, _MAX_PASSES_PER_LEVEL):
                state.advance(self._moved(state.rows.drop("gain"), links, seed))
                if state.measured["gain"] < min_gain:
                    break
        return state.rows.select("vertex_id", "community")

    def contracted(self, assignments: DataFrame) -> _LouvainLevel:
        """Return the next level, with each community in ``assignments`` contracted to a vertex."""
        grouped = join_endpoints(self._links, assignments).groupBy(
            "src_community", "dst_community"
        )
        return _LouvainLevel(
            materialize_if_expensive(
                grouped.sum("weight").toDF("src", "dst", "weight")
            ),
            self._n_ends,
        )

    def _moved(self, members: DataFrame, links: RepeatedJoin, seed: int) -> DataFrame:
        """Return members after one local-moving pass, with the ``gain`` of each one's best move."""
        totals = members.groupBy("community").agg(F.sum("strength").alias("total"))
        with_totals = materialize_if_expensive(
            skew_join(members, totals, "community", passes=LOOP_PASSES), LOOP_PASSES
        )
        neighbors = links.join(
            with_totals.selectExpr("vertex_id AS dst", "community", "total")
        )
        common_cols = ["strength", "community", "total"]
        candidates = (
            neighbors.selectExpr(
                "src AS vertex_id", *common_cols, "weight", "false AS is_own"
            )
            .union(with_totals.selectExpr("vertex_id", *common_cols, "0L", "true"))
            .groupBy("vertex_id", *common_cols)
            .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
        )
        expected_weight = (
            F.expr("(total - if(is_own, strength, 0))")
            / self._n_ends
            * F.col("strength")
        )
        score = 2 * (F.col("weight") - expected_weight) / self._n_ends
        is_eligible = F.col("is_own") | (uniform(seed, "vertex_id") < _MOVE_FRACTION)
        sort_key = F.struct(is_eligible, score, "is_own", F.bitwise_not("community"))
        return candidates.groupBy("vertex_id", "strength").agg(
            F.max_by("community", sort_key).alias("community"),
            (F.max(score) - F.max(F.when(F.col("is_own"), score))).alias("gain"),
        )


def _relabel_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Map each member's community to its merged community in ``assignments``, if it has one."""
    joined = skew_join(
        members, assignments.toDF("community", "merged"), "community", "left"
    )
    return joined.selectExpr("vertex_id", "nvl(merged, community) AS community")
