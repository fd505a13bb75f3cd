"""PageRank: the fraction of time a random surfer following links spends on each article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import LoopState, materialize
from linkloom.core.skew import RepeatedJoin, skew_join
from linkloom.operators.graph.degrees import count_edges, vertex_degrees

# Number of propagation steps run as a single query between checkpoints.
_STEPS_PER_PASS = 9


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(vertex_id, score)``, with each score's relative error at most ``tolerance``.

    The surfer follows an outgoing edge with probability ``damping``. Otherwise, and always at a
    dangling vertex, they teleport to a random vertex. Scores are thus proportional to the expected
    visits of one walk per start vertex ending at its first teleport, which are summed iteratively.

    Convergence criterion: if a pass adds at most ``tolerance`` times the first pass's visits to
    every vertex, all later passes combined add at most that fraction of the vertex's exact total.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    edge_counts = materialize(count_edges(edges))
    degrees = materialize(
        vertex_degrees(edge_counts, "n_edges").selectExpr(
            "vertex_id AS src", "out_degree"
        )
    )
    probability = (F.col("n_edges") * damping / F.col("out_degree")).alias("chance")
    weighted_edges = skew_join(edge_counts, degrees, "src").select(
        "src", "dst", probability
    )
    # Zero-probability self-loops keep vertices with no incoming edges in the result.
    self_loops = degrees.selectExpr("src", "src", "0D")

    with RepeatedJoin(
        materialize(weighted_edges.union(self_loops)), "src"
    ) as transitions:
        first_pass = _propagate_visits(
            transitions, degrees.selectExpr("src", "1D AS visits"), _STEPS_PER_PASS - 1
        )
        state = LoopState(
            first_pass.selectExpr("src", "visits", "visits AS first", "visits AS gain"),
            growth=F.max(F.col("gain") / F.col("first")),
            total=F.sum("visits"),
        )
        while (state.measured["growth"] or 0) > tolerance / (1 + tolerance):
            previous = state.rows.selectExpr("src", "first", "visits AS earlier")
            state.advance(
                _propagate_visits(transitions, state.rows, _STEPS_PER_PASS)
                .join(previous, "src")
                .selectExpr("src", "visits", "first", "visits - earlier AS gain")
            )
    score = F.col("visits") / (state.measured["total"] or 1.0)
    return state.rows.select(F.col("src").alias("vertex_id"), score.alias("score"))


def _propagate_visits(
    transitions: RepeatedJoin, visits: DataFrame, n_steps: int
) -> DataFrame:
    """Return ``(src, visits)`` after ``n_steps`` more propagation steps."""
    target = F.expr("dst AS src")
    updated_visits = F.expr("1 + sum(visits * chance) AS visits")
    for _ in range(n_steps):
        visits = transitions.join_in_place(visits).groupBy(target).agg(updated_visits)
    return visits
