"""Resolve chains, in which each vertex has one successor, to their terminal vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import LoopState
from linkloom.core.skew import skew_join


def resolve_chains(first_hops: DataFrame) -> DataFrame:
    """Return ``(vertex_id, reached, is_open, hops, lowest)`` for the end of each vertex's chain.

    ``first_hops`` holds ``(vertex_id, reached, is_open)``; a chain is open if it continues from the
    row for ``reached``. Chains that are still open in the result lead into a cycle. ``lowest`` is
    the minimum id along the path and is the same for all members of a cycle.

    Uses pointer jumping: each iteration extends an open chain by the chain of its ``reached``
    vertex, doubling its length. A chain of n hops therefore takes about log2(n) iterations.
    """
    state = LoopState(
        first_hops.selectExpr(
            "vertex_id",
            "reached",
            "is_open",
            "1L AS hops",
            "vertex_id AS lowest",
            "true AS moved",
        ),
        any_open=F.max("is_open"),
        any_progress=F.max("moved"),
    )
    while all(state.measured.values()):
        successors = state.rows.selectExpr("vertex_id AS reached", "struct(*) AS next")
        extended = skew_join(
            state.rows.filter("is_open"), successors, "reached"
        ).selectExpr(
            "vertex_id",
            "next.reached",
            "next.is_open",
            "hops + next.hops",
            "least(lowest, next.lowest)",
            "NOT next.is_open OR next.lowest < lowest",
        )
        resolved = state.rows.filter("NOT is_open").withColumn("moved", F.lit(False))
        state.advance(resolved.union(extended).hint("rebalance", "vertex_id"))
    return state.rows.drop("moved")
