"""Connected and strongly connected components, in few iterations even on very long paths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import LoopState, materialize
from linkloom.core.skew import (
    LOOP_PASSES,
    RepeatedJoin,
    materialize_if_expensive,
    skew_join,
)
from linkloom.functions.draws import DEFAULT_SEED, seeded_hash
from linkloom.operators.graph.chains import resolve_chains
from linkloom.operators.graph.degrees import (
    join_endpoints,
    to_undirected_edges,
    extract_vertices,
)

_POINTERS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex_id, component_id, component_size)``, ignoring edge direction.

    Uses randomized contraction. Each vertex points to the minimum-hash vertex among itself and its
    neighbours. Each iteration follows a few pointers and merges vertices with the same target. The
    graph shrinks by a large factor each time, so there are few iterations and the first dominates.
    """
    edges = materialize_if_expensive(edges)
    label_maps: list[DataFrame] = []
    remaining = LoopState(to_undirected_edges(edges), n=F.count("*"))
    while remaining.measured["n"]:
        pairs = remaining.rows
        src_has_min_hash = seeded_hash(DEFAULT_SEED, "src") < seeded_hash(
            DEFAULT_SEED, "dst"
        )
        candidates = pairs.select(
            F.explode(F.array("src", "dst")).alias("vertex_id"),
            F.when(src_has_min_hash, F.col("src"))
            .otherwise(F.col("dst"))
            .alias("label"),
        )
        pointers = materialize(
            candidates.groupBy("vertex_id").agg(_min_label_by_hash(DEFAULT_SEED))
        )
        label_maps.append(
            materialize(reduce(_compose_label_maps, [pointers] * _POINTERS_PER_PASS))
        )
        contracted = join_endpoints(pairs, label_maps[-1]).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        remaining.advance(to_undirected_edges(contracted))
    # Compose in reverse iteration order so that every join except the final one stays small.
    return _assign_component_ids(
        edges, [reduce(_compose_label_maps, reversed(label_maps))] if label_maps else []
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex_id, component_id, component_size)`` for strongly connected components.

    Long paths consist mostly of pass-through vertices, with in-degree and out-degree 1. A chain of
    them lies on a cycle entirely or not at all, so it is contracted to its last vertex first.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    links = edges.filter("src != dst")
    chains = resolve_chains(_find_pass_through_hops(links))
    cycles = chains.filter("is_open").selectExpr("vertex_id", "lowest AS label")
    representatives = chains.selectExpr(
        "vertex_id", "if(is_open, lowest, reached) AS label"
    )
    contracted = join_endpoints(links, representatives, "left").selectExpr(
        "coalesce(src_label, src) AS src", "coalesce(dst_label, dst) AS dst"
    )
    scc_labels = reduce(
        DataFrame.union, _label_cycle_vertices(contracted.filter("src != dst")), cycles
    )
    chain_labels = skew_join(
        representatives, scc_labels.toDF("label", "final"), "label"
    )
    return _assign_component_ids(
        edges, [scc_labels, chain_labels.select("vertex_id", "final")]
    )


def _find_pass_through_hops(links: DataFrame) -> DataFrame:
    """Map each pass-through vertex to the next one in its chain, or to itself if it is the last."""
    pass_through = materialize(
        links.selectExpr("stack(2, src, dst, dst, NULL) AS (vertex_id, next)")
        .groupBy("vertex_id")
        .agg(
            F.max("next").alias("next"),
            F.expr("count(*) = 2 AND count(next) = 1 AS is_passage"),
        )
        .filter("is_passage")
    )
    successors = pass_through.selectExpr("vertex_id AS next", "true AS goes_on")
    return skew_join(pass_through, successors, "next", "left").selectExpr(
        "vertex_id",
        "if(goes_on, next, vertex_id) AS reached",
        "goes_on IS true AS is_open",
    )


def _label_cycle_vertices(links: DataFrame) -> Iterator[DataFrame]:
    """Yield ``(vertex_id, label)`` DataFrames that together cover every vertex on a cycle.

    Each vertex is labelled with its minimum-hash ancestor and its minimum-hash descendant. If the
    two match, its component is resolved. Members of a component always share both labels, so edges
    between vertices with different labels are dropped, and all remaining subgraphs are searched
    together in the next iteration.
    """
    remaining = LoopState(links, n=F.count("*"))
    for seed in count():
        if not remaining.measured["n"]:
            return
        labels = materialize(_propagate_min_labels(remaining.rows, seed))
        yield labels.filter("above = below").selectExpr("vertex_id", "above AS label")
        unresolved = join_endpoints(remaining.rows, labels.filter("above != below"))
        same_label_edges = unresolved.filter(
            "src_above = dst_above AND src_below = dst_below"
        )
        remaining.advance(same_label_edges.select("src", "dst"))


def _min_label_by_hash(seed: int) -> Column:
    return F.min_by("label", seeded_hash(seed, "label")).alias("label")


def _compose_label_maps(second: DataFrame, first: DataFrame) -> DataFrame:
    """Compose two ``(vertex_id, label)`` mappings, applying ``first`` and then ``second``."""
    joined = skew_join(first, second.toDF("label", "final"), "label", "left")
    return joined.selectExpr("vertex_id", "coalesce(final, label) AS label")


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(vertex_id, above, below)``: each vertex's minimum-hash ancestor and descendant.

    Labels propagate forward and backward at the same time. Each vertex also receives messages from
    the vertex its label refers to (pointer jumping), so long paths converge in logarithmic time.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, sender, vertex_id)"
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        min_labels = messages.groupBy("forward", "vertex_id").agg(
            _min_label_by_hash(seed), F.max("held").alias("held")
        )
        return min_labels.selectExpr(
            "forward", "vertex_id", "label", "NOT label <=> held AS is_new"
        )

    initial = bidirectional_edges.selectExpr(
        "forward", "vertex_id", "sender AS label", "bigint(NULL) AS held"
    )
    state = LoopState(aggregate_messages(initial), any_new=F.max("is_new"))
    with RepeatedJoin(bidirectional_edges, ["forward", "sender"]) as neighbors:
        while state.measured["any_new"]:
            senders = state.rows.withColumnRenamed("vertex_id", "sender")
            shortcuts = state.rows.selectExpr("forward", "label AS sender", "vertex_id")
            from_neighbors = neighbors.join(senders.filter("is_new"))
            from_labels = skew_join(
                shortcuts, senders, ["forward", "sender"], passes=LOOP_PASSES
            )
            received = from_neighbors.union(from_labels)
            current = state.rows.withColumn("held", F.col("label"))
            state.advance(
                aggregate_messages(
                    current.unionByName(received, allowMissingColumns=True)
                )
            )
    return state.rows.groupBy("vertex_id").agg(
        F.expr("max(label) FILTER (WHERE forward) AS above"),
        F.expr("max(label) FILTER (WHERE NOT forward) AS below"),
    )


def _assign_component_ids(edges: DataFrame, label_maps: list[DataFrame]) -> DataFrame:
    """Use each label's minimum vertex id as the component id. Unlabelled ones are singletons."""
    all_vertices = extract_vertices(edges).withColumn("label", F.lit(None).cast("long"))
    members = materialize(
        reduce(DataFrame.union, label_maps, all_vertices)
        .groupBy("vertex_id")
        .agg(F.coalesce(F.max("label"), "vertex_id").alias("label"))
    )
    components = members.groupBy("label").agg(
        F.min("vertex_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(members, components, "label").drop("label")
