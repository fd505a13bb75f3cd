"""Graph size and degrees. Parallel edges all count, and a self-loop adds one to both degrees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.skew import HotKeys, materialize_if_expensive


class Graph(NamedTuple):
    """A graph's vertices and edges. Vertices may be isolated."""

    vertices: DataFrame
    edges: DataFrame


def out_rate() -> Column:
    """Return out-degree divided by in-degree, rounded down, or 0 if the in-degree is 0."""
    return F.expr("if(in_degree > 0, out_degree div in_degree, 0)")


def extract_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``vertex_id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()


def count_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_edges)`` for each distinct edge."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops."""
    return edges.filter("src != dst").select("src", "dst").distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges without self-loops, with the lower id as ``src``."""
    return simple_edges(
        edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges without self-loops, each in both directions."""
    return to_undirected_edges(edges).selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )


def join_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``vertices`` to both endpoints, prefixing non-key columns with ``src_`` and ``dst_``."""
    joined = edges = materialize_if_expensive(edges)
    for endpoint in ("src", "dst"):
        names = [
            endpoint if name == "vertex_id" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        joined = HotKeys(edges, endpoint).join(joined, vertices.toDF(*names), how)
    return joined.select(
        *edges.columns, *(c for c in joined.columns if c not in edges.columns)
    )


def graph_size(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return one row of ``(n_vertices, n_edges)``. Pass ``vertices`` to count isolated ones too."""
    if vertices is None:
        counts = vertex_degrees(edges).selectExpr(
            "1 AS vertices", "out_degree AS edges"
        )
    else:
        counts = vertices.selectExpr("1 AS vertices", "0L AS edges").union(
            edges.selectExpr("0 AS vertices", "1L AS edges")
        )
    return counts.selectExpr(
        "coalesce(sum(vertices), 0) AS n_vertices", "coalesce(sum(edges), 0) AS n_edges"
    )


def vertex_degrees(edges: DataFrame, weight: str = "1L") -> DataFrame:
    """Return ``(vertex_id, in_degree, out_degree, out_rate)``; a row counts as ``weight`` edges."""
    endpoints = edges.selectExpr(
        f"{weight} AS n", "posexplode(array(src, dst)) AS (side, vertex_id)"
    )
    return (
        endpoints.groupBy("vertex_id")
        .agg(
            F.expr("sum(n * side) AS in_degree"),
            F.expr("sum(n * (1 - side)) AS out_degree"),
        )
        .withColumn("out_rate", out_rate())
    )


def out_rate_histogram(edges: DataFrame, top: int = 100) -> DataFrame:
    """Return ``(out_rate, n_vertices)`` for the ``top`` highest rates, typical of list pages."""
    histogram = (
        vertex_degrees(edges).groupBy("out_rate").agg(F.count("*").alias("n_vertices"))
    )
    return histogram.orderBy(F.desc("out_rate")).limit(top)


def degree_quantiles(
    edges: DataFrame,
    per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(measure, per_mille, value)``, with relative rank error up to ``1 / accuracy``."""
    probabilities = [point / 1000 for point in per_mille]
    measures = ["in_degree", "out_degree", "out_rate"]
    summary = vertex_degrees(edges).agg(
        *(
            F.percentile_approx(name, probabilities, accuracy).alias(name)
            for name in measures
        )
    )
    return (
        summary.unpivot([], measures, "measure", "values")
        .select("measure", F.posexplode("values").alias("index", "value"))
        .select(
            "measure",
            F.get(F.lit(list(per_mille)), "index").alias("per_mille"),
            "value",
        )
    )
