"""Structural queries on the graph loaded from the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.core.scratch import materialize
from linkloom.operators.graph import cleaning, components, degrees
from linkloom.operators.graph.neighborhoods import neighborhood_sizes
from linkloom.operators.graph.pagerank import pagerank
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.storage.sinks import write_pairs


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and out-rate of each vertex."""
    return degrees.vertex_degrees(Catalog(spark, data_dir).edges())


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree and out-rate quantiles, used to choose cleaning thresholds."""
    return degrees.degree_quantiles(Catalog(spark, data_dir).edges())


def approx_neighborhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within one to four hops of each vertex."""
    return neighborhood_sizes(Catalog(spark, data_dir).edges())


def clean_graph_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning iteration that removes each vertex, and write the remaining edges."""
    edges = materialize(Catalog(spark, data_dir).edges())
    vertices = cleaning.clean_to_fixpoint(edges)
    remaining_edges = cleaning.edges_between(
        edges, vertices.filter("removed_in IS NULL")
    )
    write_pairs(remaining_edges, new_output_path(spark, "edges"))
    return vertices


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component, which bounds its neighbourhood samples."""
    return components.connected_components(Catalog(spark, data_dir).edges())


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's strongly connected component."""
    return components.strong_components(Catalog(spark, data_dir).edges())


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each article, used to prioritize an editor's backlog."""
    return pagerank(Catalog(spark, data_dir).edges())


def cleaning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of the cleaned graph at several out-rate thresholds."""
    return cleaning.cleaning_threshold_sweep(Catalog(spark, data_dir).edges())
