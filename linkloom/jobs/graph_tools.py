"""Edge list jobs: counting, cleaning, degree analysis, sampling and community detection."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.reports import log_table, preview
from linkloom.core.scratch import materialize, new_scratch_path
from linkloom.functions.draws import DEFAULT_SEED
from linkloom.jobs.intake import JobInputs, summarize_input
from linkloom.operators.graph.cleaning import MAX_OUT_RATE, clean_graph
from linkloom.operators.graph.communities import (
    MIN_GAIN,
    summarize_communities,
    find_communities,
)
from linkloom.operators.graph.degrees import Graph, graph_size, out_rate_histogram
from linkloom.operators.graph.neighborhoods import HOPS, N_SAMPLES, sample_neighborhoods
from linkloom.schemas import EDGES
from linkloom.sources.edge_list import read_edge_list
from linkloom.sources.lines import Source
from linkloom.storage.compact_graph import CompactGraph
from linkloom.storage.sinks import write_pairs, write_table

log = logging.getLogger(__name__)


class CleanedGraph(NamedTuple):
    """Cleaned ``(src, dst)`` edges. ``n_vertices`` includes retained vertices left isolated."""

    edges: DataFrame
    n_vertices: int
    n_edges: int


class Communities(NamedTuple):
    """``(vertex_id, community, n_members)`` for each retained vertex, and the modularity score."""

    members: DataFrame
    n_communities: int
    modularity: float


def count_graph(
    spark: SparkSession, *, edges: Source, rejects: str | None = None
) -> DataFrame:
    """Count the vertices and edges of an edge list.

    The number of malformed lines is logged, and the lines are written to ``rejects`` if given.
    """
    files.require_inputs(spark, edges=edges)
    return summarize_input("edges", read_edge_list(spark, edges), graph_size, rejects)


def analyze_graph(
    spark: SparkSession, *, edges: Source, rejects: str | None = None
) -> DataFrame:
    """Return a histogram of the highest vertex out-rates, to help choose a cleaning threshold."""
    files.require_inputs(spark, edges=edges)
    return summarize_input(
        "edges", read_edge_list(spark, edges), out_rate_histogram, rejects
    )


def clean_edge_list(
    spark: SparkSession,
    *,
    edges: Source,
    output: str | None = None,
    max_rate: int = MAX_OUT_RATE,
) -> CleanedGraph:
    """Remove orphan, dead-end and list-like pages, and write the result to ``output`` if given."""
    if output is not None:
        files.require_new_outputs(spark, output=output)
    inputs = _load_inputs(spark, edges)
    vertices_df, edges_df = clean_graph(inputs["edges"], max_rate)
    if output is None:
        n_vertices, n_edges = graph_size(edges_df, vertices_df).first()
    else:
        n_vertices = vertices_df.count()
        n_edges = write_pairs(edges_df, output)
        inputs.quarantine(output)
        edges_df = spark.read.csv(output, EDGES, sep="\t")
    log.info("%d vertices and %d edges kept", n_vertices, n_edges)
    return CleanedGraph(edges_df, n_vertices, n_edges)


def compact_graph(
    spark: SparkSession, *, edges: Source, output: str, max_rate: int = MAX_OUT_RATE
) -> CompactGraph:
    """Save the cleaned graph with contiguous vertex ids, so it loads quickly for training."""
    files.require_new_outputs(spark, output=output)
    inputs = _load_inputs(spark, edges)
    saved_graph = CompactGraph.save(clean_graph(inputs["edges"], max_rate), output)
    inputs.quarantine(output)
    return saved_graph


def sample_graph(
    spark: SparkSession,
    *,
    edges: Source,
    output: str | None = None,
    n_samples: int = N_SAMPLES,
    hops: int = HOPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each vertex's neighborhood, write the samples as Parquet and log a preview."""
    output = output or new_scratch_path(spark, "samples")
    files.require_new_outputs(spark, output=output)
    inputs = _load_inputs(spark, edges)
    samples_df = write_table(
        sample_neighborhoods(inputs["edges"], n_samples, hops, seed), output
    )
    inputs.quarantine(output)
    preview_ids_df = preview(samples_df.filter("slot = 0").select("vertex_id"))
    neighborhoods_df = (
        samples_df.join(F.broadcast(preview_ids_df), "vertex_id")
        .groupBy("vertex_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, sampled_id))).sampled_id AS sampled_ids"
            )
        )
    )
    log_table("sampled neighbourhoods", neighborhoods_df)
    return samples_df


def group_articles(
    spark: SparkSession,
    *,
    edges: Source,
    output: str,
    max_rate: int = MAX_OUT_RATE,
    min_gain: float = MIN_GAIN,
    seed: int = DEFAULT_SEED,
) -> Communities:
    """Detect communities in the cleaned graph and write each article's community as Parquet."""
    files.require_new_outputs(spark, output=output)
    inputs = _load_inputs(spark, edges)
    vertices_df, edges_df = clean_graph(inputs["edges"], max_rate)
    graph = Graph(vertices_df, materialize(edges_df))
    members_df = write_table(find_communities(graph, min_gain, seed), output)
    inputs.quarantine(output)
    result = Communities(
        members_df, *summarize_communities(graph.edges, members_df).first()
    )
    log.info(
        "%d communities with a modularity of %.4f",
        result.n_communities,
        result.modularity,
    )
    return result


def _load_inputs(spark: SparkSession, edges: Source) -> JobInputs:
    files.require_inputs(spark, edges=edges)
    return JobInputs(edges=read_edge_list(spark, edges))
