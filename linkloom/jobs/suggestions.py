"""Generate article suggestions for each editor from a single wiki's raw dumps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.reports import log_table
from linkloom.core.scratch import materialize
from linkloom.core.session import run_concurrently
from linkloom.core.skew import skew_join
from linkloom.jobs.article_graph import build_article_graph
from linkloom.jobs.editor_histories import histories_from_xml
from linkloom.operators.graph.cleaning import clean_graph
from linkloom.operators.graph.degrees import Graph
from linkloom.operators.links import select_pages
from linkloom.operators.recommend.embeddings import (
    embedding_recommendations,
    graph_embeddings,
)
from linkloom.operators.recommend.interactions import to_interactions
from linkloom.schemas import EDGES
from linkloom.sources.histories import read_histories
from linkloom.sources.lines import Source
from linkloom.sources.sql_dump import read_pages
from linkloom.storage.sinks import write_table
from linkloom.storage.stages import run_versioned_stage
from linkloom.storage.tables import StoredTable

_SUGGESTIONS_SCHEMA = (
    "user_id bigint, pos int, page_id bigint, title string, source string"
)


def suggest_articles(
    spark: SparkSession,
    *,
    pages: Source,
    redirects: Source,
    pagelinks: Source,
    history: Source,
    output: str,
) -> DataFrame:
    """Write and return 100 suggested articles per editor, excluding those they already edited.

    ``source`` is "graph" when suggestions are ranked by mean cosine similarity to the graph
    embeddings of the editor's articles, and "popular" when none of those articles has an embedding.
    A rerun overwrites the table and recomputes only incomplete stages or those whose input changed.
    """
    dumps = {"pages": pages, "redirects": redirects, "pagelinks": pagelinks}
    files.require_inputs(spark, **dumps, history=history)

    def stage(name: str, job: Callable, **inputs: Source) -> str:
        return run_versioned_stage(spark, job, files.join_path(output, name), inputs)

    def train_model() -> str:
        return stage(
            "model",
            _train_embeddings,
            edges=stage("edges", build_article_graph, **dumps),
        )

    model_path, editors_path = run_concurrently(
        spark,
        [train_model, lambda: stage("editors", histories_from_xml, source=history)],
    )
    histories = read_histories(spark, files.join_path(editors_path, "histories")).rows
    articles = select_pages(read_pages(spark, pages).rows, is_redirect=False)
    titles = materialize(articles.groupBy("page_id").agg(F.min("title").alias("title")))
    recommendations = embedding_recommendations(
        spark.read.parquet(files.join_path(model_path, "vectors")),
        materialize(to_interactions(histories)),
        offered=titles,
    )
    table = get_suggestions_table(spark, output)
    # Drop scores first: the join may materialize its input, and they outweigh all other columns.
    source_expr = "if(score IS NULL, 'popular', 'graph') AS source"
    suggestions = recommendations.selectExpr("user_id", "pos", "page_id", source_expr)
    table.replace(skew_join(suggestions, titles, "page_id"))
    log_table(
        "editors per source", table.read().filter("pos = 1").groupBy("source").count()
    )
    return table.read()


def get_suggestions_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ``(user_id, pos, page_id, title, source)`` table from :func:`suggest_articles`."""
    return StoredTable(
        spark, files.join_path(output, "suggestions"), _SUGGESTIONS_SCHEMA
    )


def _train_embeddings(spark: SparkSession, *, edges: str, output: str) -> None:
    vertices, cleaned_edges = clean_graph(
        materialize(spark.read.csv(edges, EDGES, sep="\t"))
    )
    graph = Graph(vertices, materialize(cleaned_edges))
    write_table(graph_embeddings(graph), files.join_path(output, "vectors"))
