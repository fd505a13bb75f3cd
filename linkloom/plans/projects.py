"""Queries on the WikiProject labels of the loaded wiki's articles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.scratch import materialize, materialize_with_metrics
from linkloom.operators import labeling, projects, sketches
from linkloom.operators.editors import drop_heavy_editors
from linkloom.operators.graph.cleaning import clean_graph
from linkloom.operators.links import select_pages
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.storage.sinks import write_pairs, write_table

log = logging.getLogger(__name__)


def article_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's project labels, derived from its talk page categories."""
    return Catalog(spark, data_dir).labels()


def labeled_clean_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned graph, and return its vertices with titles, degrees and labels."""
    catalog = Catalog(spark, data_dir)
    graph = clean_graph(materialize(catalog.article_edges()))
    write_pairs(graph.edges, new_output_path(spark, "edges"))
    vertices = projects.describe_vertices(
        graph, catalog.table("wiki_pages"), catalog.labels()
    )
    return write_table(vertices, new_output_path(spark, "vertices"))


def project_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links within and between projects, to check whether labels agree with the graph."""
    catalog = Catalog(spark, data_dir)
    return projects.project_link_matrix(
        catalog.article_edges(), materialize(catalog.labels())
    )


def editor_project_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's top 3 projects by number of articles edited."""
    catalog = Catalog(spark, data_dir)
    interactions = materialize(
        catalog.qualifying_revisions().select("user_id", "page_id").distinct()
    )
    return projects.editor_project_affinity(
        drop_heavy_editors(interactions), catalog.labels()
    )


def approx_project_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's distinct editors per year and overall, from stored sketches."""
    catalog = Catalog(spark, data_dir)
    editor_sketches = sketches.summarize_project_editors(
        catalog.qualifying_revisions(), catalog.labels()
    )
    return sketches.estimate_project_editors(
        write_table(editor_sketches, new_output_path(spark, "summaries"))
    )


def propagate_project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a project to each reachable unlabelled vertex by label propagation."""
    catalog = Catalog(spark, data_dir)
    return labeling.propagate_labels(catalog.article_edges(), catalog.labels())


def project_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a project from link features for each article outside the training set.

    Labels of articles whose id is divisible by five are held out for evaluation.
    """
    catalog = Catalog(spark, data_dir)
    articles = select_pages(catalog.table("wiki_pages"), is_redirect=False).select(
        "page_id"
    )
    evaluated_predictions = labeling.predict_and_evaluate(
        articles,
        catalog.article_edges(),
        catalog.labels(),
        held_back=F.col("page_id") % 5 == 0,
    )
    predictions, metrics = materialize_with_metrics(
        evaluated_predictions, share=F.avg(F.col("correct").cast("int"))
    )
    log.info("share of correct predictions on held-back labels: %s", metrics["share"])
    return predictions
