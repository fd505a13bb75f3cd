"""Label articles with WikiProjects, based on the categories of their talk pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.ranking import top_k_per_group
from linkloom.core.skew import materialize_if_expensive, skew_join
from linkloom.operators.graph.degrees import Graph, vertex_degrees
from linkloom.operators.links import key_by_title, select_pages
from linkloom.schemas import TALK_NS

# Prefix and suffix that identify a project category name.
PROJECT_PREFIX = "WikiProject"
PROJECT_SUFFIX = "articles"


def is_project_category(
    prefix: str = PROJECT_PREFIX, suffix: str = PROJECT_SUFFIX
) -> Column:
    """Return a case-sensitive predicate for whether ``category`` is a project category."""
    return F.col("category").startswith(prefix) & F.col("category").endswith(suffix)


def filter_project_categories(
    category_links: DataFrame,
    prefix: str = PROJECT_PREFIX,
    suffix: str = PROJECT_SUFFIX,
) -> DataFrame:
    """Return the category links that point to a project category."""
    return category_links.filter(is_project_category(prefix, suffix))


def article_projects(
    pages: DataFrame, category_links: DataFrame, fold: bool = False
) -> DataFrame:
    """Return ``(page_id, category)`` for the projects on each article's or redirect's talk page."""
    articles = key_by_title(select_pages(pages), "title", "page_id", fold=fold)
    talk_pages = key_by_title(
        select_pages(pages, TALK_NS), "title", "page_id AS talk_id", fold=fold
    )
    project_links = filter_project_categories(category_links).withColumnRenamed(
        "page_id", "talk_id"
    )
    articles_with_talk = skew_join(articles, talk_pages, "title")
    return skew_join(project_links, articles_with_talk, "talk_id").select(
        "page_id", "category"
    )


def collect_label_lists(labels: DataFrame) -> DataFrame:
    """Return ``(page_id, labels)`` with each page's distinct projects as a sorted array.

    The array size is bounded by the number of projects.
    """
    return labels.groupBy("page_id").agg(
        F.sort_array(F.collect_set("category")).alias("labels")
    )


def describe_vertices(graph: Graph, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(page_id, title, in_degree, out_degree, labels)`` per vertex of a cleaned graph."""
    return (
        graph.vertices.select("vertex_id")
        .join(vertex_degrees(graph.edges), "vertex_id", "left")
        .withColumnRenamed("vertex_id", "page_id")
        .join(pages, "page_id", "left")
        .join(collect_label_lists(labels), "page_id", "left")
        .selectExpr(
            "page_id",
            "title",
            "coalesce(in_degree, 0) AS in_degree",
            "coalesce(out_degree, 0) AS out_degree",
            "coalesce(labels, array()) AS labels",
        )
    )


def project_link_matrix(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the links between projects as ``(src_category, dst_category, n_edges, share)``.

    Edges are pre-aggregated by source project and target page before joining the target labels,
    which reduces a hub page to one row per project.
    """
    src_labels = labels.selectExpr("page_id AS src", "category AS src_category")
    dst_labels = labels.selectExpr("page_id AS dst", "category AS dst_category")
    inbound_counts = (
        skew_join(edges, src_labels, "src").groupBy("src_category", "dst").count()
    )
    matrix = (
        inbound_counts.join(dst_labels, "dst")
        .groupBy("src_category", "dst_category")
        .agg(F.sum("count").alias("n_edges"))
    )
    outbound_total = F.sum("n_edges").over(Window.partitionBy("src_category"))
    return matrix.withColumn("share", F.col("n_edges") / outbound_total)


def editor_project_affinity(
    interactions: DataFrame, labels: DataFrame, top: int = 3
) -> DataFrame:
    """Return ``(user_id, pos, category, n_pages, share)`` for each editor's top projects.

    ``share`` is relative to all of the editor's pages in ``interactions``, labelled or not.
    """
    interactions = materialize_if_expensive(interactions.select("user_id", "page_id"))
    project_counts = (
        skew_join(interactions, labels, "page_id")
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("n_pages"))
    )
    return (
        top_k_per_group(project_counts, "user_id", [F.desc("n_pages"), "category"], top)
        .join(interactions.groupBy("user_id").count(), "user_id")
        .selectExpr("user_id", "pos", "category", "n_pages", "n_pages / count AS share")
    )
