"""Queries on the loaded wiki's links and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.core.scratch import materialize
from linkloom.operators import link_audit, links, redirects
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.storage.sinks import write_pairs


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each resolvable article title, including redirect titles, to a page id."""
    catalog = Catalog(spark, data_dir)
    return links.build_title_index(
        catalog.table("wiki_pages"), catalog.table("page_redirects")
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect row to its target in the article namespace, following one hop."""
    catalog = Catalog(spark, data_dir)
    return links.resolve_redirects(
        catalog.table("page_redirects"), catalog.table("wiki_pages")
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article graph by resolving links to page ids, flagging those via a redirect."""
    return links.resolve_links(*Catalog(spark, data_dir).link_tables())


def resolve_links_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare edge counts from punctuation-insensitive and exact title matching."""
    return link_audit.compare_folded_edges(*Catalog(spark, data_dir).link_tables())


def link_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links by resolution outcome: direct, via a redirect, or the reason for failure."""
    return link_audit.link_resolution_report(*Catalog(spark, data_dir).link_tables())


def wanted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most linked titles that have no page, as a backlog for editors."""
    catalog = Catalog(spark, data_dir)
    return link_audit.find_wanted_articles(
        catalog.table("page_links"), catalog.table("wiki_pages")
    )


def folded_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose titles collide after punctuation folding, and count the ambiguous links."""
    catalog = Catalog(spark, data_dir)
    return link_audit.find_folded_title_collisions(
        catalog.table("page_links"), catalog.table("wiki_pages")
    )


def approx_hot_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that receive at least 0.1% of all article links, using bounded memory."""
    return link_audit.find_hot_link_targets(
        Catalog(spark, data_dir).table("page_links")
    )


def redirect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each redirect a status, to reconcile the page and redirect dumps before a build."""
    catalog = Catalog(spark, data_dir)
    return redirects.audit_redirects(
        catalog.table("wiki_pages"), catalog.table("page_redirects")
    )


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each article redirect to its final target, flagging loops and broken chains."""
    catalog = Catalog(spark, data_dir)
    return redirects.resolve_redirect_chains(
        catalog.table("wiki_pages"), catalog.table("page_redirects")
    )


def canonical_article_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of links between non-redirect articles, and write it as an edge list."""
    edges = materialize(
        redirects.build_canonical_article_graph(*Catalog(spark, data_dir).link_tables())
    )
    write_pairs(edges.select("src", "dst"), new_output_path(spark, "edges"))
    return edges
