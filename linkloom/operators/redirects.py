"""Redirect auditing, multi-hop chain resolution, and the redirect-free article graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.skew import HotKeys, skew_join
from linkloom.operators.graph.chains import resolve_chains
from linkloom.operators.links import (
    key_by_title,
    look_up_links,
    resolve_redirects,
    select_pages,
)


def audit_redirects(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``(page_id, status, target_id)`` for each page either table marks as a redirect."""
    targets = (
        pages.filter("title != ''")
        .groupBy(F.col("ns").alias("target_ns"), F.col("title").alias("target_title"))
        .agg(
            F.min("page_id").alias("target_id"),
            F.min_by("is_redirect", "page_id").alias("target_is_redirect"),
        )
    )
    redirects_with_targets = skew_join(
        redirects, targets, ["target_ns", "target_title"], "left"
    )
    status = (
        F.when(F.col("is_redirect").isNull(), "unknown_page")
        .when(~F.col("is_redirect"), "not_flagged")
        .when(F.col("target_ns").isNull(), "no_row")
        .when(F.col("target_id").isNull(), "missing_target")
        .when(F.col("target_id") == F.col("page_id"), "self")
        .when(F.col("target_ns") != F.col("ns"), "cross_namespace")
        .when(F.col("target_is_redirect"), "double")
        .otherwise("ok")
    )
    return (
        redirects_with_targets.join(pages, "page_id", "full")
        .filter("is_redirect OR target_ns IS NOT NULL")
        .select("page_id", status.alias("status"), "target_id")
    )


def resolve_redirect_chains(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Follow each article redirect to its final target.

    Returns ``(page_id, status, final_id, hops)``, where ``status`` is resolved, broken or loop.
    """
    targets = (
        resolve_redirects(redirects, pages)
        .groupBy("page_id")
        .agg(
            F.min("target_id").alias("reached"),
            F.min_by("target_is_redirect", "target_id").alias("goes_on"),
        )
    )
    chains = resolve_chains(
        select_pages(pages, is_redirect=True)
        .join(targets, "page_id", "left")
        .selectExpr("page_id AS vertex_id", "reached", "goes_on IS true AS is_open")
    )
    error_status = F.expr(
        "CASE WHEN is_open THEN 'loop' WHEN reached IS NULL THEN 'broken' END"
    )
    return chains.select(
        F.col("vertex_id").alias("page_id"),
        F.coalesce(error_status, F.lit("resolved")).alias("status"),
        F.when(error_status.isNull(), F.col("reached")).alias("final_id"),
        F.when(error_status.isNull(), F.col("hops").cast("int")).alias("hops"),
    )


def build_canonical_article_graph(
    links: DataFrame, pages: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return ``(src, dst, n_links)`` between non-redirect articles, fully resolving redirects."""
    canonical_pages = (
        key_by_title(select_pages(pages), "title", "page_id", "is_redirect")
        .join(resolve_redirect_chains(pages, redirects), "page_id", "left")
        .selectExpr(
            "title", "if(is_redirect, final_id, page_id) AS page_id", "is_redirect"
        )
        .filter("page_id IS NOT NULL")
    )
    edges = (
        look_up_links(links, canonical_pages)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_links"))
    )
    articles = select_pages(pages, is_redirect=False).selectExpr("page_id AS src")
    return HotKeys(links, "src").join(edges, articles, "left_semi")
