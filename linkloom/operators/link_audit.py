"""Audit the links dropped by link resolution and the effect of title folding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.ranking import top_k_overall
from linkloom.core.reports import with_total
from linkloom.core.skew import skew_join
from linkloom.operators.links import (
    ARTICLE_LINK_FILTER,
    filter_article_links,
    key_by_title,
    resolve_links,
    resolve_redirects,
    select_pages,
)


def link_resolution_report(
    links: DataFrame, pages: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return ``(outcome, n_links, n_titles, n_unknown_source)``, counting each link once."""
    flagged_links = skew_join(
        links, pages.selectExpr("page_id AS src", "true AS known"), "src", "left"
    )
    title_counts = flagged_links.groupBy(
        F.col("target_title").alias("title"),
        F.expr(ARTICLE_LINK_FILTER).alias("between_articles"),
    ).agg(F.count("*").alias("n_links"), F.expr("count_if(known IS NULL) AS n_unknown"))

    page_outcome = (
        F.when(~F.col("is_redirect"), "direct")
        .when(F.col("target_id").isNull(), "broken_redirect")
        .when(F.col("target_is_redirect"), "double_redirect")
        .otherwise("via_redirect")
    )
    title_outcomes = (
        key_by_title(select_pages(pages), "title", "page_id", "is_redirect")
        .join(resolve_redirects(redirects, pages), "page_id", "left")
        .groupBy("title")
        .agg(F.min(page_outcome).alias("found"))
    )
    outcome = F.expr(
        "if(between_articles, coalesce(found, 'missing_title'), 'other_namespace')"
    )
    return (
        title_counts.join(title_outcomes, "title", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("n_links").alias("n_links"),
            F.count("*").alias("n_titles"),
            F.sum("n_unknown").alias("n_unknown_source"),
        )
    )


def find_wanted_articles(
    links: DataFrame, pages: DataFrame, top: int = 100
) -> DataFrame:
    """Return ``(pos, title, n_links)`` for the most linked titles with no article or redirect."""
    missing = _count_links_per_title(links).join(
        select_pages(pages), "title", "left_anti"
    )
    return top_k_overall(missing, [-F.col("n_links"), F.col("title")], top)


def find_folded_title_collisions(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(title_key, page_ids, n_links)`` for each folded title shared by multiple pages."""
    collisions = (
        key_by_title(select_pages(pages), "title", "page_id", fold=True)
        .groupBy("title")
        .agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))
        .filter("size(page_ids) > 1")
    )
    return collisions.join(
        _count_links_per_title(links, fold=True), "title", "left"
    ).selectExpr("title AS title_key", "page_ids", "coalesce(n_links, 0) AS n_links")


def compare_folded_edges(
    links: DataFrame, pages: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Compare edge counts under folded and exact title matching.

    Returns ``(src, dst, n_edges, n_exact)`` for each edge of the folded graph.
    """
    folded, exact = (
        resolve_links(links, pages, redirects, fold).select(
            "src", "dst", F.lit(fold).alias("fold")
        )
        for fold in (True, False)
    )
    return (
        folded.union(exact)
        .groupBy("src", "dst")
        .agg(
            F.count_if("fold").alias("n_edges"),
            F.count_if(~F.col("fold")).alias("n_exact"),
        )
        .filter("n_edges > 0")
    )


def find_hot_link_targets(links: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(target_title, est_links)`` for titles with at least ``1 / one_in`` of the links.

    A fixed-size frequent-items sketch yields at most ``2 * one_in`` candidates with no false
    negatives. A second scan counts only those candidates, so the titles are never shuffled.
    """
    titles = filter_article_links(links).select("target_title")
    candidates = titles.freqItems(["target_title"], support=1 / (2 * one_in)).select(
        F.explode("target_title_freqItems").alias("candidate")
    )
    counts = (
        titles.join(F.broadcast(candidates), F.expr("target_title = candidate"), "left")
        .groupBy(F.col("candidate").alias("target_title"))
        .agg(F.count("*").alias("est_links"))
    )
    return (
        with_total(counts, "est_links")
        .filter(
            F.col("target_title").isNotNull()
            & (F.col("est_links") * one_in >= F.col("total"))
        )
        .drop("total")
    )


def _count_links_per_title(links: DataFrame, fold: bool = False) -> DataFrame:
    titles = key_by_title(filter_article_links(links), "target_title", fold=fold)
    return titles.groupBy("title").agg(F.count("*").alias("n_links"))
