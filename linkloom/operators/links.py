"""Resolve title-based links to edges between page ids.

Titles match exactly unless ``fold`` is set, and empty titles never match. Folding ignores
apostrophes, parentheses and commas, as older graph builds did; it merges some distinct articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.skew import skew_join
from linkloom.functions.titles import title_join_key
from linkloom.schemas import ARTICLE_NS

ARTICLE_LINK_FILTER = f"src_ns = {ARTICLE_NS} AND target_ns = {ARTICLE_NS}"


def select_pages(
    pages: DataFrame, ns: int = ARTICLE_NS, is_redirect: bool | None = None
) -> DataFrame:
    """Return the pages in namespace ``ns``, optionally filtered by ``is_redirect``."""
    selected = pages.filter(F.col("ns") == ns)
    return (
        selected
        if is_redirect is None
        else selected.filter(F.col("is_redirect") == is_redirect)
    )


def filter_article_links(links: DataFrame) -> DataFrame:
    """Return the links whose source and target are both in the article namespace."""
    return links.filter(ARTICLE_LINK_FILTER)


def key_by_title(
    df: DataFrame, title_col: str, *exprs: str, fold: bool = False
) -> DataFrame:
    """Select the join key of ``title_col`` as ``title``, plus the SQL expressions ``exprs``.

    Rows with a null or empty key are dropped.
    """
    keyed = df.select(
        title_join_key(title_col, fold).alias("title"), *map(F.expr, exprs)
    )
    return keyed.filter("title != ''")


def resolve_redirects(
    redirects: DataFrame, pages: DataFrame, fold: bool = False
) -> DataFrame:
    """Return ``(page_id, target_id, target_is_redirect)`` for redirects to an existing article.

    Only one hop is resolved, so the target may be another redirect.
    """
    article_redirects = key_by_title(
        redirects.filter(F.col("target_ns") == ARTICLE_NS),
        "target_title",
        "page_id",
        fold=fold,
    )
    targets = key_by_title(
        select_pages(pages),
        "title",
        "page_id AS target_id",
        "is_redirect AS target_is_redirect",
        fold=fold,
    )
    return skew_join(article_redirects, targets, "title").drop("title")


def build_redirect_aliases(
    pages: DataFrame, redirects: DataFrame, fold: bool = False
) -> DataFrame:
    """Return ``(title, page_id)``, mapping each redirect page's title to its target's id."""
    aliases = key_by_title(
        select_pages(pages, is_redirect=True), "title", "page_id", fold=fold
    )
    targets = resolve_redirects(redirects, pages, fold)
    return skew_join(aliases, targets, "page_id").selectExpr(
        "title", "target_id AS page_id"
    )


def build_title_index(
    pages: DataFrame, redirects: DataFrame, fold: bool = False
) -> DataFrame:
    """Build a ``(title, page_id, is_redirect)`` lookup table of resolvable article titles."""
    articles = key_by_title(
        select_pages(pages, is_redirect=False),
        "title",
        "page_id",
        "is_redirect",
        fold=fold,
    )
    aliases = build_redirect_aliases(pages, redirects, fold).withColumn(
        "is_redirect", F.lit(True)
    )
    return articles.unionByName(aliases)


def look_up_links(
    links: DataFrame, title_index: DataFrame, fold: bool = False
) -> DataFrame:
    """Return ``(src, target_title, dst, via_redirect)`` for article links in ``title_index``."""
    keyed = key_by_title(
        filter_article_links(links), "target_title", "src", "target_title", fold=fold
    )
    return skew_join(keyed, title_index, "title").selectExpr(
        "src",
        "target_title" if fold else "title AS target_title",
        "page_id AS dst",
        "is_redirect AS via_redirect",
    )


def resolve_links(
    links: DataFrame, pages: DataFrame, redirects: DataFrame, fold: bool = False
) -> DataFrame:
    """Build the article graph as ``(src, target_title, dst, via_redirect)``.

    Redirects are followed for one hop, so an edge can end on a redirect. Links to missing titles
    are dropped. Sources are neither validated nor redirected; duplicate edges and self-loops are
    kept.
    """
    return look_up_links(links, build_title_index(pages, redirects, fold), fold)


def diff_edge_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(src, dst, old_edges, new_edges, action)`` for edges whose count changed."""
    combined = old.selectExpr("src", "dst", "n_edges AS old", "0L AS new").unionByName(
        new.selectExpr("src", "dst", "0L AS old", "n_edges AS new")
    )
    action = (
        F.when(F.col("old_edges") == 0, "insert")
        .when(F.col("new_edges") == 0, "delete")
        .otherwise("update")
    )
    return (
        combined.groupBy("src", "dst")
        .agg(F.sum("old").alias("old_edges"), F.sum("new").alias("new_edges"))
        .filter("old_edges != new_edges")
        .withColumn("action", action)
    )
