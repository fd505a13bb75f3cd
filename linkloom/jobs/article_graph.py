"""Jobs that build a wiki's article graph and project labels from its SQL dumps."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.jobs.intake import JobInputs
from linkloom.operators.links import ARTICLE_LINK_FILTER, resolve_links
from linkloom.operators.projects import article_projects, is_project_category
from linkloom.schemas import ARTICLE_NS, EDGES, TALK_NS
from linkloom.sources import sql_dump
from linkloom.sources.lines import ParseResult, Source
from linkloom.storage.sinks import write_pairs

log = logging.getLogger(__name__)


class ArticleGraph(NamedTuple):
    """``(src, dst)`` edges and, if requested, ``(page_id, category)`` labels."""

    edges: DataFrame
    labels: DataFrame | None


def build_article_graph(
    spark: SparkSession,
    *,
    pages: Source,
    redirects: Source,
    pagelinks: Source,
    output: str,
    with_classification: bool = False,
    categories: Source | None = None,
    categories_output: str | None = None,
    fold: bool = False,
) -> ArticleGraph:
    """Write the links between articles as ``src<TAB>dst`` lines, following redirects for one hop.

    If ``with_classification`` is set, also write each article's projects as
    ``page_id<TAB>category`` lines.
    """
    if with_classification and not (categories and categories_output):
        raise ValueError("classification needs both categories and categories_output")
    files.require_inputs(spark, pages=pages, redirects=redirects, pagelinks=pagelinks)
    files.require_new_outputs(spark, output=output)
    dumps = {
        "pages": _read_articles_and_talk_pages(spark, pages),
        "redirects": sql_dump.read_redirects(spark, redirects),
        "pagelinks": sql_dump.read_pagelinks(spark, pagelinks).narrowed(
            F.expr(ARTICLE_LINK_FILTER)
        ),
    }
    if with_classification:
        files.require_inputs(spark, categories=categories)
        files.require_new_outputs(spark, categories_output=categories_output)
        dumps["categories"] = _read_project_category_links(spark, categories)

    inputs = JobInputs(**dumps)
    edges_df = resolve_links(
        inputs["pagelinks"], inputs["pages"], inputs["redirects"], fold
    )
    log.info("%d edges written", write_pairs(edges_df.select("src", "dst"), output))
    labels_df = (
        _write_labels(inputs, categories_output, fold) if with_classification else None
    )
    inputs.quarantine(output)
    return ArticleGraph(spark.read.csv(output, EDGES, sep="\t"), labels_df)


def label_articles(
    spark: SparkSession,
    *,
    pages: Source,
    categories: Source,
    output: str,
    fold: bool = False,
) -> DataFrame:
    """Write only the project labels, as ``page_id<TAB>category`` lines."""
    files.require_inputs(spark, pages=pages, categories=categories)
    files.require_new_outputs(spark, output=output)
    inputs = JobInputs(
        pages=_read_articles_and_talk_pages(spark, pages),
        categories=_read_project_category_links(spark, categories),
    )
    labels_df = _write_labels(inputs, output, fold)
    inputs.quarantine(output)
    return labels_df


def _read_articles_and_talk_pages(spark: SparkSession, dump: Source) -> ParseResult:
    return sql_dump.read_pages(spark, dump).narrowed(
        F.col("ns").isin(ARTICLE_NS, TALK_NS)
    )


def _read_project_category_links(spark: SparkSession, dump: Source) -> ParseResult:
    return sql_dump.read_categorylinks(spark, dump).narrowed(is_project_category())


def _write_labels(inputs: JobInputs, output: str, fold: bool) -> DataFrame:
    labels_df = article_projects(inputs["pages"], inputs["categories"], fold)
    log.info("%d labels written", write_pairs(labels_df, output))
    return labels_df
