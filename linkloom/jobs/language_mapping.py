"""Jobs that map article ids across languages using a knowledge-base dump and two page dumps."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.reports import log_table, preview, stage_counts
from linkloom.core.scratch import materialize
from linkloom.jobs.intake import JobInputs
from linkloom.operators import languages
from linkloom.operators.links import select_pages
from linkloom.schemas import ARTICLE_NS
from linkloom.sources.entities import flatten_sitelinks, read_sitelinks
from linkloom.sources.lines import ParseResult, Source
from linkloom.sources.sql_dump import read_pages
from linkloom.storage.sinks import write_pairs, write_sitelinks

log = logging.getLogger(__name__)


class LanguageMapping(NamedTuple):
    """``(left_id, right_id)`` pairs and, in debug mode, ``(measure, n)`` diagnostic counts."""

    pairs: DataFrame
    counts: DataFrame | None


def extract_sitelinks(spark: SparkSession, *, dump: Source, output: str) -> DataFrame:
    """Write one flat JSON object per entity in the dump, mapping each site to its title.

    Labels and claims make up most of a dump, so downstream mapping jobs read far less data.
    """
    files.require_inputs(spark, dump=dump)
    files.require_new_outputs(spark, output=output)
    inputs = JobInputs(entities=flatten_sitelinks(spark, dump))
    log.info(
        "sitelinks of %d entities written", write_sitelinks(inputs["entities"], output)
    )
    inputs.quarantine(output)
    return inputs["entities"]


def map_editions(
    spark: SparkSession,
    *,
    from_site: str,
    to_site: str,
    from_pages: Source,
    to_pages: Source,
    sitelinks: Source,
    output: str,
    from_entities: bool = False,
    debug: bool = False,
    drop_digits: bool = True,
    fold: bool = False,
) -> LanguageMapping:
    """Write ``left_id<SPACE>right_id`` for the articles that exist in both editions.

    ``sitelinks`` is the output of :func:`extract_sitelinks`, or the raw entity dump if
    ``from_entities`` is set. Debug mode writes the same pairs, and also logs previews and counts
    the title pairs with no matching article.
    """
    languages.validate_sites(from_site, to_site)
    files.require_inputs(
        spark, from_pages=from_pages, to_pages=to_pages, sitelinks=sitelinks
    )
    files.require_new_outputs(spark, output=output)
    entities = (flatten_sitelinks if from_entities else read_sitelinks)(
        spark, sitelinks
    )
    is_article = (F.col("ns") == ARTICLE_NS) & ~F.col("is_redirect")
    inputs = JobInputs(
        sitelinks=_filter_on_both_sites(entities, from_site, to_site),
        from_pages=read_pages(spark, from_pages).narrowed(is_article),
        to_pages=read_pages(spark, to_pages).narrowed(is_article),
    )
    titles_df = languages.title_pairs(
        inputs["sitelinks"], from_site, to_site, drop_digits, fold
    )
    pairs_df = languages.map_languages(
        titles_df, inputs["from_pages"], inputs["to_pages"], fold
    )
    log.info("%d language pairs written", write_pairs(pairs_df, output, sep=" "))
    inputs.quarantine(output)
    output_df = spark.read.csv(output, pairs_df.schema, sep=" ")
    counts_df = (
        _build_debug_report(titles_df, inputs["to_pages"], output_df, fold)
        if debug
        else None
    )
    return LanguageMapping(output_df, counts_df)


def _filter_on_both_sites(entities: ParseResult, *sites: str) -> ParseResult:
    selected_sitelinks = F.map_filter("sitelinks", lambda site, _: site.isin(*sites))
    pruned = ParseResult(entities.records.withColumn("sitelinks", selected_sitelinks))
    return pruned.narrowed(F.size("sitelinks") >= len(set(sites)))


def _build_debug_report(
    titles_df: DataFrame, right_pages_df: DataFrame, output_df: DataFrame, fold: bool
) -> DataFrame:
    articles_df = select_pages(right_pages_df, is_redirect=False).select(
        "page_id", "title"
    )
    titles_df = titles_df.drop("entity_id")
    unmatched_df = languages.find_unmatched_titles(titles_df, right_pages_df, fold)
    log_table("title pairs", preview(titles_df))
    log_table("right-hand articles", preview(articles_df))
    log_table(
        "title pairs without a right-hand article",
        preview(unmatched_df, 200, fraction=0.1),
    )
    counts_df = stage_counts(
        title_pairs=titles_df,
        right_articles=articles_df,
        unmatched_pairs=unmatched_df,
        written_pairs=output_df,
    )
    report_df = materialize(counts_df.withColumnRenamed("stage", "measure"))
    log_table("counts", report_df)
    return report_df
