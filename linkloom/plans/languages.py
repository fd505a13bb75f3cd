"""Queries across the two loaded language editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.core.scratch import materialize
from linkloom.operators import languages
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.storage.sinks import write_pairs


def title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's titles in both editions, excluding titles with digits (e.g. dates)."""
    return Catalog(spark, data_dir).title_pairs()


def map_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map article ids between the two editions and flag the one-to-one pairs."""
    return languages.flag_one_to_one(
        materialize(Catalog(spark, data_dir).language_mapping())
    )


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title pairs with no matching article in the sister edition, with the reason."""
    catalog = Catalog(spark, data_dir)
    return languages.explain_unmatched_titles(
        catalog.title_pairs(), catalog.table("sister_pages")
    )


def site_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities shared by each pair of editions, to choose which are worth mapping."""
    return languages.site_pair_coverage(Catalog(spark, data_dir).entities())


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each project's 20 most linked articles that are missing from the sister edition."""
    catalog = Catalog(spark, data_dir)
    return languages.find_translation_gaps(
        catalog.table("wiki_pages"),
        catalog.article_edges(),
        catalog.labels(),
        catalog.language_mapping(),
    )


def transfer_project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer project labels to the sister edition's articles, and write them as text."""
    catalog = Catalog(spark, data_dir)
    mapping = materialize(catalog.language_mapping())
    labeled_articles = materialize(
        languages.transfer_labels(
            catalog.labels(), mapping, catalog.table("sister_pages")
        )
    )
    write_pairs(
        labeled_articles.selectExpr("page_id", "explode(labels)"),
        new_output_path(spark, "labels"),
    )
    return labeled_articles


def translate_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the article graph to the page ids of the sister edition."""
    catalog = Catalog(spark, data_dir)
    mapping = materialize(catalog.language_mapping())
    return languages.translate_link_graph(catalog.article_edges(), mapping)
