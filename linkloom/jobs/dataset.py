"""Resumable pipeline that builds the full training dataset from raw dumps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.core import files
from linkloom.core.reports import stage_counts
from linkloom.core.session import run_concurrently
from linkloom.jobs.article_graph import build_article_graph, label_articles
from linkloom.jobs.editor_histories import (
    DATASET_MIN_BYTES,
    DATASET_MIN_DATE,
    histories_from_xml,
)
from linkloom.jobs.graph_tools import clean_edge_list
from linkloom.jobs.language_mapping import extract_sitelinks, map_editions
from linkloom.operators.graph.cleaning import MAX_OUT_RATE
from linkloom.operators.languages import validate_sites
from linkloom.sources.lines import Source
from linkloom.storage.stages import run_stage

DATASETS = (
    "edges",
    "clean_edges",
    "labels",
    "sitelinks",
    "language_pairs",
    "revisions",
    "histories",
)


def build_dataset(
    spark: SparkSession,
    *,
    site: str,
    pages: Source,
    redirects: Source,
    pagelinks: Source,
    categories: Source,
    history: Source,
    entities: Source,
    other_site: str,
    other_pages: Source,
    output: str,
    max_rate: int = MAX_OUT_RATE,
    min_date: str | date = DATASET_MIN_DATE,
    min_bytes: int = DATASET_MIN_BYTES,
) -> DataFrame:
    """Write the raw and cleaned graphs, labels, language pairs and histories under ``output``.

    Each dataset has its own directory, and downstream stages read the files of upstream ones. A
    rerun skips completed stages, and fails if their input has changed. Returns
    ``(dataset, n_lines)``, counted from the output files.
    """
    validate_sites(site, other_site)
    files.require_inputs(
        spark,
        pages=pages,
        redirects=redirects,
        pagelinks=pagelinks,
        categories=categories,
        history=history,
        entities=entities,
        other_pages=other_pages,
    )
    paths = {name: files.join_path(output, name) for name in DATASETS}

    def run_graph() -> None:
        dumps = {"pages": pages, "redirects": redirects, "pagelinks": pagelinks}
        run_stage(spark, build_article_graph, paths["edges"], dumps)
        inputs = {"edges": paths["edges"]}
        run_stage(
            spark, clean_edge_list, paths["clean_edges"], inputs, max_rate=max_rate
        )

    def run_labels() -> None:
        dumps = {"pages": pages, "categories": categories}
        run_stage(spark, label_articles, paths["labels"], dumps)

    def run_language_pairs() -> None:
        run_stage(spark, extract_sitelinks, paths["sitelinks"], {"dump": entities})
        inputs = {
            "from_pages": pages,
            "to_pages": other_pages,
            "sitelinks": paths["sitelinks"],
        }
        sites = {"from_site": site, "to_site": other_site}
        run_stage(spark, map_editions, paths["language_pairs"], inputs, **sites)

    def run_histories() -> None:
        histories_from_xml(
            spark, source=history, output=output, min_date=min_date, min_bytes=min_bytes
        )

    run_concurrently(spark, [run_graph, run_labels, run_language_pairs, run_histories])
    output_dfs = {name: spark.read.text(path) for name, path in paths.items()}
    return stage_counts(**output_dfs).toDF("dataset", "n_lines")
