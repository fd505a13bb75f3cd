"""Queries that run the batch jobs end to end on the catalog's raw dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import editor_histories, graph_tools
from linkloom.jobs.article_graph import build_article_graph
from linkloom.jobs.backlog import rank_backlogs
from linkloom.jobs.dataset import build_dataset
from linkloom.jobs.language_mapping import (
    LanguageMapping,
    extract_sitelinks,
    map_editions,
)
from linkloom.jobs.recommender import evaluate_recommender
from linkloom.jobs.suggestions import suggest_articles
from linkloom.plans.catalog import RAW_SISTER_SITE, RAW_SITE, Catalog, new_output_path

_PAGES = (RAW_SITE, "page")
_SISTER_PAGES = (RAW_SISTER_SITE, "page")
_GRAPH_DUMPS = {
    "pages": _PAGES,
    "redirects": (RAW_SITE, "redirect"),
    "pagelinks": (RAW_SITE, "pagelinks"),
}
_CATEGORIES = (RAW_SITE, "categorylinks")


def article_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edges between article ids from the raw page, redirect and link dumps."""
    dumps = Catalog(spark, data_dir).sql_dumps(**_GRAPH_DUMPS)
    return build_article_graph(
        spark, **dumps, output=new_output_path(spark, "edges")
    ).edges


def article_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project labels that the graph job writes as its second output."""
    return build_article_graph(
        spark,
        **Catalog(spark, data_dir).sql_dumps(**_GRAPH_DUMPS, categories=_CATEGORIES),
        output=new_output_path(spark, "edges"),
        with_classification=True,
        categories_output=new_output_path(spark, "labels"),
    ).labels


def sitelink_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entity's title on each site from the knowledge-base dump."""
    dump = Catalog(spark, data_dir).lines("entity_lines")
    entities = extract_sitelinks(
        spark, dump=dump, output=new_output_path(spark, "sitelinks")
    )
    return entities.selectExpr("entity_id", "explode(sitelinks) AS (site, title)")


def language_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map article ids between the two editions provided as raw dumps."""
    return _map_raw_editions(spark, data_dir, debug=False).pairs


def language_mapping_debug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the language mapping's input, unmatched and written title pairs."""
    return _map_raw_editions(spark, data_dir, debug=True).counts


def revision_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per article edit from the XML history dump."""
    source = Catalog(spark, data_dir).lines("history_xml")
    output_path = new_output_path(spark, "revisions")
    return editor_histories.extract_revisions(spark, source=source, output=output_path)


def editor_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's articles from the revision file, ordered by first edit."""
    return _build_histories_from_file(spark, data_dir, unique=False)


def unique_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histories from the revision file for editors with few repeat edits."""
    return _build_histories_from_file(spark, data_dir, unique=True)


def editor_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of articles edited per editor from the revision file."""
    revisions = Catalog(spark, data_dir).lines("revision_lines")
    return editor_histories.editor_statistics(spark, revisions=revisions)


def xml_to_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build editor histories from the XML history dump via an intermediate revision file."""
    source = Catalog(spark, data_dir).lines("history_xml")
    output_path = new_output_path(spark, "xml_histories")
    return _explode_with_position(
        editor_histories.histories_from_xml(spark, source=source, output=output_path)
    )


def graph_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges in the edge list, and log the malformed line count."""
    return graph_tools.count_graph(
        spark, edges=Catalog(spark, data_dir).lines("edge_lines")
    )


def graph_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that remain after removing orphans, dead ends and list-like pages."""
    edges = Catalog(spark, data_dir).lines("edge_lines")
    return graph_tools.clean_edge_list(
        spark, edges=edges, output=new_output_path(spark, "edges")
    ).edges


def graph_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices at each of the 100 highest ``out_rate`` values."""
    return graph_tools.analyze_graph(
        spark, edges=Catalog(spark, data_dir).lines("edge_lines")
    )


def neighborhood_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 random vertices from the 4-hop neighborhood of each vertex."""
    return graph_tools.sample_graph(
        spark, edges=Catalog(spark, data_dir).lines("edge_lines")
    )


def als_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ALS recommender's ranking metrics on a random 10% holdout of edited pages."""
    return evaluate_recommender(
        spark, histories=Catalog(spark, data_dir).lines("history_lines")
    )


def dataset_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all datasets from the raw dumps and return the size of each."""
    catalog = Catalog(spark, data_dir)
    return build_dataset(
        spark,
        **catalog.sql_dumps(
            **_GRAPH_DUMPS, categories=_CATEGORIES, other_pages=_SISTER_PAGES
        ),
        history=catalog.lines("history_xml"),
        entities=catalog.lines("entity_lines"),
        site=RAW_SITE,
        other_site=RAW_SISTER_SITE,
        output=new_output_path(spark, "dataset"),
    )


def compact_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned graph in compact form and read back its edges with contiguous ids."""
    edges = Catalog(spark, data_dir).lines("edge_lines")
    stored_graph = graph_tools.compact_graph(
        spark, edges=edges, output=new_output_path(spark, "graph")
    )
    return stored_graph.with_original_ids()


def editor_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 articles per editor, with titles, directly from the raw dumps."""
    catalog = Catalog(spark, data_dir)
    return suggest_articles(
        spark,
        **catalog.sql_dumps(**_GRAPH_DUMPS),
        history=catalog.lines("history_xml"),
        output=new_output_path(spark, "suggestions"),
    )


def article_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's community in the cleaned graph, with the community size."""
    edges = Catalog(spark, data_dir).lines("edge_lines")
    output_path = new_output_path(spark, "communities")
    return graph_tools.group_articles(spark, edges=edges, output=output_path).members


def learned_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank three recommenders' candidates by a learned score, keeping each editor's top 100."""
    histories, edges = map(
        Catalog(spark, data_dir).lines, ("history_lines", "edge_lines")
    )
    output_path = new_output_path(spark, "backlogs")
    return rank_backlogs(
        spark, histories=histories, edges=edges, output=output_path
    ).lists


def _map_raw_editions(
    spark: SparkSession, data_dir: str, debug: bool
) -> LanguageMapping:
    catalog = Catalog(spark, data_dir)
    sitelinks_path = new_output_path(spark, "sitelinks")
    extract_sitelinks(spark, dump=catalog.lines("entity_lines"), output=sitelinks_path)
    return map_editions(
        spark,
        **catalog.sql_dumps(from_pages=_PAGES, to_pages=_SISTER_PAGES),
        from_site=RAW_SITE,
        to_site=RAW_SISTER_SITE,
        sitelinks=sitelinks_path,
        output=new_output_path(spark, "language_pairs"),
        debug=debug,
    )


def _build_histories_from_file(
    spark: SparkSession, data_dir: str, unique: bool
) -> DataFrame:
    result = editor_histories.build_histories(
        spark,
        revisions=Catalog(spark, data_dir).lines("revision_lines"),
        output=new_output_path(spark, "histories"),
        unique=unique,
    )
    return _explode_with_position(result.histories)


def _explode_with_position(histories: DataFrame) -> DataFrame:
    pages = histories.selectExpr("user_id", "posexplode(page_ids) AS (index, page_id)")
    return pages.selectExpr("user_id", "index + 1 AS pos", "page_id")
