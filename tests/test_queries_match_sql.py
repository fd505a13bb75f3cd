"""Compare every query that has a SQL equivalent against DuckDB, using edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.plans import (
    dumps,
    dumps_sql,
    editors,
    editors_sql,
    file_jobs,
    file_jobs_sql,
    graph,
    graph_sql,
    histories,
    histories_sql,
    languages,
    languages_sql,
    links,
    links_sql,
    projects,
    projects_sql,
    streams,
    streams_sql,
)
from tests.support import (
    LARGE_INPUT_CONFIG,
    assert_matches_sql,
    physical_plan,
    settings,
)

EQUIVALENT_SQL = {
    file_jobs.article_graph_job: file_jobs_sql.ARTICLE_GRAPH,
    file_jobs.article_classification_job: file_jobs_sql.ARTICLE_CLASSIFICATION,
    file_jobs.sitelink_extraction_job: file_jobs_sql.SITELINK_EXTRACTION,
    file_jobs.language_mapping_job: file_jobs_sql.LANGUAGE_MAPPING,
    file_jobs.language_mapping_debug_job: file_jobs_sql.LANGUAGE_MAPPING_DEBUG,
    file_jobs.editor_histories_job: file_jobs_sql.EDITOR_HISTORIES,
    file_jobs.unique_histories_job: file_jobs_sql.UNIQUE_HISTORIES,
    file_jobs.editor_statistics_job: file_jobs_sql.EDITOR_STATISTICS,
    file_jobs.graph_count_job: file_jobs_sql.GRAPH_COUNT,
    file_jobs.graph_cleaning_job: file_jobs_sql.GRAPH_CLEANING,
    file_jobs.graph_analysis_job: file_jobs_sql.GRAPH_ANALYSIS,
    file_jobs.compact_graph_job: file_jobs_sql.COMPACT_GRAPH,
    dumps.read_sql_dump: dumps_sql.READ_SQL_DUMP,
    dumps.stage_dump_tables: dumps_sql.STAGE_DUMP_TABLES,
    dumps.read_pages: dumps_sql.READ_PAGES,
    dumps.read_redirects: dumps_sql.READ_REDIRECTS,
    dumps.read_pagelinks: dumps_sql.READ_PAGELINKS,
    dumps.read_categorylinks: dumps_sql.READ_CATEGORYLINKS,
    dumps.read_revision_tsv: dumps_sql.READ_REVISION_TSV,
    dumps.read_edge_list: dumps_sql.READ_EDGE_LIST,
    dumps.to_interactions: dumps_sql.TO_INTERACTIONS,
    links.title_index: links_sql.TITLE_INDEX,
    links.resolve_redirects: links_sql.RESOLVE_REDIRECTS,
    links.resolve_links: links_sql.RESOLVE_LINKS,
    links.resolve_links_folded: links_sql.RESOLVE_LINKS_FOLDED,
    links.link_resolution_report: links_sql.LINK_RESOLUTION_REPORT,
    links.wanted_articles: links_sql.WANTED_ARTICLES,
    links.folded_title_collisions: links_sql.FOLDED_TITLE_COLLISIONS,
    links.approx_hot_link_targets: links_sql.HOT_LINK_TARGETS,
    links.redirect_audit: links_sql.REDIRECT_AUDIT,
    links.resolve_redirect_chains: links_sql.RESOLVE_REDIRECT_CHAINS,
    links.canonical_article_graph: links_sql.CANONICAL_ARTICLE_GRAPH,
    projects.article_projects: projects_sql.ARTICLE_PROJECTS,
    projects.labeled_clean_graph: projects_sql.LABELED_CLEAN_GRAPH,
    projects.project_link_matrix: projects_sql.PROJECT_LINK_MATRIX,
    projects.editor_project_affinity: projects_sql.EDITOR_PROJECT_AFFINITY,
    languages.title_pairs: languages_sql.TITLE_PAIRS,
    languages.map_languages: languages_sql.MAP_LANGUAGES,
    languages.unmatched_titles: languages_sql.UNMATCHED_TITLES,
    languages.site_pair_coverage: languages_sql.SITE_PAIR_COVERAGE,
    languages.translation_gaps: languages_sql.TRANSLATION_GAPS,
    languages.transfer_project_labels: languages_sql.TRANSFER_PROJECT_LABELS,
    languages.translate_link_graph: languages_sql.TRANSLATE_LINK_GRAPH,
    editors.filter_revisions: editors_sql.FILTER_REVISIONS,
    editors.heavy_editors: editors_sql.HEAVY_EDITORS,
    editors.drop_heavy_editors: editors_sql.DROP_HEAVY_EDITORS,
    editors.editor_histories: editors_sql.EDITOR_HISTORIES,
    editors.minor_edit_histories: editors_sql.MINOR_EDIT_HISTORIES,
    editors.editor_page_sets: editors_sql.EDITOR_PAGE_SETS,
    editors.revision_stage_counts: editors_sql.REVISION_STAGE_COUNTS,
    editors.newcomer_retention: editors_sql.NEWCOMER_RETENTION,
    editors.revision_size_changes: editors_sql.REVISION_SIZE_CHANGES,
    editors.merge_editor_histories: editors_sql.MERGE_EDITOR_HISTORIES,
    graph.vertex_degrees: graph_sql.VERTEX_DEGREES,
    graph.cleaning_threshold_sweep: graph_sql.CLEANING_THRESHOLD_SWEEP,
    histories.recent_edit_holdout: histories_sql.RECENT_EDIT_HOLDOUT,
    histories.popularity_baseline_metrics: histories_sql.POPULARITY_BASELINE_METRICS,
    histories.link_neighbor_recommendations: histories_sql.LINK_NEIGHBOR_RECOMMENDATIONS,
    histories.link_recommender_user_metrics: histories_sql.LINK_RECOMMENDER_USER_METRICS,
    histories.held_out_link_distance: histories_sql.HELD_OUT_LINK_DISTANCE,
    histories.histories_on_clean_graph: histories_sql.HISTORIES_ON_CLEAN_GRAPH,
    histories.consecutive_edit_links: histories_sql.CONSECUTIVE_EDIT_LINKS,
    histories.coedited_articles: histories_sql.COEDITED_ARTICLES,
    histories.approx_similar_editors: histories_sql.SIMILAR_EDITORS,
    streams.stream_revision_ingest: streams_sql.REVISION_INGEST,
    streams.stream_editor_histories: streams_sql.EDITOR_HISTORIES,
    streams.stream_heavy_editors: streams_sql.HEAVY_EDITORS,
    streams.stream_edit_sessions: streams_sql.EDIT_SESSIONS,
    streams.stream_trending_articles: streams_sql.TRENDING_ARTICLES,
    streams.stream_project_activity: streams_sql.PROJECT_ACTIVITY,
    streams.stream_link_degrees: streams_sql.LINK_DEGREES,
    streams.stream_sitelink_upserts: streams_sql.SITELINK_UPSERTS,
}


@pytest.fixture(
    scope="module", params=[{}, LARGE_INPUT_CONFIG], ids=["small", "as_if_large"]
)
def results(request, spark, odd_dir):
    """Return a future holding the rows and physical plan of each selected query.

    The queries spend most of their time waiting, so four run concurrently.
    """

    def run_query(query):
        result = query(spark, odd_dir)
        return result.toArrow(), physical_plan(result)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with settings(spark, request.param), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query) for query in reversed(selected_queries)
        }


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, odd_dir, query):
    table, plan = results[query].result()
    assert_matches_sql(table, odd_dir, EQUIVALENT_SQL[query])
    for plan_node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert plan_node not in plan
