"""Streaming jobs, each backfilled by replaying a full table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.streaming.articles import LinkDegrees, ProjectActivity, TrendingArticles
from linkloom.streaming.editors import EditSessions, HeavyEditorMonitor, EditorHistories
from linkloom.streaming.ingest import RevisionIngest, SitelinkUpserts


def stream_revision_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate revisions, and return daily counts from the stored table."""
    job = RevisionIngest(spark, new_output_path(spark, "ingest"))
    return Catalog(spark, data_dir).backfill(job, "revisions")


def stream_editor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's ordered history after processing all revisions."""
    job = EditorHistories(spark, new_output_path(spark, "histories"))
    return Catalog(spark, data_dir).backfill(job, "revisions")


def stream_heavy_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's article count and, for suspected bots, when it exceeded the limit."""
    job = HeavyEditorMonitor(spark, new_output_path(spark, "heavy_editors"))
    return Catalog(spark, data_dir).backfill(job, "revisions")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's revisions, splitting on inactivity gaps longer than an hour."""
    job = EditSessions(spark, new_output_path(spark, "sessions"))
    return Catalog(spark, data_dir).backfill(job, "revisions")


def stream_trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles by distinct editors in each 7-day sliding window."""
    job = TrendingArticles(spark, new_output_path(spark, "trending"))
    return Catalog(spark, data_dir).backfill(job, "revisions")


def stream_project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and distinct editors per project and month."""
    catalog = Catalog(spark, data_dir)
    job = ProjectActivity(
        spark, new_output_path(spark, "project_activity"), catalog.labels()
    )
    return catalog.backfill(job, "revisions")


def stream_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degrees and whether cleaning keeps it, after processing all links."""
    catalog = Catalog(spark, data_dir)
    links, pages, redirects = catalog.link_tables()
    job = LinkDegrees(
        spark, new_output_path(spark, "degrees"), pages, redirects, typical_links=links
    )
    return catalog.backfill(job, "page_links")


def stream_sitelink_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sitelinks, keeping those from the latest version of each entity."""
    job = SitelinkUpserts(spark, new_output_path(spark, "sitelinks"))
    return Catalog(spark, data_dir).backfill(job, "entity_lines")
