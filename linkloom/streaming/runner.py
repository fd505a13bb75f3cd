"""Run a streaming job by name against an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom import schemas
from linkloom.core import files
from linkloom.operators.projects import article_projects
from linkloom.streaming.articles import LinkDegrees, ProjectActivity, TrendingArticles
from linkloom.streaming.base import read_parquet_stream
from linkloom.streaming.editors import EditSessions, HeavyEditorMonitor, EditorHistories
from linkloom.streaming.ingest import RevisionIngest, SitelinkUpserts

STREAMS = {
    "ingest": RevisionIngest,
    "histories": EditorHistories,
    "heavy-editors": HeavyEditorMonitor,
    "sessions": EditSessions,
    "trending": TrendingArticles,
    "projects": ProjectActivity,
    "degrees": LinkDegrees,
    "sitelinks": SitelinkUpserts,
}


def run_stream(
    spark: SparkSession,
    *,
    name: str,
    inbox: str,
    state: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    **tables: str,
) -> DataFrame:
    """Update a streaming job's tables from the files in an input folder.

    Without a trigger interval, the job processes all available files and then stops.
    """

    def read_static_table(table_name: str, schema: str) -> DataFrame:
        files.require_inputs(spark, **{table_name: tables.get(table_name)})
        return spark.read.schema(schema).parquet(tables[table_name])

    files.require_inputs(spark, inbox=inbox)
    job_class = STREAMS[name]
    if job_class is ProjectActivity:
        categories = read_static_table("categories", schemas.CATEGORY_LINKS).distinct()
        static_inputs = [
            article_projects(read_static_table("pages", schemas.PAGES), categories)
        ]
    elif job_class is LinkDegrees:
        existing_links = spark.read.schema(LinkDegrees.schema).parquet(inbox)
        static_inputs = [
            read_static_table("pages", schemas.PAGES),
            read_static_table("redirects", schemas.REDIRECTS),
            existing_links,
        ]
    else:
        static_inputs = []
    job = job_class(spark, state, *static_inputs)
    trigger = {"processingTime": every} if every else {}
    stream = read_parquet_stream(spark, inbox, job.schema, files_per_batch)
    job.start(stream, **trigger).awaitTermination()
    return job.result()
