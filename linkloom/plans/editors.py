"""Editor activity queries over the loaded revisions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.times import timestamp_literal
from linkloom.jobs.incremental import StoredHistories
from linkloom.operators import activity, editors, sketches
from linkloom.plans.catalog import Catalog, new_output_path
from linkloom.sources.histories import read_histories
from linkloom.storage.sinks import write_histories


def filter_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent, substantial edits by registered editors without bot-like usernames."""
    revisions = Catalog(spark, data_dir).qualifying_revisions()
    return revisions.select("user_id", "page_id", "page_title", "bytes", "ts")


def heavy_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and articles per editor, flagging suspected bots."""
    counts = editors.editor_activity(Catalog(spark, data_dir).qualifying_revisions())
    return counts.withColumn("is_heavy", F.col("n_pages") > editors.MAX_PAGES)


def approx_editor_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct article count per editor in bounded memory."""
    return sketches.estimate_editor_pages(
        Catalog(spark, data_dir).qualifying_revisions()
    )


def drop_heavy_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered revisions, excluding those by suspected bots."""
    return editors.drop_heavy_editors(filter_revisions(spark, data_dir))


def editor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's articles, ordered by first edit."""
    return editors.editor_histories(Catalog(spark, data_dir).qualifying_revisions())


def minor_edit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build editor histories from minor edits only, round-tripped through JSON Lines."""
    minor_edits = editors.filter_revisions(
        Catalog(spark, data_dir).table("revisions"), minor=True
    )
    return _round_trip_histories(editors.editor_histories(minor_edits))


def editor_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the articles of moderately active editors with few repeat edits."""
    page_sets = editors.editor_page_sets(
        Catalog(spark, data_dir).qualifying_revisions()
    )
    return _round_trip_histories(page_sets).select(
        "user_id", F.explode("page_ids").alias("page_id")
    )


def revision_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions dropped by each filter of the history job, and those that remain."""
    return editors.revision_stage_counts(Catalog(spark, data_dir).table("revisions"))


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new editors."""
    return activity.newcomer_retention(Catalog(spark, data_dir).table("revisions"))


def revision_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in page size, in bytes, for each edit."""
    return activity.revision_size_changes(Catalog(spark, data_dir).table("revisions"))


def merge_editor_histories(
    spark: SparkSession,
    data_dir: str,
    first_load_until: str = "2018-01-01",
    delivery_from: str = "2017-12-01",
) -> DataFrame:
    """Upsert a newer, overlapping batch into stored histories; return rows with change status."""
    revisions = Catalog(spark, data_dir).qualifying_revisions()
    history_store = StoredHistories(spark, new_output_path(spark, "histories"))
    history_store.merge(
        revisions.filter(F.col("ts") < timestamp_literal(first_load_until))
    )
    history_store.merge(
        revisions.filter(F.col("ts") >= timestamp_literal(delivery_from))
    )
    return history_store.changes_since(version=0)


def _round_trip_histories(histories: DataFrame) -> DataFrame:
    spark = histories.sparkSession
    output_path = new_output_path(spark, "histories")
    write_histories(histories, output_path)
    return read_histories(spark, output_path).rows.drop("line_id")
