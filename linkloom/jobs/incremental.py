"""Incremental updates of stored histories and graphs from newer dumps, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.jobs.intake import load_input
from linkloom.operators.editors import MAX_PAGES, passes_revision_rules
from linkloom.operators.graph.degrees import count_edges
from linkloom.operators.links import diff_edge_counts
from linkloom.sources.edge_list import read_edge_list
from linkloom.sources.lines import Source
from linkloom.sources.revision_tsv import read_revision_tsv
from linkloom.storage.tables import StoredTable


def merge_revision_file(
    spark: SparkSession,
    *,
    revisions: Source,
    table: str,
    rejects: str | None = None,
    **limits,
) -> None:
    """Merge a batch of revision files into the histories table, creating it if needed.

    Batches may overlap. Use the same date and size thresholds for every batch.
    """
    files.require_inputs(spark, revisions=revisions)
    columns = ["user_id", "page_id", "ts"]
    batch = read_revision_tsv(spark, revisions).narrowed(
        passes_revision_rules(**limits), columns
    )
    StoredHistories(spark, table).merge(load_input("revisions", batch, rejects))


def refresh_from_edge_list(
    spark: SparkSession, *, edges: Source, table: str, rejects: str | None = None
) -> DataFrame:
    """Sync a stored graph with a newer edge list and return insert, update and delete counts."""
    files.require_inputs(spark, edges=edges)
    new_edges_df = load_input("edges", read_edge_list(spark, edges), rejects)
    return StoredGraph(spark, table).refresh(new_edges_df).groupBy("action").count()


class StoredHistories:
    """Incrementally updated table of each editor's pages, with first and last edit timestamps.

    Merges aggregate with min and max, so batches may overlap, be replayed or arrive out of order.
    An editor who exceeds ``max_pages`` gets a null list as a tombstone that excludes them
    permanently, so no row ever exceeds that limit.
    """

    def __init__(self, spark: SparkSession, path: str, max_pages: int = MAX_PAGES):
        edit_type = "struct<first_ts: timestamp, page_id: bigint, last_ts: timestamp>"
        self.table = StoredTable(
            spark, path, f"user_id bigint, edits array<{edit_type}>", key=["user_id"]
        )
        self._max_pages = max_pages

    def merge(self, revisions: DataFrame, version: int | None = None) -> None:
        """Upsert filtered revisions, reading and rewriting only the affected editors' histories."""
        stored_df = self.table.read(
            before=version, matching=revisions.select("user_id").distinct()
        )
        edits_df = materialize(
            revisions.selectExpr(
                "user_id", "ts AS first_ts", "page_id", "ts AS last_ts"
            )
            .union(stored_df.select("user_id", F.inline_outer("edits")))
            .groupBy("user_id", "page_id")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        )
        has_tombstone = F.count("page_id") < F.count("*")
        excluded_df = (
            edits_df.groupBy("user_id")
            .agg((has_tombstone | (F.count("*") > self._max_pages)).alias("is_heavy"))
            .filter("is_heavy")
            .select("user_id")
        )
        histories_df = (
            skew_join(edits_df, excluded_df, "user_id", "left_anti")
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(first_ts, page_id, last_ts))) AS edits"
                )
            )
        )
        self.table.write(
            histories_df.unionByName(excluded_df, allowMissingColumns=True), version
        )

    def histories(self) -> DataFrame:
        """Return ``(user_id, page_ids, last_ts)``, with pages in order of first edit."""
        current_df = self.table.read().filter("edits IS NOT NULL")
        return current_df.selectExpr(
            "user_id",
            "edits.page_id AS page_ids",
            "array_max(edits.last_ts) AS last_ts",
        )

    def changes_since(self, version: int) -> DataFrame:
        """Diff against ``version`` as ``(user_id, page_id, pos, first_ts, last_ts, status)``."""
        current_df = (
            self.table.read()
            .select("user_id", F.posexplode("edits"))
            .selectExpr("*", "col.*")
        )
        previous_df = (
            self.table.read(before=version + 1)
            .select("user_id", F.inline("edits"))
            .selectExpr(
                "user_id",
                "page_id",
                "first_ts AS old_first_ts",
                "last_ts AS old_last_ts",
            )
        )
        status = (
            F.when(F.col("old_last_ts").isNull(), "inserted")
            .when(
                F.expr("first_ts != old_first_ts OR last_ts != old_last_ts"), "updated"
            )
            .otherwise("unchanged")
        )
        return current_df.join(previous_df, ["user_id", "page_id"], "left").select(
            "user_id",
            "page_id",
            F.expr("pos + 1 AS pos"),
            "first_ts",
            "last_ts",
            status.alias("status"),
        )


class StoredGraph:
    """An article graph stored as ``(src, dst, n_edges)``. A refresh writes only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, "src bigint, dst bigint, n_edges bigint", key=["src", "dst"]
        )

    def load(self, edges: DataFrame) -> None:
        """Overwrite the stored graph with ``edges``."""
        self.table.replace(count_edges(edges))

    def refresh(self, edges: DataFrame) -> DataFrame:
        """Update the stored graph to match ``edges`` and return the applied changes."""
        changes_df = materialize(
            diff_edge_counts(self.table.read(), edges.withColumn("n_edges", F.lit(1)))
        )
        self.apply(changes_df)
        return changes_df

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert or delete changed edges. Idempotent, as counts are absolute rather than deltas."""
        self.table.write(
            changes_df.withColumnRenamed("new_edges", "n_edges"),
            delete=F.col("n_edges") == 0,
        )
