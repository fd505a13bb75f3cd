"""Streaming jobs that maintain article and project metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.core.partitions import with_join_hint
from linkloom.core.scratch import materialize
from linkloom.core.skew import HotKeys, materialize_if_expensive, skew_join
from linkloom.functions.times import utc_date, utc_month
from linkloom.operators.activity import (
    count_editors_per_window,
    rank_trending_articles,
    assign_window_blocks,
)
from linkloom.operators.graph.cleaning import MAX_OUT_RATE, is_clean
from linkloom.operators.graph.degrees import vertex_degrees
from linkloom.operators.links import (
    filter_article_links,
    key_by_title,
    build_title_index,
)
from linkloom.streaming.base import StreamJob
from linkloom.streaming.editors import EditStreamJob

NO_PROJECT = "(none)"


class TrendingArticles(EditStreamJob):
    """Maintains the ``top`` articles by distinct editor count for each sliding window.

    Windows are ``days`` days long and start at each UTC midnight. Counts never decrease, so a batch
    recounts only the affected pages and windows, then reranks them against the stored rankings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, top: int = 10, **filters
    ):
        super().__init__(spark, folder, **filters)
        self._days, self._top = days, top
        self.visits = self.table("visits", "day date, page_id bigint, user_id bigint")
        self.rankings = self.table(
            "rankings",
            "window_start date, pos int, page_id bigint, n_editors bigint",
            key=["window_start", "pos"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_edits = batch.select(utc_date("ts").alias("day"), "page_id", "user_id")
        new_edits = self.visits.add_new(daily_edits, batch_id)

        affected_blocks = (
            assign_window_blocks(new_edits, self._days)
            .select("page_id", "block")
            .distinct()
        )
        date_range = F.sequence(
            F.date_sub("day", self._days - 1), F.date_add("day", self._days - 1)
        )
        lookup_days = new_edits.select(F.explode(date_range).alias("day")).distinct()
        block_edits = assign_window_blocks(
            self.visits.read(before=batch_id + 1, matching=lookup_days), self._days
        )
        edits_to_recount = skew_join(
            block_edits, affected_blocks, affected_blocks.columns, "left_semi"
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("day", self._days - 1), F.col("day"))
        )
        affected_windows = new_edits.select(
            window_starts.alias("window_start")
        ).distinct()
        candidates = (
            rank_trending_articles(
                count_editors_per_window(edits_to_recount, self._days), self._top
            )
            .join(affected_windows, "window_start", "left_semi")
            .union(self.rankings.read(before=batch_id, matching=affected_windows))
            .groupBy("window_start", "page_id")
            .agg(F.max("n_editors").alias("n_editors"))
        )
        self.rankings.write(rank_trending_articles(candidates, self._top), batch_id)

    def result(self) -> DataFrame:
        """Return ``(window_start, pos, page_id, n_editors)``, including incomplete windows."""
        return self.rankings.read()


class ProjectActivity(EditStreamJob):
    """Maintains monthly edit and editor counts for each project in the static ``labels`` table."""

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame, **filters):
        super().__init__(spark, folder, **filters)
        self._labels = materialize(labels)
        self.members = self.table(
            "members", "month_start date, category string, user_id bigint"
        )
        self.months = self.table(
            "months",
            "month_start date, category string, n_revisions bigint, n_editors bigint",
            key=["month_start", "category"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        edits = materialize_if_expensive(
            skew_join(batch, self._labels, "page_id", "left")
        ).select(
            utc_month("ts").alias("month_start"),
            F.coalesce("category", F.lit(NO_PROJECT)).alias("category"),
            "user_id",
        )
        new_members = self.members.add_new(edits, batch_id)
        key_cols = self.months.key
        totals = (
            self.months.read(
                before=batch_id, matching=edits.select(*key_cols).distinct()
            )
            .union(edits.selectExpr(*key_cols, "1L", "0L"))
            .union(new_members.selectExpr(*key_cols, "0L", "1L"))
            .groupBy(*key_cols)
            .agg(
                F.sum("n_revisions").alias("n_revisions"),
                F.sum("n_editors").alias("n_editors"),
            )
        )
        self.months.write(totals, batch_id)

    def result(self) -> DataFrame:
        """Return ``(month_start, category, n_revisions, n_editors)``."""
        return self.months.read()


class LinkDegrees(StreamJob):
    """Resolves incoming links against static page tables and maintains vertex degrees.

    A stream cannot be sampled for skew before the join. If the title index is too large to
    broadcast, hot keys are detected from ``typical_links`` instead, such as an earlier dump.
    """

    schema = schemas.PAGE_LINKS
    is_stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pages: DataFrame,
        redirects: DataFrame,
        typical_links: DataFrame | None = None,
        max_out_rate: int = MAX_OUT_RATE,
    ):
        super().__init__(spark, folder)
        self._index = materialize(build_title_index(pages, redirects))
        self._typical_links = typical_links
        self._max_out_rate = max_out_rate
        self.edges = self.table("edges", schemas.EDGES)
        self.vertices = self.table(
            "vertices",
            "vertex_id bigint, in_degree bigint, out_degree bigint, kept boolean",
            key=["vertex_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self._typical_links is None:
            resolved_links = _key_links_by_title(stream).join(
                with_join_hint(self._index), "title"
            )
        else:
            hot_titles = HotKeys(_key_links_by_title(self._typical_links), "title")
            resolved_links = hot_titles.join(_key_links_by_title(stream), self._index)
        edges = resolved_links.selectExpr("src", "page_id AS dst")
        return edges.unionByName(vertex_degrees(edges), allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.edges.write(batch.filter("in_degree IS NULL"), batch_id)
        degree_updates = batch.filter("in_degree IS NOT NULL")
        self.vertices.write(
            degree_updates.withColumn("kept", is_clean(self._max_out_rate)), batch_id
        )

    def result(self) -> DataFrame:
        """Return ``(vertex_id, in_degree, out_degree, kept)``.

        ``kept`` indicates whether the vertex passes the graph cleaning filter.
        """
        return self.vertices.read()


def _key_links_by_title(links: DataFrame) -> DataFrame:
    return key_by_title(filter_article_links(links), "target_title", "src")
