"""Streaming jobs that track per-editor activity from revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.functions.times import period_number
from linkloom.operators.activity import (
    SESSION_GAP_SECONDS,
    build_edit_spans,
    sessionize_spans,
)
from linkloom.operators.editors import MAX_PAGES, filter_revisions
from linkloom.streaming.base import StreamJob
from linkloom.streaming.first_edits import track_earliest_pages


class EditStreamJob(StreamJob):
    """Base class for jobs on filtered revisions. ``filters`` are passed to ``filter_revisions``."""

    schema = (
        "user_id bigint, user_name string, page_id bigint, "
        "minor boolean, bytes bigint, ts timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, **filters):
        super().__init__(spark, folder)
        self._limits = filters

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_revisions(stream, **self._limits).select(
            "user_id", "page_id", "ts"
        )


class EditorHistories(EditStreamJob):
    """Maintains each editor's ordered page history. A late-arriving edit can move a page earlier.

    Editors who exceed ``max_pages`` are deleted from the table. Their state is retained so that
    they are not reinserted.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, max_pages: int = MAX_PAGES, **filters
    ):
        super().__init__(spark, folder, **filters)
        self._max_pages = max_pages
        self.histories = self.table(
            "histories", f"{schemas.HISTORIES}, last_ts timestamp", key=["user_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        edits = super().prepare(stream).withColumn("is_new", F.lit(False))
        return track_earliest_pages(edits, self._max_pages + 1).filter(
            "full_since IS NULL OR just_filled"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.histories.write(batch, batch_id, delete=F.col("just_filled"))

    def result(self) -> DataFrame:
        """Return ``(user_id, page_ids, last_ts)`` for editors within the page limit."""
        return self.histories.read()


class HeavyEditorMonitor(EditStreamJob):
    """Counts distinct articles per editor and writes one alert when a count exceeds ``max_pages``.

    Deduplication state is keyed by editor and page, so a bot's edits are spread across all tasks.
    The separate per-editor state holds only the earliest ``max_pages + 1`` pages.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, max_pages: int = MAX_PAGES, **filters
    ):
        super().__init__(spark, folder, **filters)
        self._max_pages = max_pages
        summary_schema = "user_id bigint, n_pages bigint, heavy_since timestamp"
        self.editors = self.table("editors", summary_schema, key=["user_id"])
        self.alerts = self.table("alerts", summary_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        edits = super().prepare(stream)
        new_pairs = edits.dropDuplicates(["user_id", "page_id"]).withColumn(
            "is_new", F.lit(True)
        )
        flagged_edits = new_pairs.union(edits.withColumn("is_new", F.lit(False)))
        return track_earliest_pages(flagged_edits, self._max_pages + 1).selectExpr(
            "user_id", "n_new AS n_pages", "full_since AS heavy_since", "just_filled"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.editors.write(batch, batch_id)
        self.alerts.write(batch.filter("just_filled"), batch_id)

    def result(self) -> DataFrame:
        """Return ``(user_id, n_pages, heavy_since)`` for every editor."""
        return self.editors.read()


class EditSessions(EditStreamJob):
    """Sessionizes each editor's edits, ending a session at any gap longer than ``gap_seconds``.

    Time is divided into periods of ``gap_seconds``, so an editor's edits within a period always
    belong to one session. Each session is stored once per period it spans, and both tables are
    bucketed by period. A batch therefore reads only the periods near its edits, regardless of how
    many editors it contains. A late-arriving edit can merge two sessions, in which case the merged
    session overwrites the rows of both.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        **filters,
    ):
        super().__init__(spark, folder, **filters)
        self._gap_seconds = gap_seconds
        self.edits = self.table(
            "edits",
            "user_id bigint, page_id bigint, ts timestamp, period bigint",
            bucket_by="period",
        )
        self.sessions = self.table(
            "sessions",
            "user_id bigint, period bigint, first_ts timestamp, last_ts timestamp, "
            "n_revisions bigint, n_pages bigint",
            key=["user_id", "period"],
            bucket_by="period",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_edits = self.edits.write(
            batch.withColumn("period", self._period("ts")), batch_id
        )
        spans = materialize(self._pieces_of_changed_sessions(new_edits, batch_id))
        period_col = F.explode(
            F.sequence(self._period("first_ts"), self._period("last_ts"))
        )
        periods = spans.select(
            "user_id", "session_start", period_col.alias("period")
        ).distinct()
        edits = self.edits.read(
            before=batch_id + 1, matching=periods.select("period").distinct()
        )
        sessions = (
            skew_join(edits, periods, ["user_id", "period"])
            .groupBy("user_id", F.col("session_start").alias("first_ts"))
            .agg(
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n_revisions"),
                F.count_distinct("page_id").alias("n_pages"),
            )
        )
        self.sessions.write(sessions.withColumn("period", period_col), batch_id)

    def result(self) -> DataFrame:
        """Return ``(user_id, first_ts, last_ts, n_revisions, n_pages)``, including open sessions."""
        is_first_period = F.col("period") == self._period("first_ts")
        return self.sessions.read().filter(is_first_period).drop("period")

    def _pieces_of_changed_sessions(
        self, new_edits: DataFrame, batch_id: int
    ) -> DataFrame:
        nearby_periods = F.expr("explode(sequence(period - 1, period + 1)) AS period")
        lookup_keys = new_edits.select("user_id", nearby_periods).distinct()
        existing_sessions = (
            self.sessions.read(before=batch_id, matching=lookup_keys)
            .drop("period")
            .distinct()
        )
        span_cols = ["user_id", "first_ts", "last_ts"]
        spans = existing_sessions.selectExpr(*span_cols, "false AS is_new").union(
            build_edit_spans(new_edits, self._gap_seconds).selectExpr(
                *span_cols, "true"
            )
        )
        is_changed = F.max("is_new").over(
            Window.partitionBy("user_id", "session_start")
        )
        return (
            sessionize_spans(spans, self._gap_seconds)
            .withColumn("changed", is_changed)
            .filter("changed")
        )

    def _period(self, ts_col: str) -> Column:
        return period_number(ts_col, self._gap_seconds)
