"""Filter revisions and editors, and build per-editor page histories."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.functions.times import timestamp_literal

# Default thresholds for filtering revisions and editors.
MIN_DATE = "2015-02-01"
MIN_BYTES = 50
MAX_PAGES = 1000
MAX_REPEATS = 20


def is_registered() -> Column:
    """Match registered users. Anonymous edits have a null user id and imported edits have id 0."""
    return F.col("user_id") != 0


def has_human_name() -> Column:
    """Match names without the case-insensitive substring "bot". This also excludes "Abbot"."""
    return ~F.col("user_name").rlike("(?i)bot")


def revision_rules(
    min_date: str | date = MIN_DATE,
    min_bytes: int = MIN_BYTES,
    minor: bool | None = False,
) -> dict[str, Column]:
    """Return the predicates a revision must pass, keyed by rejection reason. Null is a failure."""
    return {
        "no_user": is_registered(),
        "minor": F.lit(True) if minor is None else F.col("minor") == minor,
        "bot_name": has_human_name(),
        "too_old": F.col("ts") > timestamp_literal(min_date),
        "too_small": F.col("bytes") >= min_bytes,
    }


def passes_revision_rules(
    min_date: str | date = MIN_DATE,
    min_bytes: int = MIN_BYTES,
    minor: bool | None = False,
) -> Column:
    """Return a predicate that is true when a revision satisfies every rule."""
    return reduce(and_, revision_rules(min_date, min_bytes, minor).values())


def filter_revisions(
    revisions: DataFrame,
    min_date: str | date = MIN_DATE,
    min_bytes: int = MIN_BYTES,
    minor: bool | None = False,
) -> DataFrame:
    """Keep edits by registered non-bot users after ``min_date`` with page size >= ``min_bytes``.

    ``minor=True`` keeps only minor edits, ``False`` only non-minor edits and ``None`` both.
    """
    return revisions.filter(passes_revision_rules(min_date, min_bytes, minor))


def aggregate_page_edits(revisions: DataFrame) -> DataFrame:
    """Return ``(user_id, page_id, first_ts, last_ts, n_revisions)`` per editor and page."""
    return revisions.groupBy("user_id", "page_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_revisions"),
    )


def editor_activity(revisions: DataFrame) -> DataFrame:
    """Return ``(user_id, n_revisions, n_pages)`` per editor."""
    return _aggregate_activity(aggregate_page_edits(revisions))


def find_heavy_editors(revisions: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return ``(user_id, n_pages)`` for presumed bots: editors of more than ``max_pages`` pages."""
    counts = revisions.groupBy("user_id").agg(
        F.count_distinct("page_id").alias("n_pages")
    )
    return counts.filter(F.col("n_pages") > max_pages)


def drop_heavy_editors(df: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Remove presumed bots from any DataFrame with ``user_id`` and ``page_id`` columns."""
    return skew_join(df, find_heavy_editors(df, max_pages), "user_id", "left_anti")


def editor_histories(revisions: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return ``(user_id, page_ids)`` with each editor's pages sorted by first edit, then by id.

    Presumed bots are removed before the arrays are collected, so none is longer than ``max_pages``.
    """
    return EditorPages(revisions).histories(max_pages)


def unique_histories(
    revisions: DataFrame, max_pages: int = MAX_PAGES, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Return histories of editors with few repeat edits and as many distinct titles as pages."""
    return EditorPages(revisions).histories(max_pages, max_repeats)


def editor_page_sets(
    revisions: DataFrame,
    min_pages: int = 10,
    max_pages: int = 200,
    repeats_below: int = 10,
) -> DataFrame:
    """Return ``user_id`` and sorted ``page_ids`` for moderately active editors with few repeats."""
    return (
        unique_histories(revisions, max_pages, repeats_below - 1)
        .filter(F.size("page_ids") >= min_pages)
        .withColumn("page_ids", F.sort_array("page_ids"))
    )


class EditorPages:
    """Filtered revisions, aggregated to one row per editor and page and materialized for reuse."""

    def __init__(self, revisions: DataFrame):
        self._revisions = revisions
        self._edits = materialize(aggregate_page_edits(revisions).drop("last_ts"))

    def activity(self) -> DataFrame:
        """Return ``(user_id, n_revisions, n_pages)`` per editor."""
        return _aggregate_activity(self._edits)

    def histories(self, max_pages: int, max_repeats: int | None = None) -> DataFrame:
        """Return ordered page lists. ``max_repeats`` adds the :func:`unique_histories` filters."""
        editors = self.activity()
        if max_repeats is None:
            excluded_editors = editors.filter(F.col("n_pages") > max_pages)
        else:
            n_titles = F.count_distinct("page_title").alias("n_titles")
            title_counts = self._revisions.groupBy("user_id").agg(n_titles)
            excluded_editors = editors.join(title_counts, "user_id").filter(
                (F.col("n_pages") > max_pages)
                | (F.col("n_titles") != F.col("n_pages"))
                | (F.col("n_revisions") - F.col("n_pages") > max_repeats)
            )
        valid_edits = skew_join(
            self._edits, excluded_editors.select("user_id"), "user_id", "left_anti"
        )
        sorted_pages = F.sort_array(F.collect_list(F.struct("first_ts", "page_id")))
        return valid_edits.groupBy("user_id").agg(
            sorted_pages["page_id"].alias("page_ids")
        )


def editor_activity_histogram(revisions: DataFrame, below: int = 500) -> DataFrame:
    """Return ``(n_pages, n_users)``: the number of editors for each page count under ``below``."""
    editors = editor_activity(revisions).filter(F.col("n_pages") < below)
    return editors.groupBy("n_pages").agg(F.count("*").alias("n_users"))


def revision_stage_counts(
    revisions: DataFrame, max_pages: int = MAX_PAGES, **filter_kwargs
) -> DataFrame:
    """Return ``(stage, n_revisions, n_users)`` by the first rule each revision fails, or "kept".

    ``filter_kwargs`` are as in :func:`filter_revisions`. Every stage has a row, even if empty.
    """
    rules = revision_rules(**filter_kwargs)
    failures = [F.when(~rule.eqNullSafe(True), stage) for stage, rule in rules.items()]
    per_user = (
        revisions.withColumn("stage", F.coalesce(*failures, F.lit("kept")))
        .groupBy("stage", "user_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("count(DISTINCT if(stage = 'kept', page_id, NULL)) AS n_pages"),
        )
    )
    stage = F.when(F.col("n_pages") > max_pages, "heavy_editor").otherwise(
        F.col("stage")
    )
    totals = [
        F.struct(
            F.lit(name).alias("stage"),
            F.coalesce(F.sum(F.when(stage == name, F.col("n"))), F.lit(0)).alias(
                "n_revisions"
            ),
            F.count(F.when(stage == name, F.col("user_id"))).alias("n_users"),
        )
        for name in [*rules, "heavy_editor", "kept"]
    ]
    return per_user.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def _aggregate_activity(edits: DataFrame) -> DataFrame:
    return edits.groupBy("user_id").agg(
        F.sum("n_revisions").alias("n_revisions"), F.count("*").alias("n_pages")
    )
