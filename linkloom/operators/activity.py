"""Editing activity over time: retention, edit sizes, sessions and trending articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.ranking import add_row_numbers, top_k_per_group
from linkloom.functions.times import MICROS_PER_SECOND, period_number, utc_month
from linkloom.operators.editors import has_human_name, is_registered

SESSION_GAP_SECONDS = 3600


def newcomer_retention(revisions: DataFrame) -> DataFrame:
    """Return ``(cohort_month, months_since, n_editors, retained)`` per monthly editor cohort.

    Edits are first deduplicated to one row per editor and month, so the size of each window
    partition is bounded by the number of months.
    """
    active_months = (
        revisions.filter(is_registered() & has_human_name() & F.col("ts").isNotNull())
        .select("user_id", utc_month("ts").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("n_editors"))
    cohort_size = F.max("n_editors").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retained", F.col("n_editors") / cohort_size)


def revision_size_changes(revisions: DataFrame) -> DataFrame:
    """Return ``(page_id, seq, ts, user_id, bytes, size_change)`` with each edit's size delta.

    Dumps only record the page size after an edit. Duplicate edits are counted once.
    """
    edits = revisions.select("page_id", "ts", "bytes", "user_id").dropna(
        subset=["ts", "bytes"]
    )
    numbered = add_row_numbers(
        edits.distinct(), "page_id", ["ts", "bytes", "user_id"], previous="bytes"
    )
    return numbered.selectExpr(
        "page_id",
        "pos AS seq",
        "ts",
        "user_id",
        "bytes",
        "bytes - previous AS size_change",
    )


def build_edit_spans(
    revisions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``(user_id, period, first_ts, last_ts)`` per editor and ``gap_seconds`` time bucket.

    Edits in the same bucket always belong to one session, so sessionization can run on these
    spans. An editor has at most one span per bucket, regardless of their edit count.
    """
    return revisions.groupBy(
        "user_id", period_number("ts", gap_seconds).alias("period")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def sessionize_spans(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_start`` to spans. A gap longer than ``gap_seconds`` starts a new session.

    Partitioning by editor is safe even for bots: :func:`build_edit_spans` bounds the row count.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("first_ts") - F.unix_micros(previous_end)
    start = F.when(gap <= gap_seconds * MICROS_PER_SECOND, None).otherwise(
        F.col("first_ts")
    )
    with_starts = spans.withColumn("session_start", start)
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def assign_window_blocks(visits: DataFrame, days: int) -> DataFrame:
    """Map each ``(day, page_id, user_id)`` to a sliding-window ``block`` and a day ``offset``.

    A block is ``days`` consecutive window starts, and the offset is relative to the first. A day
    falls in the windows of at most two blocks, so each visit yields two rows for any window length.
    """
    block_start = f"unix_date(day) - pmod(unix_date(day), {days})"
    blocks = visits.selectExpr(
        "*", f"explode(array({block_start}, {block_start} - {days})) AS block"
    )
    return blocks.selectExpr(
        "page_id", "user_id", "block", "unix_date(day) - block AS offset"
    )


def count_editors_per_window(blocks: DataFrame, days: int) -> DataFrame:
    """Return ``(window_start, page_id, n_editors)`` from :func:`assign_window_blocks` output.

    An editor counts toward windows that start on or before their last visit inside the block, and
    toward windows that include their first visit after it.
    """
    editors = blocks.groupBy("page_id", "block", "user_id").agg(
        F.expr(f"max(if(offset < {days}, offset, NULL)) AS last_inside"),
        F.expr(f"min(if(offset < {days}, NULL, offset)) AS first_after"),
    )
    counts = [
        F.expr(f"count_if(last_inside >= {start} OR first_after < {start + days})")
        for start in range(days)
    ]
    return (
        editors.groupBy("page_id", "block")
        .agg(F.array(*counts).alias("counts"))
        .selectExpr("page_id", "block", "posexplode(counts) AS (start, n_editors)")
        .filter("n_editors > 0")
        .selectExpr(
            "date_from_unix_date(block + start) AS window_start", "page_id", "n_editors"
        )
    )


def rank_trending_articles(counts: DataFrame, top: int = 10) -> DataFrame:
    """Return ``(window_start, pos, page_id, n_editors)``: top pages per window by editor count."""
    ranked = top_k_per_group(
        counts, "window_start", [F.desc("n_editors"), "page_id"], top
    )
    return ranked.select("window_start", "pos", "page_id", "n_editors")
