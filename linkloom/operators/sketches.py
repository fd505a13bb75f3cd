"""Approximate distinct counts of editors and pages using bounded-size HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.skew import skew_join
from linkloom.functions.times import utc_year
from linkloom.operators.editors import MAX_PAGES

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.1%.
LOG_REGISTERS = 13


def estimate_editor_pages(
    revisions: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Flag likely undeclared bots in one shuffle, as ``(user_id, est_pages, likely_heavy)``."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("page_id", LOG_REGISTERS))
    page_counts = revisions.groupBy("user_id").agg(estimate.alias("est_pages"))
    return page_counts.withColumn("likely_heavy", F.col("est_pages") > max_pages)


def summarize_project_editors(revisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(category, year, editors)``, where ``editors`` is a mergeable HLL sketch."""
    edits = revisions.select("page_id", "user_id", utc_year("ts").alias("year"))
    return (
        skew_join(edits, labels, "page_id")
        .groupBy("category", "year")
        .agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("editors"))
    )


def estimate_project_editors(sketches: DataFrame) -> DataFrame:
    """Merge sketches into ``(category, period, est_editors)`` for each year and for "all"."""
    periods = F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("editors")).alias("est_editors"))
    )
