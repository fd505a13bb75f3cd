"""Find related articles by their co-occurrence in editor histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.partitions import with_join_hint, spread
from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import materialize, materialize_with_metrics
from linkloom.core.skew import HotKeys, skew_join
from linkloom.operators.editors import MAX_PAGES
from linkloom.operators.recommend.interactions import filter_by_history_size
from linkloom.operators.recommend.kernels import count_partners

# Approximate number of history entries that a task processes per block.
_WORK_PER_BLOCK = 1_000_000


def find_coedited_articles(
    interactions: DataFrame,
    top: int = 10,
    min_shared: int = 2,
    max_pages: int = MAX_PAGES,
    block_work: int = _WORK_PER_BLOCK,
) -> DataFrame:
    """For each page, find the ``top`` pages that share the most editors with it.

    Returns ``(page_id, pos, other_id, n_shared, jaccard)``. Editors with more than ``max_pages``
    pages are treated as bots and excluded from all counts.

    To avoid building a table of all page pairs, pages are hash-partitioned into blocks whose
    editors' histories total about ``block_work`` entries. A block receives each of those histories
    once and emits only the top neighbors of its pages. A page with too many editors for one block
    is salted across several, and the partial counts are summed.
    """
    pairs, metrics = materialize_with_metrics(
        filter_by_history_size(interactions, 1, max_pages), work=F.sum("size")
    )
    page_stats = materialize(
        pairs.groupBy("page_id")
        .agg(
            F.count("*").alias("n_editors"),
            F.ceil(F.sum("size") / block_work).alias("n_parts"),
        )
        .filter(F.col("n_editors") >= min_shared)
    )
    n_blocks = (metrics["work"] or 0) // block_work + 1
    # Negative block ids identify the parts of salted pages.
    block_id = F.expr(
        f"""if(n_parts = 1, pmod(xxhash64(page_id), {n_blocks}),
            -1 - shiftrightunsigned(xxhash64(page_id, pmod(xxhash64(user_id), n_parts)), 1))"""
    )
    block_histories = (
        skew_join(pairs, page_stats, "page_id")
        .select("user_id", "page_id", "n_parts")
        .repartition("user_id")
        .groupBy("user_id", block_id.alias("block"))
        .agg(F.collect_list("page_id").alias("own"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("block", "own")).alias("parts"))
        .selectExpr("sort_array(flatten(parts.own)) AS pages", "parts")
        .select("pages", F.inline("parts"))
    )
    pair_counts = (
        spread(block_histories, "block")
        .groupBy("block")
        .applyInArrow(
            lambda histories: count_partners(histories, top, min_shared),
            "page_id bigint, other_id bigint, n_shared bigint",
        )
        .groupBy("page_id", "other_id")
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    )
    neighbors = top_k_per_group(
        pair_counts, "page_id", [F.desc("n_shared"), "other_id"], top
    )
    other_stats = page_stats.selectExpr("page_id AS other_id", "n_editors AS n_other")
    hot_keys = HotKeys(pairs.selectExpr("page_id AS other_id"), "other_id")
    jaccard = F.expr("n_shared / (n_editors + n_other - n_shared) AS jaccard")
    return hot_keys.join(
        neighbors.join(with_join_hint(page_stats), "page_id"), other_stats
    ).select("page_id", "pos", "other_id", "n_shared", jaccard)
