"""Content-based baseline that ranks articles by BM25 over titles, links and categories."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linkloom.core.groups import Groups
from linkloom.core.partitions import with_join_hint, get_task_count_for_rows
from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.core.skew import skew_join
from linkloom.operators.recommend.metrics import LIST_LENGTH
from linkloom.operators.recommend.term_index import SERIAL_BITS, idf_odds, search_shard
from linkloom.schemas import ARTICLE_NS

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Target term counts per article shard and per profile block, and the minimum to justify a task.
_SHARD_TERMS = 5_000_000
_BLOCK_TERMS = 5_000_000
_FEWEST_BLOCK_TERMS = 20_000
# Maximum number of terms across an editor's articles that can be collected into a single row.
_LONGEST_PROFILE = 1_000_000
_TERM_BUCKETS = 4096
_PAIR_KEYS = ["user_id", "page_id"]


def extract_article_terms(
    articles: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return distinct ``(page_id, term)`` for article titles, linked titles and categories."""
    raw_terms = (
        links.filter(F.col("target_ns") == ARTICLE_NS)
        .selectExpr("src AS page_id", "target_title AS term")
        .union(categories.select("page_id", "category"))
        .union(articles.select("page_id", "title"))
    )
    terms = raw_terms.filter("term != ''").distinct()
    return skew_join(terms, articles.select("page_id"), "page_id", "left_semi")


def bm25_recommendations(
    terms: DataFrame, n_articles: int, train: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(user_id, pos, page_id, score)`` for each editor's exact top ``k`` unseen articles.

    An editor's query is the set of terms of their articles in ``train``. Each task scores one block
    of editors against one shard of articles and emits only its top results. This avoids building an
    editor-candidate table, except for the few editors whose terms do not fit in one row. Ties at
    the cutoff are broken arbitrarily.
    """
    terms, n_terms = materialize_with_count(terms)
    articles = materialize(_encode_articles(terms, n_articles / max(n_terms, 1)))
    train_pairs = train.select(*(F.col(name).cast("long") for name in _PAIR_KEYS))
    edited = materialize(skew_join(train_pairs, articles.drop("norm"), "page_id"))
    editor_groups = Groups(edited, "user_id", _LONGEST_PROFILE, weight="size(terms)")
    profiles = (
        editor_groups.small(edited)
        .repartition(get_task_count_for_rows(edited, editor_groups.total), "user_id")
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(array_distinct(flatten(collect_list(terms)))) AS terms"),
            F.collect_set("page_id").alias("own"),
        )
    )
    recs = _top_k_by_shard(
        profiles, articles, n_articles, n_terms // _SHARD_TERMS + 1, k
    )
    if editor_groups.any_large:
        recs = recs.union(
            _top_k_by_join(editor_groups.large(edited), articles, n_articles, k)
        )
    return recs


def _encode_articles(terms: DataFrame, inverse_avg_length: float) -> DataFrame:
    """Return ``(page_id, terms, norm)`` with sorted term ids and the BM25 length normalization."""
    terms = terms.filter("page_id IS NOT NULL")
    bucket = f"pmod(xxhash64(term), {_TERM_BUCKETS})"
    serial = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY term) * {_TERM_BUCKETS}L"
    )
    doc_freqs = terms.groupBy("term").count()
    ids = doc_freqs.selectExpr(
        "term", f"shiftleft(count, {SERIAL_BITS}) + {serial} + {bucket} AS id"
    )
    norm = (K1 + 1) / (1 + K1 * (1 - B + B * (F.count("*") * inverse_avg_length)))
    return (
        skew_join(terms, ids, "term", "left")
        .groupBy(F.col("page_id").cast("long").alias("page_id"))
        .agg(F.sort_array(F.collect_list("id")).alias("terms"), norm.alias("norm"))
    )


def _top_k_by_shard(
    profiles: DataFrame, articles: DataFrame, n_articles: int, n_shards: int, k: int
) -> DataFrame:
    """Find each editor's top ``k`` articles by searching every shard and merging the results.

    Articles are hash-partitioned, so the first pass fetches only ``k / n_shards`` results per shard
    plus a margin. Editors whose merged list exhausts any shard's results are retried against all
    shards at the full depth ``k``.
    """

    def search(
        queries: DataFrame, n_editors: int, n_terms: int, depth: int
    ) -> DataFrame:
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(math.ceil(n_cores / n_shards), n_terms // _FEWEST_BLOCK_TERMS)
        n_blocks = max(n_terms // _BLOCK_TERMS + 1, min_blocks)

        def group_by_tile(
            df: DataFrame, block_expr: str, shard_expr: str
        ) -> GroupedData:
            assigned = df.selectExpr(
                "*", f"{block_expr} AS block", f"{shard_expr} AS shard"
            )
            tiles = assigned.selectExpr(
                *df.columns, f"int(block * {n_shards} + shard) AS tile"
            )
            return tiles.repartitionById(n_blocks * n_shards, F.col("tile")).groupBy(
                "tile"
            )

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return search_shard(block, shard, n_articles, depth)

        hash_bucket = "pmod(xxhash64({}), {})".format
        replicate = "explode(sequence(0, {} - 1))".format
        results = (
            group_by_tile(
                queries, hash_bucket("user_id", n_blocks), replicate(n_shards)
            )
            .cogroup(
                group_by_tile(
                    articles, replicate(n_blocks), hash_bucket("page_id", n_shards)
                )
            )
            .applyInArrow(
                search_tile, "user_id bigint, pages array<bigint>, scores array<double>"
            )
        )
        if n_shards > 1:
            results = results.repartition(
                get_task_count_for_rows(queries, n_editors * n_shards * depth),
                "user_id",
            )
        hits = results.selectExpr(
            "*", "posexplode(pages) AS (index, page_id)"
        ).selectExpr(
            "user_id",
            "index + 1 AS pos",
            "page_id",
            "scores[index] AS score",
            f"index + 1 = {depth} AS is_last_offer",
        )
        return hits if n_shards == 1 else _top_k_per_user(hits, k).select(hits.columns)

    size_aggs = {
        "n_editors": F.count("*"),
        "n_terms": F.expr("coalesce(sum(size(terms)), 0L)"),
    }
    profiles, metrics = materialize_with_metrics(profiles, **size_aggs)
    depth = min(k, math.ceil(k / n_shards + 4 * math.sqrt(k / n_shards)) + 2)
    recs = search(profiles, **metrics, depth=depth)
    if depth < k:
        recs = materialize(recs)
        retry_users = recs.filter(f"is_last_offer AND pos < {k}").select("user_id")
        retry_users = with_join_hint(materialize(retry_users))
        retry_profiles, metrics = materialize_with_metrics(
            profiles.join(retry_users, "user_id", "semi"), **size_aggs
        )
        if metrics["n_editors"]:
            recs = recs.join(retry_users, "user_id", "anti").union(
                search(retry_profiles, **metrics, depth=k)
            )
    return recs.drop("is_last_offer")


def _top_k_by_join(
    edited: DataFrame, articles: DataFrame, n_articles: int, k: int
) -> DataFrame:
    """Find the top ``k`` articles with a join on term, for editors with oversized profiles.

    These editors share terms with much of the wiki, so each is distributed across all tasks.
    """
    profiles = materialize(
        edited.selectExpr("user_id", "explode(terms) AS term").distinct()
    )
    postings = articles.selectExpr("page_id", "norm", "explode(terms) AS term")
    idf = F.log1p(idf_odds(F.shiftright("term", SERIAL_BITS), n_articles))
    scored = (
        skew_join(postings, with_join_hint(profiles), "term")
        .groupBy(_PAIR_KEYS)
        .agg(F.sum(idf * F.col("norm")).alias("score"))
        .join(edited.select(_PAIR_KEYS), _PAIR_KEYS, "left_anti")
    )
    return _top_k_per_user(scored, k).select("user_id", "pos", "page_id", "score")


def _top_k_per_user(scored: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scored, "user_id", [F.desc("score"), "page_id"], k)
