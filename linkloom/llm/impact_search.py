"""Exact top-k search by inner product, over an impact-ordered inverted index.

Each non-zero component of an integer vector is a posting for its dimension. Its impact is its value
quantized to three significant bits, and postings with the same shard, dimension and impact form a
segment. ``score_at_a_time`` scans a shard's segments in descending order of impact.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.partitions import spread, get_task_count
from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import materialize, materialize_with_count
from linkloom.llm.common.tables import ensure_file_backed
from linkloom.llm.score_at_a_time import ROSTER_DIM, search_shard

_MIN_SHARD, _MAX_SHARD = 1 << 13, 1 << 16
_MIN_QUERY_BLOCK = 1 << 7
_MAX_QUERY_BLOCK = 1 << 14


class ImpactIndex(NamedTuple):
    """A materialized table of ``(shard, dim, impact, members, values)`` and its shard count."""

    segments: DataFrame
    n_shards: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, mapping each ``embedding`` component x to floor(``scale`` * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A finite
    component that overflows a long after scaling raises an error. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"
    overflow_error = (
        f"raise_error('vector ' || vec_id || ' is too long for a scale of {scale}')"
    )
    scaled = f"if(abs(double(x) * {scale}) < {2**63}D, floor(double(x) * {scale}), {overflow_error})"
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.selectExpr(
        "bigint(vec_id) vec_id", f"transform(embedding, x -> {scaled}) vector"
    )


def build_index(vectors: DataFrame, shard_size: int | None = None) -> ImpactIndex:
    """Build an inverted index over ``(vec_id, vector)`` rows. Duplicates are separate candidates.

    Every query is sent to every shard, so the default shard size is the largest that keeps all
    cores busy. Rows are sharded by a hash of their position, so duplicates cannot skew a shard.
    """
    vectors = ensure_file_backed(vectors.select("vec_id", "vector"))
    n_vectors = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(max(n_vectors // cores, _MIN_SHARD), _MAX_SHARD)
    n_shards = max(1, -(-n_vectors // shard_size))
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    sharded = vectors.withColumn("shard", F.pmod(position_hash, F.lit(n_shards)))
    member_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy("vec_id")) - 1
    )
    postings = (
        spread(sharded, "shard")
        .withColumn("member", member_index)
        .select(
            "shard", "member", F.posexplode(F.array_prepend("vector", F.col("vec_id")))
        )
        .selectExpr("shard", "member", f"pos + {ROSTER_DIM} AS dim", "col AS value")
        .filter(f"value != 0 OR dim = {ROSTER_DIM}")
    )
    impact = F.when(F.col("dim") == ROSTER_DIM, 0.0).otherwise(
        _quantize_impact(F.col("value"))
    )
    segments = postings.groupBy("shard", "dim", impact.alias("impact")).agg(
        F.collect_list("member").alias("members"),
        F.collect_list("value").alias("values"),
    )
    return ImpactIndex(materialize(segments), n_shards)


def top_inner_products(index: ImpactIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` matches per query as ``(query_id, rank, vec_id, score)``.

    ``queries`` has ``(vec_id, vector)``. Ties are broken by the smaller id. Rows with the query's
    own id are excluded, and a query with fewer than ``k`` candidates returns all of them. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long. Identical queries are
    deduplicated, and distinct queries with the same id share one ranking. The result is empty if
    there are no vectors or no queries.

    A few shards are searched first. Their k-th score is a lower bound for the remaining shards,
    which lets those terminate early instead of each returning ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_queries = materialize_with_count(
        queries.selectExpr("vec_id AS query_id", "vector").distinct()
    )
    n_initial_shards = math.isqrt(index.n_shards)
    unbounded = queries.withColumn("floor", F.lit(None).cast("long"))
    top_k = _rank_results(
        _search_shards(index, range(n_initial_shards), unbounded, n_queries, k), k
    )
    if remaining_shards := range(n_initial_shards, index.n_shards):
        top_k = materialize(top_k)
        lower_bounds = top_k.filter(F.col("pos") == k).selectExpr(
            "query_id", "score AS floor"
        )
        candidates = _search_shards(
            index,
            remaining_shards,
            queries.join(lower_bounds, "query_id", "left"),
            n_queries,
            k,
        )
        top_k = _rank_results(top_k.drop("pos").unionByName(candidates), k)
    return top_k.selectExpr("query_id", "pos AS rank", "vec_id", "score")


def _quantize_impact(value: Column) -> Column:
    """Return the midpoint of the bucket of values with the same sign and three leading bits."""
    magnitude = F.abs(value.cast("double"))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(magnitude)) - 2, F.lit(0)))
    return F.signum(value) * (F.floor(magnitude / step) * step + (step - 1) / 2)


def _search_shards(
    index: ImpactIndex, shards: range, queries: DataFrame, n_queries: int, k: int
) -> DataFrame:
    """Return each shard's top matches per query, cogrouping by shard and query block."""
    n_tasks = get_task_count(index.segments)
    blocks_for_parallelism = min(
        -(-n_tasks // len(shards)), n_queries // _MIN_QUERY_BLOCK
    )
    n_blocks = max(1, blocks_for_parallelism, -(-n_queries // _MAX_QUERY_BLOCK))
    index_side = index.segments.filter(
        F.col("shard").between(shards[0], shards[-1])
    ).withColumn("block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))"))
    query_side = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id", "vector"), F.lit(n_blocks))
    )
    query_side = query_side.withColumn(
        "shard", F.expr(f"explode(sequence({shards[0]}L, {shards[-1]}L))")
    )
    index_side, query_side = (
        side.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for side in (index_side, query_side)
    )
    return index_side.cogroup(query_side).applyInArrow(
        lambda segments, query_block: search_shard(segments, query_block, k),
        "query_id long, vec_id long, score long",
    )


def _rank_results(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
