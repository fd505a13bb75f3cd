"""Mine hard negatives: candidates with a different label that score slightly below a positive.

The score window's upper bound excludes likely mislabelled positives, and its lower bound excludes
easy negatives. Every anchor is scored exactly against every candidate, in two passes over a grid of
bounded-size tiles: one for the positives, and one for the negatives within their score windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linkloom.core.ranking import top_k_per_group
from linkloom.core.scratch import materialize, materialize_with_metrics
from linkloom.functions.vectors import length
from linkloom.llm.negatives.tiles import (
    SELECTION_SCHEMA,
    best_negatives,
    best_positives,
)

N_POSITIVES = 5
N_NEGATIVES = 10
WINDOW_PERCENT = (30, 90)

# Target number of vector components per tile side, and maximum number of anchors per tile.
_TILE_COMPONENTS, _TILE_ANCHORS = 1 << 21, 1 << 13
# Estimated per-row overhead, measured in vector components.
_ROW_OVERHEAD = 8
_MIN_ROWS_PER_TASK = 1024
_MAX_TASKS = 100_000
_MAX_SCORE = 2**63 * 0.999999
_BEST_FIRST_ORDER = ("falling_score", "vec_id")


def quantize_labelled_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize embeddings to ``(vec_id, label, vector)``.

    Each ``embedding`` component x becomes floor(``scale`` * x). Rows with a null id, label or
    vector, or with a null or non-finite component, are dropped. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    return valid_df.selectExpr(
        "vec_id",
        "label",
        f"transform(embedding, x -> floor(double(x) * {scale})) AS vector",
    )


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """Mine training triplets. Both inputs come from :func:`quantize_labelled_embeddings`.

    An anchor's positives are its top ``n_positives`` candidates by inner product with the same
    label and a different id. Each positive is paired with the top ``n_negatives`` candidates with a
    different label whose score is within ``window_percent`` of the positive's, bounds inclusive.
    Ties are broken by the smaller id. The result is
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank)``.

    A positive with no negatives in its window yields no rows, as does an empty input. Duplicate
    candidates and anchors are counted separately. Shorter vectors are zero-padded. Vectors whose
    norms are large enough for a score to overflow a long are rejected.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "the counts must be positive, and the window within 0 to 100 percent"
        )
    candidate_vectors = _VectorTable.of(candidates, "row")
    anchor_vectors = _VectorTable.of(anchors, "anchor")
    if candidate_vectors.longest * anchor_vectors.longest > _MAX_SCORE:
        raise ValueError("scores could exceed 64 bits; scale the vectors down")
    grid = _TileGrid(candidate_vectors, anchor_vectors)

    matches = grid.search(anchor_vectors.table, best_positives, n_positives)
    positives = (
        top_k_per_group(matches, "anchor", _BEST_FIRST_ORDER, n_positives)
        .groupBy("anchor")
        .agg(F.expr("sort_array(collect_list(struct(pos, vec_id, score))) AS best"))
        .selectExpr(
            "anchor", "best.vec_id AS positive_ids", "best.score AS positive_scores"
        )
    )
    anchor_positives = materialize(anchor_vectors.table.join(positives, "anchor"))

    matches = grid.search(
        anchor_positives.drop("positive_ids"),
        best_negatives,
        n_negatives,
        window_percent,
    )
    negatives = top_k_per_group(
        matches, F.struct("anchor", "positive_rank"), _BEST_FIRST_ORDER, n_negatives
    )
    anchor_lookup = anchor_positives.selectExpr(
        "anchor", "vec_id AS anchor_id", "positive_ids", "positive_scores"
    )
    return negatives.join(anchor_lookup, "anchor").selectExpr(
        "anchor_id",
        "element_at(positive_ids, int(positive_rank)) AS positive_id",
        "pos AS rank",
        "vec_id AS negative_id",
        "element_at(positive_scores, int(positive_rank)) AS positive_score",
        "score AS negative_score",
        "int(positive_rank) AS positive_rank",
    )


class _VectorTable(NamedTuple):
    """A materialized table of vectors, with its row count, maximum dimension and maximum norm."""

    table: DataFrame
    size: int
    width: int
    longest: float

    @classmethod
    def of(cls, vectors: DataFrame, id_col: str) -> _VectorTable:
        """Materialize ``vectors`` with a unique ``id_col``, so duplicates cannot skew a tile."""
        numbered = vectors.selectExpr(
            f"monotonically_increasing_id() AS {id_col}",
            "bigint(vec_id) AS vec_id",
            "string(label) AS label",
            "cast(vector AS array<bigint>) AS vector",
        )
        table, metrics = materialize_with_metrics(
            numbered,
            size=F.count("*"),
            width=F.max(F.size("vector")),
            longest=F.max(length("vector")),
        )
        return cls(table, **{name: value or 0 for name, value in metrics.items()})


class _TileGrid:
    """A grid of anchor blocks by candidate shards, both hash-partitioned regardless of label."""

    def __init__(self, candidates: _VectorTable, anchors: _VectorTable):
        rows_per_side = max(
            1,
            _TILE_COMPONENTS // (max(candidates.width, anchors.width) + _ROW_OVERHEAD),
        )
        cores = candidates.table.sparkSession.sparkContext.defaultParallelism
        shards_for_parallelism = min(cores, candidates.size // _MIN_ROWS_PER_TASK)
        self._rows = candidates.table
        self._counts = {
            "block": max(
                1, math.ceil(anchors.size / min(rows_per_side, _TILE_ANCHORS))
            ),
            "shard": max(
                1, math.ceil(candidates.size / rows_per_side), shards_for_parallelism
            ),
        }

    def search(
        self, anchors: DataFrame, select_fn: Callable[..., pa.Table], *args
    ) -> DataFrame:
        """Apply ``select_fn(block, shard, *args)`` to each tile and return the selected rows."""
        blocks = self._tiled(anchors, "anchor", "block", "shard")
        shards = self._tiled(self._rows, "row", "shard", "block")
        tiles = blocks.cogroup(shards)
        selected = tiles.applyInArrow(
            lambda block, shard: select_fn(block, shard, *args), SELECTION_SCHEMA
        )
        return selected.withColumn("falling_score", -F.col("score"))

    def _tiled(
        self, vectors: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        replicated = vectors.selectExpr(
            "*",
            f"pmod(xxhash64({id_col}), {self._counts[hash_axis]}L) AS {hash_axis}",
            f"explode(sequence(0L, {self._counts[replicate_axis] - 1}L)) AS {replicate_axis}",
        )
        # Tiles are hash-partitioned, so using more tasks than tiles reduces collisions.
        n_tasks = min(2 * math.prod(self._counts.values()), _MAX_TASKS)
        return replicated.repartition(n_tasks, "block", "shard").groupBy(
            "block", "shard"
        )
