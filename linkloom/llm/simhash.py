"""Near-duplicate text detection using SimHash fingerprints.

Identical fingerprints are deduplicated first. The top levels of a vantage-point tree then partition
the distinct fingerprints into overlapping shards, and each task builds the rest of the tree for its
shard. No close pair is missed, but each task emits only a spanning forest of the pairs it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.partitions import spread
from linkloom.core.scratch import materialize, materialize_with_count
from linkloom.core.skew import skew_join
from linkloom.llm.common.batches import map_texts
from linkloom.llm.common.groups import UnionFind, find_linked_components
from linkloom.llm.common.tables import (
    bounded_sample,
    repartition_across_cores,
    unique_column_name,
)
from linkloom.llm.vantage_tree import ShardTree, find_close_pairs

HASH_SEED = 42
SHARD_SIZE = 1 << 21
# Fingerprints sampled per shard to build the top of the tree, and the cap on the total sample.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 1 << 21
MAX_DISTANCE = 10

_MIN_SHARD_SIZE = 1 << 10
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle is
    counted. A text with fewer than ``shingle_words`` words forms a single shingle, and a text that
    is null or has no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_compute_fingerprint(text, shingle_words) for text in texts), "<i8"
        )

    return map_texts(compute_fingerprints, text, "long")


def find_near_duplicate_texts(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts are
    duplicates of each other. Each row is fingerprinted on its own text, even if its id is
    duplicated. ``component_id`` is null only if every id in the component is null. Very long texts
    are hashed in full, in batches. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, representatives = _find_representatives(
        documents, shingle_words, max_distance
    )
    return skew_join(fingerprints, representatives, "fingerprint").selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicate_texts(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_texts` component.

    All columns are preserved, and empty input produces empty output.
    """
    _, representatives = _find_representatives(documents, shingle_words, max_distance)
    *join_keys, row_number_col = (
        unique_column_name(documents, name) for name in ("id", "row_hash", "copy")
    )

    def build_key_columns(row_key: Column) -> dict[str, Column]:
        return dict(zip(join_keys, [F.nvl(row_key.doc_id, F.lit(0)), row_key.row_hash]))

    keys_to_keep = (
        representatives.filter("leader = first")
        .withColumns(build_key_columns(F.col("leader")))
        .select(join_keys)
    )
    # Duplicate rows are dropped before the shuffle, and the join reuses the window's sort order.
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
    numbered_df = documents.withColumns(
        build_key_columns(_row_identity_key())
    ).withColumn(row_number_col, row_number)
    return (
        numbered_df.filter(F.col(row_number_col) == 1)
        .join(keys_to_keep, join_keys, "left_semi")
        .drop(*join_keys, row_number_col)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1,
        n_fingerprints
        / min(shard_size, max(_MIN_SHARD_SIZE, n_fingerprints // n_cores)),
    )
    sample_size = min(MAX_SAMPLE, int(n_shards * SAMPLE_PER_SHARD))
    sample = _fingerprints_as_uint64(
        bounded_sample(
            fingerprints, n_fingerprints, sample_size, "fingerprint"
        ).toArrow()
    )
    tree = ShardTree.grow(sample, max_distance, len(sample) / n_shards)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, 100)):
            for shard, points in tree.route(
                _fingerprints_as_uint64(pa.Table.from_batches(buffered_batches))
            ):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(points), shard),
                        "fingerprint": points.view(np.int64),
                    }
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_fingerprints_as_uint64(shard))
        union_find = UnionFind(len(points))
        for pairs in find_close_pairs(
            points, tree.branches[shard["shard"][0].as_py()], max_distance
        ):
            union_find.link(*pairs)
        members = points.view(np.int64)
        roots = members[union_find.roots()]
        return pa.table(
            {"src": members[members != roots], "dst": roots[members != roots]}
        )

    sharded_df = fingerprints.mapInArrow(assign_shards, "shard long, fingerprint long")
    return (
        spread(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "src long, dst long")
    )


def _find_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the representative rows of each distinct fingerprint.

    ``first`` is the smallest row key with that fingerprint, and ``leader`` is the smallest row key
    in its connected component.
    """
    texts = repartition_across_cores(documents.select("doc_id", "text"))
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        texts.select(_row_identity_key().alias("identity"), fingerprint)
    )
    distinct_df, n_distinct = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = find_linked_components(
        link_similar_fingerprints(distinct_df, n_distinct, max_distance)
    )
    clustered_df = materialize(
        distinct_df.join(
            components, F.col("fingerprint") == F.col("member"), "left"
        ).select(
            "fingerprint", "first", F.coalesce("group", "fingerprint").alias("group")
        )
    )
    representatives = clustered_df.groupBy("group").agg(F.min("first").alias("leader"))
    return fingerprints, skew_join(clustered_df, representatives, "group")


def _row_identity_key() -> Column:
    """Build a key that identifies a row by its id and text, and sorts by id with nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(doc_id, text) AS row_hash)"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _fingerprints_as_uint64(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
