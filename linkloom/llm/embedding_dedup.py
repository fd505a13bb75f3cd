"""Semantic deduplication: find embeddings whose cosine similarity is above a threshold.

Identical vectors are first deduplicated and counted. Spherical k-means partitions the vectors into
cells, and only vectors in the same cell are compared. A vector near a boundary is assigned to
several of its nearest cells (multi-probe), so pairs that straddle the boundary are still compared.

Large cells are split into blocks, and each block pair (tile) is one matrix multiplication in a
task. Vectors within half the threshold angle of their centroid form a clique (the ``crowd``
column). The triangle inequality guarantees that they all match each other, so even a huge group of
near-duplicates needs no pairwise comparisons among its members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.partitions import spread
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.llm.common.batches import to_matrix
from linkloom.llm.common.groups import UnionFind, find_linked_components
from linkloom.llm.common.tables import bounded_sample
from linkloom.llm.spherical_kmeans import (
    SCORES_PER_BATCH,
    prune_probe_cells,
    fit_centroids,
    find_nearest_centroids,
    normalize_rows,
)

# Sample size for fitting centroids: vectors per cell, and a cap on the total number of values.
SAMPLE_PER_CELL, MAX_SAMPLE_VALUES = 16, 1 << 24
# A probe count that exceeds any possible number of cells.
PROBE_ALL_CELLS = MAX_SAMPLE_VALUES

_GROUP_KEYS = ["label", "width"]
_MIN_BLOCK_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9
_IS_COMPARABLE_SQL = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# 128-bit hash of label and vector, used as the join key so that joins need not carry the vector.
_DIGEST_SQL = (
    "struct(xxhash64(label, vector) AS high, xxhash64(width, vector, label) AS low)"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    probes: int = 4,
    block_size: int = 4096,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two vectors with the same label and dimension are linked if they share one of their ``probes``
    cells and their cosine similarity is at least ``threshold``. There are no false positives, and
    false negatives are rare. ``component_id`` is the smallest id in the connected component, and
    the row with that id is ``kept``. With ``probes=PROBE_ALL_CELLS``, a vector is assigned to every
    cell that could be the nearest cell of a match, so no link is missed. In high dimensions that
    means most cells, so this setting is best for validation on moderately sized tables.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are linked to each other. A null id is never used as a
    component id and is never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or min(probes, block_size) < 1:
        raise ValueError(
            "threshold must be a cosine, and probes and block_size positive"
        )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "size(embedding) AS width",
        f"if({_IS_COMPARABLE_SQL}, embedding, NULL) AS vector",
    )
    valid_df = vectors.filter("vector IS NOT NULL")
    assigned_df = materialize(
        valid_df.groupBy(F.expr(_DIGEST_SQL).alias("digest"), *_GROUP_KEYS, "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn(
            "placement",
            _assign_cells(_fit_centroids(valid_df, threshold), probes, threshold),
        )
        .select("*", "placement.*", F.monotonically_increasing_id().alias("row"))
        .drop("placement")
    )
    members = assigned_df.drop("digest", "first_id")
    links = materialize(
        _link_across_blocks(members, threshold, block_size).union(
            _link_within_cliques(members)
        )
    )

    ids = materialize(
        vectors.selectExpr("vec_id", f"nvl2(vector, {_DIGEST_SQL}, NULL) AS digest")
    )
    matched_df = skew_join(
        ids.filter("digest IS NOT NULL"),
        _assign_components(assigned_df, links),
        "digest",
    )
    invalid_df = ids.filter("digest IS NULL").selectExpr(
        "vec_id", "0L n_links", "vec_id component_id"
    )
    result = matched_df.select(invalid_df.columns).union(invalid_df)
    return result.withColumn("kept", F.expr("(vec_id = component_id) IS true"))


def _assign_components(assigned_df: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, n_links, component_id)`` per distinct vector, counting exact duplicates."""
    groups = find_linked_components(links.selectExpr("row AS src", "root AS dst")).toDF(
        "row", "group"
    )
    degrees = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    joined_df = assigned_df.join(degrees, "row", "left").join(groups, "row", "left")
    vector_stats = materialize(
        joined_df.selectExpr(
            "digest",
            "first_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
            "nvl(`group`, row) AS `group`",
        )
    )
    component_ids = vector_stats.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(vector_stats, component_ids, "group").select(
        "digest", "n_links", "component_id"
    )


def _fit_centroids(vectors: DataFrame, threshold: float) -> np.ndarray:
    """Fit about sqrt(largest label size) centroids, balancing assignment and comparison costs."""
    by_width = vectors.groupBy(*_GROUP_KEYS).count().groupBy("width")
    width_counts = by_width.agg(
        F.sum("count").alias("n"), F.max("count").alias("largest")
    )
    most_common = width_counts.orderBy(F.desc("n"), "width").first()
    if most_common is None:
        return np.ones((1, 1))
    sample_size = min(
        SAMPLE_PER_CELL * math.isqrt(most_common.largest),
        MAX_SAMPLE_VALUES // most_common.width,
    )
    same_width_df = vectors.filter(F.col("width") == most_common.width).select(
        "vec_id", "vector"
    )
    sample = bounded_sample(
        same_width_df, most_common.n, sample_size, F.struct("vec_id", "vector")
    ).toArrow()
    if not len(sample):
        return np.ones((1, 1))
    n_cells = -(-sample_size // SAMPLE_PER_CELL)
    return fit_centroids(
        normalize_rows(to_matrix(sample["vector"])), n_cells, threshold
    )


def _assign_cells(centroids: np.ndarray, probes: int, threshold: float) -> Column:
    """Assign a vector's ``cells``, and set ``crowd`` to the first if it is near that centroid."""
    min_clique_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("struct<cells array<int>, crowd int>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors))
        width = min(unit_vectors.shape[1], centroids.shape[1])
        nearest, cosines = find_nearest_centroids(
            unit_vectors[:, :width], centroids[:, :width], probes
        )
        cells = prune_probe_cells(nearest, cosines, threshold)
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        clique_ids = pa.array(cells[:, 0], mask=cosines[:, 0] < min_clique_cosine)
        cell_lists = pa.ListArray.from_arrays(offsets, cells.ravel())
        return pa.StructArray.from_arrays([cell_lists, clique_ids], ["cells", "crowd"])

    return assign_cells_udf.asNondeterministic()("vector")


def _link_within_cliques(members: DataFrame) -> DataFrame:
    """Return ``(row, n_links, root)`` for the links within cliques."""
    clique_members = members.filter("crowd IS NOT NULL").select(
        "row", "copies", *_GROUP_KEYS, "crowd"
    )
    cliques = clique_members.groupBy(*_GROUP_KEYS, "crowd").agg(
        F.sum("copies").alias("size"), F.min("row").alias("root")
    )
    joined_df = skew_join(clique_members, cliques, [*_GROUP_KEYS, "crowd"])
    return joined_df.selectExpr("row", "size - copies AS n_links", "root")


def _link_across_blocks(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return ``(row, n_links, root)`` for non-clique links, one row per vector and block pair.

    A cell's largest clique fills its last blocks, which are not paired with each other. They are no
    larger than the other blocks, which distributes the clique across tasks at up to twice the cost.
    """
    cell_keys = [*_GROUP_KEYS, "cell"]
    clique_block_size_sql = (
        f"least(greatest(n - main.n_crowded, {_MIN_BLOCK_SIZE}), {block_size})"
    )
    exploded_df = members.withColumn("cell", F.explode(F.array_distinct("cells")))
    block_counts = (
        exploded_df.groupBy(*cell_keys, "crowd")
        .agg(F.count("*").alias("n"), F.count("crowd").alias("n_crowded"))
        .groupBy(*cell_keys)
        .agg(F.sum("n").alias("n"), F.max(F.struct("n_crowded", "crowd")).alias("main"))
        .filter("n > greatest(main.n_crowded, 1)")
        .selectExpr(
            *cell_keys,
            "main.crowd AS main_crowd",
            f"ceil((n - main.n_crowded) / {block_size}) AS mixed_blocks",
            f"ceil(main.n_crowded / {clique_block_size_sql}) AS crowd_blocks",
        )
    )
    blocked_df = skew_join(exploded_df, block_counts, cell_keys).selectExpr(
        *exploded_df.columns,
        """if(crowd = main_crowd, mixed_blocks + pmod(hash(row), crowd_blocks),
            pmod(hash(row), mixed_blocks)) AS block""",
        """explode(sequence(0, mixed_blocks - 1 + if(crowd = main_crowd, 0, crowd_blocks)))
            AS partner""",
    )
    tiled_df = blocked_df.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    tiles = spread(tiled_df, *cell_keys, "low", "high").groupBy(
        *cell_keys, "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "row long, n_links long, root long"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link similar pairs, counting each in its lowest shared cell only, unless in one clique."""
    tile = tile.sort_by("row")
    row_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("row", "copies", "block")
    )
    vectors = normalize_rows(to_matrix(tile["vector"]))
    cells = to_matrix(tile["cells"])
    clique_ids = tile["crowd"].fill_null(-1).to_numpy()
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    left_indices, right_indices = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    right_matrix = vectors[right_indices].T
    n_links = np.zeros(len(row_ids), np.int64)
    union_find = UnionFind(len(row_ids))
    for chunk in np.array_split(
        left_indices, 1 + len(left_indices) * len(right_indices) // SCORES_PER_BATCH
    ):
        left, right = np.nonzero(vectors[chunk] @ right_matrix >= threshold)
        left, right = chunk[left], right_indices[right]
        is_new = (blocks[left] != blocks[right]) | (left < right)
        is_new &= (clique_ids[left] != clique_ids[right]) | (clique_ids[left] < 0)
        left, right = left[is_new], right[is_new]
        is_new = ~(lower_cells[left, :, None] == cells[right, None, :]).any(axis=(1, 2))
        left, right = left[is_new], right[is_new]
        np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
        union_find.link(left, right)
    result = pa.table(
        {"row": row_ids, "n_links": n_links, "root": row_ids[union_find.roots()]}
    )
    return result.filter(n_links > 0)
