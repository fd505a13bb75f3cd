"""Test near-duplicate vector detection against brute-force cosine similarity."""

import numpy as np
import pytest

from linkloom.core.frames import create_local_df
from linkloom.llm import queries, queries_sql
from linkloom.llm.embedding_dedup import PROBE_ALL_CELLS, find_near_duplicate_vectors
from linkloom.llm.spherical_kmeans import (
    prune_probe_cells,
    fit_centroids,
    find_nearest_centroids,
    normalize_rows,
)
from tests.llm.support import (
    VECTOR_SCHEMA,
    component_min_labels,
    write_table_dir,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sort_rows, rows


def vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def build_table_and_ground_truth(spark, vectors, labels):
    vectors = vectors.astype(np.float32)
    normalized = normalize_rows(vectors)
    ids = list(range(len(vectors)))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = component_min_labels(ids, np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n) for n in ids
    ]
    return (
        create_local_df(
            spark, list(zip(ids, vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
        ),
        expected,
    )


def test_fits_one_centroid_per_dense_cluster():
    rng = np.random.default_rng(0)
    directions = np.eye(16)[:3]
    sample = vectors_at_cosine(
        rng, directions[rng.choice(3, 600, p=[0.8, 0.1, 0.1])], 0.99
    )
    centroids = fit_centroids(sample, 40, 0.93)
    assert len(centroids) == 3 and (centroids @ directions.T).max(axis=0).min() > 0.999


def test_pruning_distant_cells_preserves_matching_pairs():
    rng = np.random.default_rng(3)
    centroids, originals = (normalize_rows(rng.normal(size=(n, 5))) for n in (12, 5000))
    unpruned, pruned = [], []
    for vectors in originals, vectors_at_cosine(rng, originals, 0.93):
        cells, cosines = find_nearest_centroids(vectors, centroids, 4)
        unpruned.append(cells)
        pruned.append(prune_probe_cells(cells, cosines, 0.93))

    def share_cell(left, right):
        return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))

    assert (
        np.array_equal(share_cell(*unpruned), share_cell(*pruned))
        and (unpruned[0] != pruned[0]).any()
    )
    dense_cluster = vectors_at_cosine(rng, np.eye(16)[[0] * 100], 0.99)
    assert not prune_probe_cells(
        *find_nearest_centroids(dense_cluster, np.eye(16), 4), 0.93
    ).any()


def test_links_large_duplicate_groups_without_pairwise_comparison(spark, as_if_large):
    # Three directions 20 degrees apart: only the middle one is within the threshold of both others.
    angle = "radians(id % 3 * 20)"
    df = spark.range(150_000).selectExpr(
        "id AS vec_id",
        f"array(float(cos({angle})), float(sin({angle}))) embedding",
        "1 AS label",
    )
    counts_df = (
        find_near_duplicate_vectors(df)
        .groupBy("n_links", "component_id", "kept")
        .count()
    )
    expected = [
        (99_999, 0, False, 99_999),
        (99_999, 0, True, 1),
        (149_999, 0, False, 50_000),
    ]
    assert rows(counts_df) == expected


@pytest.mark.parametrize("block_size", [60, 4096])
def test_link_counts_are_exact_for_partially_connected_dense_clusters(
    spark, as_if_large, block_size
):
    rng = np.random.default_rng(1)
    scattered = normalize_rows(rng.normal(size=(500, 32)))
    dense_cluster = vectors_at_cosine(
        rng, scattered[[0] * 400], rng.uniform(0.94, 1, (400, 1))
    )
    vectors = np.vstack(
        [
            scattered,
            dense_cluster,
            scattered[[1] * 150],
            vectors_at_cosine(rng, scattered, 0.97),
        ]
    )
    df, expected = build_table_and_ground_truth(
        spark, vectors, (rng.random(len(vectors)) < 0.2).astype(int)
    )
    assert rows(find_near_duplicate_vectors(df, block_size=block_size)) == expected


def test_high_recall_and_no_false_positives_at_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(2500, 64)))
    neighbors = vectors_at_cosine(
        rng, originals, np.where(np.arange(2500) < 2000, 0.9301, 0.9299)[:, None]
    )
    df, expected = build_table_and_ground_truth(
        spark, np.vstack([originals, neighbors]), np.zeros(5000, int)
    )
    actual = rows(find_near_duplicate_vectors(df))
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * 4000


def test_probing_all_cells_finds_links_missed_by_single_probe(spark):
    rng = np.random.default_rng(4)
    originals = normalize_rows(rng.normal(size=(400, 24)))
    vectors = np.vstack([originals, vectors_at_cosine(rng, originals, 0.9301)])
    df, expected = build_table_and_ground_truth(spark, vectors, np.zeros(800, int))
    assert rows(find_near_duplicate_vectors(df, probes=1)) != expected
    assert rows(find_near_duplicate_vectors(df, probes=PROBE_ALL_CELLS)) == expected


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]] * 2
    singletons = [
        (10 + n, vector, 1) for n, vector in enumerate([*invalid, [1.0, 0.0, 0.0]])
    ]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    linked = [
        (2, [1e38, 0.0], 1),
        (2, [1e38, 0.0], 1),
        (3, [1e-38, 0.0], 1),
        (None, [1, 0.1], 1),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, singletons + linked, VECTOR_SCHEMA),
        "row",
        "vector",
        "kept",
    )
    expected = [(2, 3, 2, True), (2, 3, 2, True), (3, 3, 2, False), (None, 3, 2, False)]
    expected += [(row[0], 0, row[0], True) for row in singletons]
    assert rows(find_near_duplicate_vectors(df)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_near_duplicate_vectors(create_local_df(spark, [], VECTOR_SCHEMA)))
        == []
    )


def test_query_matches_sql(spark, medium_dir):
    groups_df = queries.embedding_groups(spark, medium_dir)
    assert_matches_sql(groups_df, medium_dir, queries_sql.EMBEDDING_GROUPS)


def test_query_groups_transitive_matches_within_each_label(spark, tmp_path):
    rng = np.random.default_rng(5)
    chains = [normalize_rows(rng.normal(size=(150, 64)))]
    for _ in range(3):
        chains.append(vectors_at_cosine(rng, chains[-1], 0.96))
    df, expected = build_table_and_ground_truth(
        spark, np.vstack(chains), (rng.random(600) < 0.2).astype(int)
    )
    groups_df = queries.embedding_groups(
        spark, write_table_dir(df, tmp_path, "embeddings")
    )
    assert (
        rows(groups_df) == expected and 200 < sum(kept for *_, kept in expected) < 400
    )
    assert_matches_sql(groups_df, tmp_path, queries_sql.EMBEDDING_GROUPS)
