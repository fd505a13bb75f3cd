"""Tests for SimHash, vantage-point tree search and clustering, checked against an all-pairs reference."""

import re

import numpy as np
import pytest
import xxhash

from linkloom.core.frames import create_local_df
from linkloom.llm import queries
from linkloom.llm.common.groups import find_linked_components
from linkloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicate_texts,
    find_near_duplicate_texts,
)
from linkloom.llm.vantage_tree import (
    ALL_BITS,
    LEAF_SIZE,
    Branch,
    ShardTree,
    find_close_pairs,
)
from tests.llm.support import (
    random_text,
    component_min_labels,
    write_table_dir,
    read_table_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import edge_table, sort_rows, rows

EDGE_CASE_DOCUMENTS = [
    *[(5, random_text(1, 900))] * 3,
    (7, random_text(1, 900) + " more"),
    (None, random_text(1, 900)),
    (7, "One\tTWO\x0bÉ  four\u00a0five"),
    (8, " one two É four\u00a0five\n"),
    (9, "one two é four five"),
    (10, "two words"),
    (None, "without any id"),
    (-3, None),
    (11, ""),
    (12, " \n"),
    (13, random_text(2, 70_000)),
]


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def all_close_pairs(points, distance):
    points = np.array(points, np.uint64)
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


def brute_force_clusters(documents):
    ids = [row[0] for row in documents]
    fingerprints = [reference_simhash(row[1]) for row in documents]
    return sort_rows(
        zip(
            ids,
            fingerprints,
            component_min_labels(ids, all_close_pairs(fingerprints, 3)),
        )
    )


def make_mixed_density_points(seed, n):
    """Generate fingerprints: a third uniform, a third near those, and a third in one dense cluster."""
    rng = np.random.default_rng(seed)
    uniform_points = rng.integers(0, 2**64, n // 3, np.uint64)

    def make_flip_masks(n_bits):
        flips = np.uint64(1) << rng.integers(0, n_bits, (n // 3, 6), np.uint64)
        return np.bitwise_xor.reduce(flips * (rng.random(flips.shape) < 0.6), axis=1)

    return np.unique(
        [
            uniform_points,
            uniform_points ^ make_flip_masks(64),
            uniform_points[0] ^ make_flip_masks(20),
        ]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_sharded_search_finds_all_close_pairs(distance):
    points = make_mixed_density_points(distance, 4500)
    tree = ShardTree.grow(points[::10], distance, 40)
    actual = set()
    for shard, shard_points in tree.route(points):
        indices = np.searchsorted(points, shard_points)
        for left, right in find_close_pairs(
            shard_points, tree.branches[shard], distance
        ):
            actual.update(zip(indices[left].tolist(), indices[right].tolist()))
    assert actual == all_close_pairs(points, distance)


def test_tree_prunes_comparisons_and_splits_dense_cluster():
    points = make_mixed_density_points(0, 90_000)
    n_leaves = sum(1 for _ in find_close_pairs(points, Branch(ALL_BITS, 3), 3))
    assert n_leaves * LEAF_SIZE**2 < 0.05 * len(points) ** 2
    tree = ShardTree.grow(points[::40], 3, 64)
    assert (
        max(len(shard_points) for _, shard_points in tree.route(points))
        < len(points) / 15
    )


def test_sharded_edges_yield_same_components_as_all_pairs(spark):
    points = make_mixed_density_points(1, 3000)
    node_ids = points.view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, [(node_id,) for node_id in node_ids], "fingerprint long"
    )
    edges_df = link_similar_fingerprints(
        fingerprints_df, len(node_ids), 3, shard_size=200
    )
    components = dict(rows(find_linked_components(edges_df)))
    expected = component_min_labels(node_ids, all_close_pairs(points, 3))
    assert [components.get(node_id, node_id) for node_id in node_ids] == expected


def test_connected_components_handle_long_paths_and_large_stars(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    star = [(node, 2**63 - 1) for node in (-(2**63), *range(100, 5000))]
    edges_df = edge_table(spark, [*zip(path, path[1:]), (71, 70), (80, 80), *star])
    expected = [*((node, 0) for node in range(60)), (70, 70), (71, 70)]
    expected += {(node, -(2**63)) for edge in star for node in edge}
    assert rows(find_linked_components(edges_df)) == sort_rows(expected)


def test_edge_case_documents_match_brute_force(spark, as_if_large):
    df = with_conflicting_columns(
        texts_table(spark, EDGE_CASE_DOCUMENTS), "fingerprint", "component_id"
    )
    actual = [
        (doc_id, simhash % 2**64, cluster)
        for doc_id, simhash, cluster in rows(find_near_duplicate_texts(df))
    ]
    assert sort_rows(actual) == brute_force_clusters(EDGE_CASE_DOCUMENTS)


def test_deduplication_keeps_one_row_per_cluster(spark):
    df = with_conflicting_columns(texts_table(spark, EDGE_CASE_DOCUMENTS), "id", "copy")
    expected = [
        (*EDGE_CASE_DOCUMENTS[index], *["extra"] * 3)
        for index in (0, 5, 7, 8, 9, 10, 13)
    ]
    assert rows(drop_near_duplicate_texts(df)) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert rows(find_near_duplicate_texts(texts_table(spark, []))) == []


def test_query_matches_brute_force_with_multi_level_tree(spark, small_dir, tmp_path):
    documents = read_table_rows(small_dir, "documents", "doc_id", "text")
    documents += [(1000 + n, random_text(n, 5)) for n in range(2500)]
    documents += [
        (5000 + n, random_text(n // 3, 150) + " more" * (n % 3)) for n in range(90)
    ]
    expected = brute_force_clusters(documents)
    n_fingerprints, n_clusters = (
        len({row[field] for row in expected}) for field in (1, 2)
    )
    assert n_fingerprints > 10 * LEAF_SIZE and n_clusters < n_fingerprints - 20
    data_dir = write_table_dir(texts_table(spark, documents), tmp_path, "documents")
    assert rows(queries.simhash_groups(spark, data_dir)) == [
        (doc_id, f"{simhash:016x}", cluster) for doc_id, simhash, cluster in expected
    ]
