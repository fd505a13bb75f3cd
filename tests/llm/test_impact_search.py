"""Test impact-ordered search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from linkloom.core.frames import create_local_df
from linkloom.llm import queries, queries_sql
from linkloom.llm.impact_search import (
    build_index,
    quantize_embeddings,
    top_inner_products,
)
from linkloom.llm.score_at_a_time import ROSTER_DIM, Shard
from tests.llm.support import VECTOR_SCHEMA, read_table_rows, with_conflicting_columns
from tests.support import assert_matches_sql, rows

INTEGER_VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        products = (
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in products
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def run_search(spark, vectors, query_vectors, k, shard_size):
    index = build_index(
        create_local_df(spark, vectors, INTEGER_VECTOR_SCHEMA), shard_size
    )
    return rows(
        top_inner_products(
            index, create_local_df(spark, query_vectors, INTEGER_VECTOR_SCHEMA), k
        )
    )


@pytest.mark.parametrize("scale, shard_size", [(1, 150), (40, 150), (40, 10_000)])
def test_handles_ties_duplicates_and_varying_norms(spark, scale, shard_size):
    rng = np.random.default_rng(scale)
    matrix = (
        scale * rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.4, (1500, 1))
    ).astype(int)
    matrix[::3] = matrix[0]
    vectors = list(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    query_vectors = vectors[::5]
    assert run_search(
        spark, vectors, query_vectors, 5, shard_size
    ) == brute_force_top_k(vectors, query_vectors, 5)


@pytest.mark.parametrize("k", [2, 20])
def test_handles_zero_short_huge_and_duplicate_vectors(spark, k):
    huge_vectors = [[2**62, 1], [-(2**62), 7], [1, 2**53 + 1]]
    query_vectors = list(enumerate([[0, 0], [], [3], [-1, -2, 5], *huge_vectors]))
    vectors = [*query_vectors, query_vectors[2], (9, [1, 2**53]), (10, [0, 1])]
    assert run_search(spark, vectors, query_vectors * 2, k, 3) == brute_force_top_k(
        vectors, query_vectors, k
    )


def test_queries_terminate_early_and_rescore_few_candidates(spark):
    matrix = np.random.default_rng(0).normal(0, 32, (3000, 64)).astype(int)
    index = build_index(
        create_local_df(spark, list(enumerate(matrix.tolist())), INTEGER_VECTOR_SCHEMA)
    )
    shard = Shard(index.segments.toArrow(), 5)
    assert np.array_equal(shard.vectors, matrix)
    candidates = dict(
        shard.possible_members(np.arange(50), matrix[:50], np.full(50, -np.inf))
    )
    assert len(candidates) == 50 and max(map(len, candidates.values())) < 100
    assert shard.postings_read < 0.9 * 50 * np.count_nonzero(matrix)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    vectors = [(n, [n % 7, 3]) for n in range(1000)] + [(4, [9, 9])] * 1000
    index = build_index(
        create_local_df(spark, vectors, INTEGER_VECTOR_SCHEMA), shard_size=200
    )
    shard_sizes_df = index.segments.filter(f"dim = {ROSTER_DIM}").selectExpr(
        "size(members)"
    )
    sizes = [size for (size,) in rows(shard_sizes_df)]
    assert sum(sizes) == 2000 and max(sizes) < 300
    results_df = top_inner_products(
        index, create_local_df(spark, vectors[:8], INTEGER_VECTOR_SCHEMA)
    )
    assert rows(results_df) == brute_force_top_k(vectors, vectors[:8], 5)


def test_query_with_many_duplicates_rescores_only_first_k(spark):
    matrix = np.random.default_rng(0).normal(0, 32, (3000, 16)).astype(int)
    matrix[::3] = 100
    index = build_index(
        create_local_df(spark, list(enumerate(matrix.tolist())), INTEGER_VECTOR_SCHEMA)
    )
    shard = Shard(index.segments.toArrow(), 5)
    [(_, candidates)] = shard.possible_members(
        np.array([3]), matrix[[3]], np.array([-np.inf])
    )
    assert shard.ids[candidates].tolist() == [0, 6, 9, 12, 15]


def test_quantization_drops_invalid_embeddings(spark):
    edge_cases = [
        None,
        [1.0, None],
        [np.nan],
        [-np.inf],
        [3e38, np.nan],
        [],
        [-0.001, 0.999],
    ]
    records = [(vec_id, vector, None) for vec_id, vector in enumerate(edge_cases)]
    df = create_local_df(spark, [*records, (None, [1], 1)], VECTOR_SCHEMA)
    assert rows(quantize_embeddings(with_conflicting_columns(df, "vector"))) == [
        (5, []),
        (6, [-1, 255]),
    ]


def test_quantization_overflow_raises_instead_of_dropping_vector(spark):
    df = create_local_df(
        spark, [(1, [2.0**54], None), (2, [1.0, 2.0**55], None)], VECTOR_SCHEMA
    )
    assert rows(quantize_embeddings(df.filter("vec_id = 1"))) == [(1, [2**62])]
    with pytest.raises(PySparkException, match="vector 2 is too long"):
        rows(quantize_embeddings(df))


def test_empty_index_or_queries_return_no_rows(spark):
    assert (
        run_search(spark, [], [(1, [1])], 5, 10)
        == run_search(spark, [(1, [1])], [], 5, 10)
        == []
    )


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    embeddings = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [int(256 * x // 1) for x in vector]) for vec_id, vector in embeddings
    ]
    nearest_df = queries.nearest_vectors(spark, medium_dir)
    assert rows(nearest_df) == brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 50 == 0], 5
    )
    assert_matches_sql(nearest_df, medium_dir, queries_sql.NEAREST_VECTORS)
