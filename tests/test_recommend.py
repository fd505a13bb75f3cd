"""Test splits, metrics, baselines and searches against worked examples and brute-force results."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.operators.recommend import coediting
from linkloom.operators.recommend.interactions import split_interactions
from linkloom.operators.recommend.similar_editors import (
    generate_candidate_pairs,
    build_prefix_signatures,
    find_similar_editors,
)
from linkloom.plans import histories, histories_sql
from linkloom.plans.catalog import Catalog
from linkloom.plans.dumps_sql import TO_INTERACTIONS
from tests.support import assert_matches_sql, rows, run_sql


def vector_table(spark, matrix):
    return create_local_df(
        spark, list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )


def to_result_matrices(results_df, k):
    """Convert search results to item ID and score matrices with one row per query."""
    _, positions, items, scores = (
        np.reshape(values, (-1, k)) for values in zip(*rows(results_df))
    )
    assert (positions == np.arange(1, k + 1)).all()
    assert all(len(set(item_ids)) == k for item_ids in items)
    return items, scores


def test_random_split_is_complete_deterministic_and_holds_out_ten_percent(
    spark, medium_dir
):
    split = rows(histories.split_interactions(spark, medium_dir))
    pairs = [row[:2] for row in run_sql(medium_dir, TO_INTERACTIONS)]
    assert [row[:2] for row in split] == pairs
    assert abs(sum(row[2] for row in split) - len(pairs) / 10) <= 1.5 * math.sqrt(
        len(pairs)
    )
    reordered = create_local_df(spark, pairs[::-1], schemas.INTERACTIONS)
    assert rows(split_interactions(reordered)) == split
    assert rows(split_interactions(reordered, seed=1)) != split


def test_coediting_is_exact_when_popular_pages_are_split(spark, odd_dir):
    result_df = coediting.find_coedited_articles(
        Catalog(spark, odd_dir).interactions(), block_work=200
    )
    assert_matches_sql(result_df, odd_dir, histories_sql.COEDITED_ARTICLES)


def test_coediting_shuffles_page_list_plus_only_block_local_pages(spark, monkeypatch):
    shuffled_rows = []
    original_spread = coediting.spread

    def spy_spread(df, *keys):
        shuffled_rows.extend(rows(df))
        return original_spread(df, *keys)

    monkeypatch.setattr(coediting, "spread", spy_spread)
    pairs = [(user, page) for user in range(3) for page in range(40)]
    interactions = create_local_df(spark, pairs, schemas.INTERACTIONS)
    result_df = coediting.find_coedited_articles(interactions, top=1, block_work=500)
    assert rows(result_df) == [(page, 1, int(page == 0), 3, 1.0) for page in range(40)]
    n_values = sum(
        len(value) for row in shuffled_rows for value in row if isinstance(value, list)
    )
    assert n_values == 40 * len(shuffled_rows) + len(pairs)


def test_finds_similar_editors_when_no_page_is_rare(spark):
    rng = np.random.default_rng(8)
    edit_matrix = np.argsort(rng.random((2500, 50))) < 12
    pairs = [tuple(pair) for pair in np.argwhere(edit_matrix).tolist()]
    intersection_sizes = edit_matrix.astype(float) @ edit_matrix.T
    jaccard = np.triu(intersection_sizes / (24 - intersection_sizes), 1)
    expected = {(a, b, jaccard[a, b]) for a, b in np.argwhere(jaccard >= 0.5).tolist()}
    actual = rows(
        find_similar_editors(create_local_df(spark, pairs, schemas.INTERACTIONS))
    )
    assert actual == sorted(expected) and len(actual) > 500


def test_editor_comparisons_grow_subquadratically(spark):
    pages = np.sort(
        np.argsort(np.random.default_rng(8).random((8000, 50)))[:, :12]
    ).tolist()
    comparison_ratios = []
    for n in (2000, 8000):
        page_sets = create_local_df(
            spark, list(enumerate(pages[:n])), "set bigint, pages array<bigint>"
        )
        by_signature = build_prefix_signatures(page_sets, 0.5, 10).groupBy("signature")
        pair_counts = by_signature.agg(
            F.expr("(count(*) - 1) * count_if(can_be_smaller) AS n")
        )
        comparison_ratios.append(pair_counts.agg(F.sum("n")).first()[0] / n**2)
    assert comparison_ratios[1] < comparison_ratios[0] / 2
    assert generate_candidate_pairs(page_sets, 0.5, 10).count() < 0.01 * n**2 / 2


def test_returns_all_pairs_for_large_group_of_identical_editors(spark):
    pairs = [(user, page) for user in range(520) for page in range(10)]
    result_df = find_similar_editors(
        create_local_df(spark, pairs, schemas.INTERACTIONS)
    )
    assert rows(result_df) == [(*pair, 1.0) for pair in combinations(range(520), 2)]
