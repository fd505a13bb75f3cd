"""Tests that BM25 recommendations match a brute-force reference regardless of article sharding."""

import math
import random
from collections import Counter

import pytest

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.operators.recommend import bm25
from tests.support import rows


def assert_matches_exact_bm25(spark, articles, histories, k):
    doc_freqs = Counter(term for terms in articles.values() for term in terms)
    idf = {
        term: math.log1p((len(articles) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = doc_freqs.total() / len(articles)
    page_terms = [(page, term) for page, terms in articles.items() for term in terms]
    interactions = [(user, page) for user, pages in histories.items() for page in pages]
    terms_df = create_local_df(spark, page_terms, "page_id long, term string")
    train_df = create_local_df(spark, interactions, schemas.INTERACTIONS)
    actual = rows(bm25.bm25_recommendations(terms_df, len(articles), train_df, k))
    for user, pages in histories.items():
        profile = set().union(*(articles[page] for page in pages))
        exact_scores = {
            page: sum(map(idf.get, doc_terms & profile))
            * 2.2
            / (1.3 + 0.9 * len(doc_terms) / avg_doc_length)
            for page, doc_terms in articles.items()
            if page not in pages and doc_terms & profile
        }
        top_scores = sorted(exact_scores.values(), reverse=True)[:k]
        user_rows = [row for row in actual if row[0] == user]
        assert [row[1] for row in user_rows] == list(range(1, len(top_scores) + 1))
        assert [row[3] for row in user_rows] == pytest.approx(top_scores)
        assert [exact_scores.pop(row[2]) for row in user_rows] == pytest.approx(
            top_scores
        )


def make_random_wiki():
    rng = random.Random(5)
    articles = {
        page: {f"t{int(400 ** rng.random())}" for _ in range(rng.randint(1, 9))}
        for page in range(600)
    }
    return articles, {
        user: rng.choices(range(600), k=1 + user % 7) for user in range(150)
    }


def test_does_not_materialize_candidates_for_all_editors(spark, stored_tables):
    articles, histories = make_random_wiki()
    assert_matches_exact_bm25(spark, articles, histories, k=8)
    assert max(table.count() for table in stored_tables) <= sum(
        map(len, articles.values())
    )


def test_results_are_exact_with_many_shards_and_long_profiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(bm25, "_SHARD_TERMS", 1000)
    monkeypatch.setattr(bm25, "_BLOCK_TERMS", 1000)
    monkeypatch.setattr(bm25, "_LONGEST_PROFILE", 30)
    assert_matches_exact_bm25(spark, *make_random_wiki(), k=3)


def test_all_top_k_results_can_come_from_one_shard(spark, monkeypatch):
    monkeypatch.setattr(bm25, "_SHARD_TERMS", 101)
    page_shards = rows(spark.range(400).selectExpr("id", "pmod(xxhash64(id), 4)"))
    assert_matches_exact_bm25(
        spark, {page: {f"t{shard}"} for page, shard in page_shards}, {1: [0]}, k=60
    )
