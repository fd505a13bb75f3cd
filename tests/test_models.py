"""Tests for the output shape of trained models and their accuracy on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.operators import labeling
from linkloom.operators.recommend import bm25
from linkloom.operators.recommend.interactions import split_interactions
from linkloom.plans import histories, histories_sql, projects
from linkloom.plans.file_jobs_sql import GRAPH_CLEANING
from linkloom.plans.graph_sql import VERTEX_DEGREES
from linkloom.plans.streams_sql import EDITOR_HISTORIES
from tests import brute_force
from tests.support import edge_table, rows, run_sql, settings

LARGE_ID = 2**40


@pytest.fixture(scope="module")
def recent_split(medium_dir):
    """Return each editor's training pages and held-out pages."""
    split_rows = run_sql(medium_dir, histories_sql.RECENT_EDIT_HOLDOUT)
    return [
        dict(
            brute_force.successors(
                (user, page)
                for user, _, page, is_held_out in split_rows
                if is_held_out == is_test_split
            )
        )
        for is_test_split in (False, True)
    ]


@pytest.fixture(scope="module")
def popularity_recall(medium_dir):
    return dict(run_sql(medium_dir, histories_sql.POPULARITY_BASELINE_METRICS))[
        "recall"
    ]


def mean_recall(recommendations, test_pages):
    pages_by_user = brute_force.successors(
        (user, page) for user, _, page, *_ in recommendations
    )
    return np.mean(
        [
            len(pages_by_user[user] & pages) / len(pages)
            for user, pages in test_pages.items()
        ]
    )


def test_bm25_top_article_can_score_only_from_posting_list_tails(spark, as_if_large):
    short_article_terms = [(10 + n, "abc"[n % 3]) for n in range(60)]
    long_article_terms = [(page, term) for page in (1, 2) for term in "abc"]
    terms = create_local_df(
        spark, short_article_terms + long_article_terms, "page_id long, term string"
    )
    # Editor 8 has already edited every short article containing their only query term.
    interactions = [
        (7, 1),
        *((8, page) for page, term in short_article_terms if term == "a"),
        (9, 999),
    ]
    train = create_local_df(spark, interactions, "user_id long, page_id long")
    first, second = rows(bm25.bm25_recommendations(terms, 62, train, k=1))
    term_score = math.log1p(40.5 / 22.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 * 62 / 66))
    assert first == (7, 1, 2, pytest.approx(3 * term_score))
    assert second in [(8, 1, page, pytest.approx(term_score)) for page in (1, 2)]


def test_projects_are_predicted_from_links(spark, medium_dir):
    predictions = projects.project_label_classifier(spark, medium_dir).collect()
    assert all(row.predicted and 0 <= row.confidence <= 1 for row in predictions)
    assert all(row.is_test == (row.correct is not None) for row in predictions)
    assert np.mean([row.correct for row in predictions if row.is_test]) > 0.7


@pytest.mark.parametrize(
    "first_held_back, expected",
    [
        (2, [(2, "seen", False), (3, "seen", False), (4, "seen", None)]),
        (1, [(1, None, False), (2, None, False), (3, None, False), (4, None, None)]),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, first_held_back, expected):
    labels = create_local_df(
        spark, [(1, "seen"), (2, "hidden"), (3, "hidden")], schemas.CATEGORY_LINKS
    )
    predictions = labeling.predict_and_evaluate(
        spark.range(1, 5).toDF("page_id"),
        edge_table(spark, [(2, 3), (3, 4)]),
        labels,
        held_back=F.col("page_id") >= first_held_back,
    )
    assert rows(predictions.select("page_id", "predicted", "correct")) == expected
