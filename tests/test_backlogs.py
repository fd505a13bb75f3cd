"""Tests for editor recommendation jobs: learned ranking and suggestions built directly from dumps."""

import json
from collections import Counter

import numpy as np
import pytest
from linkloom.plans import dumps_sql, file_jobs
from linkloom.plans.catalog import OUTPUT_DIR_SETTING
from tests import brute_force
from tests.support import rows, run_sql, settings, read_output_lines


def pages_by_user(recommendations):
    return brute_force.successors((user, page) for user, _, page, *_ in recommendations)


def test_learned_ranking_outperforms_all_baselines_on_large_dataset(
    spark, large_dir, tmp_path
):
    with settings(spark, {OUTPUT_DIR_SETTING: str(tmp_path)}):
        file_jobs.learned_ranking_job(spark, large_dir)
    recall = dict(
        rows(spark.read.parquet(f"{tmp_path}/backlogs/report")["recommender", "recall"])
    )
    assert recall.pop("learned") > 1.08 * max(recall.values())


def test_suggests_nearest_titled_articles_with_popularity_fallback(
    spark, medium_dir, tmp_path
):
    with settings(spark, {OUTPUT_DIR_SETTING: str(tmp_path)}):
        suggestions = rows(file_jobs.editor_suggestions_job(spark, medium_dir))
    (vectors_dir,) = tmp_path.glob("suggestions/model/*/vectors")
    (histories_dir,) = tmp_path.glob("suggestions/editors/*/histories")
    vectors = dict(rows(spark.read.parquet(str(vectors_dir))))
    histories = sorted(
        tuple(json.loads(line).values()) for line in read_output_lines(histories_dir)
    )
    articles_sql = f"FROM ({dumps_sql.READ_PAGES}) WHERE wiki = 'enwiki' AND ns = 0 AND NOT is_redirect"
    titles = dict(
        run_sql(medium_dir, f"SELECT page_id, min(title) {articles_sql} GROUP BY 1")
    )
    editor_counts = Counter(page for _, pages in histories for page in pages)

    assert [row[:2] for row in suggestions] == [
        (u, n + 1) for u, _ in histories for n in range(100)
    ]
    for i, (_, edited_pages) in enumerate(histories):
        *_, suggested_pages, suggested_titles, sources = zip(
            *suggestions[100 * i : 100 * i + 100]
        )
        candidates = (vectors.keys() & titles.keys()) - set(edited_pages)
        assert len(
            candidates & set(suggested_pages)
        ) == 100 and suggested_titles == tuple(map(titles.get, suggested_pages))
        history_vectors = [vectors[page] for page in edited_pages if page in vectors]
        assert set(sources) == {"graph" if history_vectors else "popular"}
        if history_vectors:
            scores = dict(
                zip(
                    candidates,
                    [vectors[page] for page in candidates]
                    @ np.mean(history_vectors, axis=0),
                )
            )
            top_scores = sorted(scores.values(), reverse=True)[:100]
            np.testing.assert_allclose(
                [scores[page] for page in suggested_pages], top_scores, atol=1e-6
            )
        else:
            assert (
                list(suggested_pages)
                == sorted(candidates, key=lambda page: (-editor_counts[page], page))[
                    :100
                ]
            )

    (edges_dir,) = tmp_path.glob("suggestions/edges/*")
    edges = (map(int, line.split("\t")) for line in read_output_lines(edges_dir))
    embedding_matrix = np.array(list(vectors.values()))
    percentile_ranks = [
        (embedding_matrix @ vectors[src] < np.dot(vectors[src], vectors[dst])).mean()
        for src, dst in edges
        if src in vectors and dst in vectors
    ]
    assert np.mean(percentile_ranks) > 0.8
