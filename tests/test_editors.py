"""Tests for building editor histories from revisions and for the related approximate counts."""

from datetime import date

import pytest

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.operators import editors
from linkloom.plans.editors import approx_editor_page_counts
from linkloom.plans.editors_sql import HEAVY_EDITORS
from linkloom.plans.projects import approx_project_editors
from linkloom.plans.projects_sql import EXACT_PROJECT_EDITORS
from tests.support import at, make_revision, rows, run_sql

REVISIONS = [
    *(make_revision(1, page, seconds) for seconds, page in enumerate([30, 10, 30, 20])),
    make_revision(2, 10, user_name="Abbott"),
    make_revision(0, 10),
    make_revision(None, 10),
    make_revision(3, 10, ts=at("2015-02-01")),
    make_revision(3, 20, bytes=49),
    make_revision(3, 30, minor=True),
    make_revision(3, 40, bytes=50),
    *(make_revision(4, page) for page in (10, 20, 30, 40)),
    *(make_revision(5, page, page_title="Shared") for page in (10, 11)),
    *[make_revision(6, 10)] * 21,
    *[make_revision(7, 10)] * 22,
    make_revision(8, 20),
    make_revision(8, 10),
]
HISTORIES = {1: [30, 10, 20], 3: [40], 5: [10, 11], 6: [10], 7: [10], 8: [10, 20]}


@pytest.fixture
def revisions(spark):
    return create_local_df(spark, REVISIONS, schemas.REVISIONS)


@pytest.fixture
def qualifying(revisions):
    return editors.filter_revisions(revisions)


@pytest.mark.parametrize(
    "limits, pages",
    [
        ({}, [40]),
        ({"minor": True}, [30]),
        ({"minor": None}, [30, 40]),
        ({"min_bytes": 49}, [20, 40]),
        ({"min_date": date(2015, 1, 31)}, [10, 40]),
        ({"min_date": "2015-02-01T00:30:00+01:00"}, [10, 40]),
    ],
)
def test_filter_revisions_applies_limits(revisions, limits, pages):
    filtered_df = editors.filter_revisions(revisions, **limits).filter("user_id = 3")
    assert rows(filtered_df.select("page_id")) == [(page,) for page in pages]


def test_heavy_editors_exceed_distinct_page_limit(qualifying):
    assert rows(editors.find_heavy_editors(qualifying, max_pages=3)) == [(4, 4)]
    assert (
        editors.drop_heavy_editors(qualifying, max_pages=3).count()
        == qualifying.count() - 4
        == 52
    )


def test_histories_are_ordered_by_first_edit_then_id(qualifying):
    assert dict(rows(editors.editor_histories(qualifying, max_pages=3))) == HISTORIES


def test_unique_histories_drop_editors_entirely(qualifying):
    histories = dict(rows(editors.unique_histories(qualifying, max_pages=3)))
    assert histories == {user: HISTORIES[user] for user in (1, 3, 6, 8)}


def test_page_set_limits_are_inclusive(qualifying):
    page_sets_df = editors.editor_page_sets(
        qualifying, min_pages=2, max_pages=3, repeats_below=2
    )
    assert rows(page_sets_df) == [(1, [10, 20, 30]), (8, [10, 20])]


def test_activity_histogram(qualifying):
    assert rows(editors.editor_activity_histogram(qualifying, below=4)) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_approx_page_counts_are_within_tolerance(spark, odd_dir):
    exact = {user: n_pages for user, _, n_pages, _ in run_sql(odd_dir, HEAVY_EDITORS)}
    estimates = rows(approx_editor_page_counts(spark, odd_dir))
    assert {user: n for user, n, _ in estimates} == pytest.approx(exact, rel=0.05)
    assert all(is_heavy == (n > 1000) for _, n, is_heavy in estimates)


def test_approx_project_editors_are_within_tolerance(spark, medium_dir):
    exact = {
        (project, period): n
        for project, period, n in run_sql(medium_dir, EXACT_PROJECT_EDITORS)
    }
    estimates = rows(approx_project_editors(spark, medium_dir))
    assert {(project, period): n for project, period, n in estimates} == pytest.approx(
        exact, rel=0.05
    )
