"""Check reports on a small synthetic wiki against hand-computed expected rows."""

import json
from datetime import date

import pytest

from linkloom.core.frames import create_local_df
from linkloom.plans import editors, histories, languages, links, projects
from linkloom.plans.catalog import TABLE_SCHEMAS
from tests.support import at, make_revision, rows

X = "WikiProject_X_articles"
Y = "WikiProject_Y_articles"
JANUARY = at("2016-01-31T23:59:59")
FEBRUARY = at("2016-02-01")
APRIL = at("2016-04-15")


def entity_json(entity_id, **titles):
    sitelinks = {site: {"title": title} for site, title in titles.items()}
    return json.dumps({"id": entity_id, "sitelinks": sitelinks})


TABLES = {
    "wiki_pages": [
        *((page_id, 0, title, False) for page_id, title in enumerate("ABC", start=1)),
        *((page_id, 1, title, False) for page_id, title in enumerate("ABC", start=11)),
        (4, 0, "To_A", True),
        (5, 0, "To_redirect", True),
        (6, 0, "To_nothing", True),
        (7, 0, "To_itself", True),
        (8, 0, "To_talk", True),
        (9, 0, "Without_row", True),
    ],
    "page_redirects": [
        (3, 0, "A"),
        (4, 0, "A"),
        (5, 0, "To_A"),
        (6, 0, "Gone"),
        (7, 0, "To_itself"),
        (8, 1, "A"),
        (99, 0, "B"),
    ],
    "page_links": [
        (1, 0, "C", 0),
        (1, 0, "To_redirect", 0),
        (1, 0, "To_nothing", 0),
        (1, 1, "A", 0),
        (2, 0, "A", 0),
        (2, 0, "To_A", 0),
        (2, 0, "B", 0),
        (98, 0, "C", 0),
        (98, 0, "c", 0),
    ],
    "category_links": [(11, X), (12, X), (13, X), (13, Y), (1, Y), (12, "Stubs")],
    "sister_pages": [(50, 0, "Б", False)],
    "entity_lines": [
        (1, entity_json("Q1", nlwiki="A", bgwiki="Б", enwiki="A 1", enwikiquote="A")),
        (2, entity_json("Q1", nlwiki="A", bgwiki="Б")),
        (3, entity_json("Q2", nlwiki="B", bgwiki="Not written", enwiki="")),
    ],
    "revisions": [
        make_revision(1, 1, ts=APRIL, bytes=70),
        make_revision(1, 1, ts=JANUARY, bytes=100),
        make_revision(1, 1, ts=JANUARY, bytes=100),
        make_revision(None, 1, ts=JANUARY, bytes=100),
        make_revision(2, 1, ts=JANUARY, bytes=None, minor=True),
        make_revision(3, 2, ts=FEBRUARY, bytes=5),
        make_revision(4, 2, ts=FEBRUARY, bytes=9, user_name="Abbott"),
    ],
    "edge_lines": list(enumerate(["1 2", "2 1", "2 3", "2 3"])),
    "history_lines": [
        (1, '{"userId":7,"pageIds":[1,2,1,3]}'),
        (2, '{"userId":8,"pageIds":[3,2]}'),
        (3, '{"userId":8,"pageIds":[1,9]}'),
    ],
}

EXPECTED = {
    links.redirect_audit: [
        (3, "not_flagged", 1),
        (4, "ok", 1),
        (5, "double", 4),
        (6, "missing_target", None),
        (7, "self", 7),
        (8, "cross_namespace", 11),
        (9, "no_row", None),
        (99, "unknown_page", 2),
    ],
    links.link_resolution_report: [
        ("broken_redirect", 1, 1, 0),
        ("direct", 4, 3, 1),
        ("double_redirect", 1, 1, 0),
        ("missing_title", 1, 1, 1),
        ("other_namespace", 1, 1, 0),
        ("via_redirect", 1, 1, 0),
    ],
    languages.site_pair_coverage: [
        ("bgwiki", "enwiki", 1, 0),
        ("bgwiki", "nlwiki", 2, 2),
        ("enwiki", "nlwiki", 1, 0),
    ],
    languages.translation_gaps: [(X, 1, 3, 2), (X, 2, 2, 0), (Y, 1, 3, 2)],
    projects.project_link_matrix: [(X, X, 4, 0.8), (X, Y, 1, 0.2)],
    editors.newcomer_retention: [
        (date(2016, 1, 1), 0, 2, 1.0),
        (date(2016, 1, 1), 3, 1, 0.5),
        (date(2016, 2, 1), 0, 1, 1.0),
    ],
    editors.revision_size_changes: [
        (1, 1, JANUARY, None, 100, None),
        (1, 2, JANUARY, 1, 100, 0),
        (1, 3, APRIL, 1, 70, -30),
        (2, 1, FEBRUARY, 3, 5, None),
        (2, 2, FEBRUARY, 4, 9, 4),
    ],
    histories.consecutive_edit_links: [
        ("backward", 1, 1, 0.2),
        ("both", 2, 2, 0.4),
        ("forward", 1, 1, 0.2),
        ("none", 1, 1, 0.2),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, records in TABLES.items():
        create_local_df(spark, records, TABLE_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert rows(query(spark, tiny_dir)) == EXPECTED[query]
