"""Tests for link resolution, project labels and language mapping on a small handwritten wiki."""

import pytest

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.operators import languages, links
from linkloom.operators.link_audit import find_hot_link_targets
from linkloom.operators.projects import article_projects
from linkloom.operators.redirects import resolve_redirect_chains
from tests.support import rows

ARTICLES = {1: "Alpha", 2: "Beta_(film)", 3: "Gamma", 7: "Beta_film", 8: "Apollo_11"}
REDIRECTS = {
    4: ("Old_Beta", "Beta_(film)"),
    5: ("Older_Beta", "Old_Beta"),
    6: ("Broken", "Nowhere"),
}
LINKS = [
    (1, 0, "Beta_(film)", 0),
    (1, 0, "Old_Beta", 0),
    (2, 0, "Old_Beta", 0),
    (3, 0, "Older_Beta", 0),
    (4, 0, "Beta_(film)", 0),
    (99, 0, "Alpha", 0),
    (3, 0, "Broken", 0),
    (3, 0, "alpha", 0),
    (3, 1, "Alpha", 0),
    (11, 0, "Alpha", 1),
]


@pytest.fixture
def pages(spark):
    records = [(page_id, 0, title, False) for page_id, title in ARTICLES.items()]
    records += [(page_id, 0, title, True) for page_id, (title, _) in REDIRECTS.items()]
    records += [(11, 1, "Alpha", False), (14, 1, "Old_Beta", False)]
    return create_local_df(spark, records, schemas.PAGES)


@pytest.mark.parametrize(
    "fold, extra", [(False, []), (True, [(1, 7), (1, 7), (2, 7), (4, 7)])]
)
def test_links_follow_one_redirect_and_keep_duplicates(spark, pages, fold, extra):
    redirect_rows = [(page_id, 0, target) for page_id, (_, target) in REDIRECTS.items()]
    edges = links.resolve_links(
        create_local_df(spark, LINKS, schemas.PAGE_LINKS),
        pages,
        create_local_df(spark, redirect_rows, schemas.REDIRECTS),
        fold,
    )
    exact_matches = [(1, 2), (1, 2), (2, 2), (3, 4), (4, 2), (99, 1)]
    assert rows(edges.select("src", "dst")) == sorted(exact_matches + extra)


def test_labels_come_from_talk_pages_only(spark, pages):
    film = "WikiProject_Film_articles"
    categories = [
        (11, film),
        (14, film),
        (11, "Stub_articles"),
        (1, "WikiProject_Decoy_articles"),
    ]
    labels = article_projects(
        pages, create_local_df(spark, categories, schemas.CATEGORY_LINKS)
    )
    assert rows(labels) == [(1, film), (4, film)]


@pytest.mark.parametrize("fold, extra", [(False, []), (True, [(7, 102)])])
def test_language_mapping_skips_redirects_and_titles_with_digits(
    spark, pages, fold, extra
):
    titles = {
        "Alpha": "Альфа",
        "Beta (film)": "Бета (фільм)",
        "Gamma": "Гамма",
        "Apollo 11": "А 11",
    }
    entities = [
        ("Q", {"enwiki": en_title, "ukwiki": uk_title})
        for en_title, uk_title in titles.items()
    ]
    sitelinks = create_local_df(
        spark, [*entities, ("Q", {"enwiki": "Alpha"})], schemas.SITELINKS
    )
    uk_page_rows = [
        (page_id, 0, title.replace(" ", "_"), title == "Гамма")
        for page_id, title in enumerate(titles.values(), start=101)
    ]
    uk_pages = create_local_df(spark, uk_page_rows, schemas.PAGES)
    pairs = languages.title_pairs(sitelinks, "enwiki", "ukwiki", fold=fold)
    mapped = languages.map_languages(pairs, pages, uk_pages, fold)
    assert rows(mapped) == [(1, 101), (2, 102), *extra]
    assert rows(languages.find_unmatched_titles(pairs, uk_pages, fold)) == [
        ("Q", "Gamma", "Гамма")
    ]


def test_sites_must_be_language_editions(spark):
    with pytest.raises(ValueError, match="must end in"):
        languages.title_pairs(
            create_local_df(spark, [], schemas.SITELINKS), "enwiki", "enwikiquote"
        )


def test_long_redirect_chains_are_classified_as_resolved_broken_or_loop(spark):
    targets = {page: page + 1 for page in range(300)}
    del targets[199]
    targets[299] = 250
    pages = [(page, 0, f"P{page}", page != 99) for page in range(300)]
    redirect_rows = [(page, 0, f"P{target}") for page, target in targets.items()]
    chains = resolve_redirect_chains(
        create_local_df(spark, pages, schemas.PAGES),
        create_local_df(spark, redirect_rows, schemas.REDIRECTS),
    )
    assert rows(chains) == [
        *((page, "resolved", 99, 99 - page) for page in range(99)),
        *((page, "broken", None, None) for page in range(100, 200)),
        *((page, "loop", None, None) for page in range(200, 300)),
    ]


def test_finds_hot_targets_when_title_cardinality_exceeds_sketch_size(spark):
    title_expr = "CASE WHEN id % 10 = 0 THEN 'Hub' WHEN id > 17500 THEN 'Late' ELSE string(id) END"
    links_df = spark.range(20_000).selectExpr(
        "0 AS src_ns", "0 AS target_ns", f"{title_expr} AS target_title"
    )
    assert rows(find_hot_link_targets(links_df, one_in=10)) == [
        ("Hub", 2000),
        ("Late", 2250),
    ]
