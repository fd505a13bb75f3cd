"""Tests for URL filter rules and the rule index."""

from fnmatch import fnmatchcase
from urllib.parse import urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.core.frames import create_local_df
from linkloom.llm import queries, queries_sql, url_filter
from linkloom.llm.corpus import URL_RULES
from linkloom.llm.url_filter import (
    RuleMatcher,
    Rule,
    index_rules,
    classify_urls,
    count_rule_tokens,
)
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, physical_plan, rows

PAGE_SCHEMA = "page_id long, url string"
LONG_PATH = "/en/1" + "x/" * 200_000
CASES = [
    (
        "https://a.EXAMPLE.org/es/1?q",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/123#x",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://my-example.org/es/", "my-example.org", "/es/", "org/", "allow"),
    ("https://example.org?u=/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/\n?u=http://b.org/", "É.com", "/de/\n", "com/de/", "block"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (
        "http://example.org" + LONG_PATH,
        "example.org",
        LONG_PATH,
        "example.org/en/1",
        "block",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_edge_case_and_duplicate_urls_match_longest_rule(spark):
    pages = create_local_df(spark, [(None, case[0]) for case in CASES * 2], PAGE_SCHEMA)
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host", "rule", "token"), URL_RULES
    )
    assert rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(CASES * 2)
    assert set(rows(classified_df.select("token", "`odd.name`"))) == {
        ("extra", "extra")
    }
    assert "Exchange" not in physical_plan(classified_df)


@pytest.mark.parametrize("rules", [URL_RULES, URL_RULES[::-1]])
def test_rules_split_across_broadcasts_give_same_verdicts(spark, monkeypatch, rules):
    monkeypatch.setattr(url_filter, "RULE_BYTES_AT_ONCE", 20)
    classified_df = classify_urls(
        create_local_df(spark, [case[:1] for case in CASES], "url string"), rules
    )
    assert rows(classified_df) == sort_rows(CASES)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert rows(classify_urls(create_local_df(spark, [], PAGE_SCHEMA), URL_RULES)) == []
    pages = create_local_df(spark, [(1, "http://a.org/")], PAGE_SCHEMA)
    assert rows(classify_urls(pages, [], "block").select("rule", "verdict")) == [
        (None, "block")
    ]
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, [Rule("deny", "org")])


def test_rule_is_indexed_by_rarest_complete_token(spark):
    parsed_urls = [
        ("a.example.org", "/en/"),
        ("example.org", "/en/"),
        ("b.org", "/en/es"),
    ]
    counts = count_rule_tokens(
        create_local_df(spark, parsed_urls, "host string, path string"), URL_RULES
    )
    assert counts == {".org": 3, ".example": 2, "/en": 3, "/es": 1}
    index = index_rules(URL_RULES, counts)
    assert (index["/es"], index[".example"]) == ([URL_RULES[1]], [URL_RULES[2]])


def test_index_lookup_prunes_candidate_rules():
    rules = [Rule("block", f"site{i}.com") for i in range(20_000)]
    matcher = RuleMatcher(index_rules(rules, {".com": 10}))
    assert matcher.candidates("www.site7.com", "/") == [rules[7]]


def test_wildcard_matching_and_tie_breaking():
    lines = "block ad*.NET/*/banner", "block */[x]", "allow a.io/b*", "block a.io/*c"
    matcher = RuleMatcher(index_rules([Rule.parse(line) for line in lines], {}))
    assert matcher.decide("x.ads.net", "/a/b/banners") == ("ad*.net/*/banner", "block")
    assert matcher.decide("bad.net", "/a/banner") == (None, "allow")
    assert matcher.decide("any", "/[x]") == ("*/[x]", "block")
    assert matcher.decide("a.io", "/bc") == ("a.io/*c", "block")


@given(
    st.lists(
        st.builds(
            Rule, st.just("block"), *(st.text(s, max_size=4) for s in ("a.*", "a/*"))
        )
    ),
    st.text("ab.", max_size=5),
    st.text("ab/", max_size=5),
)
def test_indexed_lookup_matches_full_scan(rules, host, path):
    full_scan_matcher = RuleMatcher({"": rules})
    assert RuleMatcher(index_rules(rules, {})).decide(
        host, path
    ) == full_scan_matcher.decide(host, path)


def reference_verdict(rules, host, path):
    """Return the expected ``(rule, verdict)`` by evaluating every rule as a glob pattern."""
    matches = [
        (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if fnmatchcase(f".{host}", f"*.{rule.host}")
        and fnmatchcase(path, f"{rule.path}*")
    ]
    return min(matches)[2:] if matches else (None, "allow")


@given(
    st.lists(
        st.builds(
            Rule,
            st.sampled_from(["allow", "block"]),
            st.text("a.*", min_size=1, max_size=4),
            st.text("a/*", max_size=3).map("/{}".format),
        )
    ),
    st.text("ab.", max_size=5),
    st.text("ab/", max_size=5).map("/{}".format),
)
def test_matcher_agrees_with_glob_reference(rules, host, path):
    assert RuleMatcher(index_rules(rules, {})).decide(host, path) == reference_verdict(
        rules, host, path
    )


def test_query_matches_glob_reference(spark, medium_dir):
    pages = read_table_rows(medium_dir, "pages", "page_id", "url")
    parsed_urls = [
        (page_id, urlsplit(url).netloc.lower(), urlsplit(url).path)
        for page_id, url in pages
    ]
    expected = [
        (*parsed_url, *reference_verdict(URL_RULES, *parsed_url[1:]))
        for parsed_url in parsed_urls
    ]
    assert rows(queries.url_verdicts(spark, medium_dir)) == expected
    assert {row[-1] for row in expected} == {"allow", "block"}


def test_query_matches_reference_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts_df, medium_dir, queries_sql.URL_VERDICTS)
