"""DuckDB SQL equivalents of the cross-language queries."""

from linkloom.plans.dumps_sql import SITELINKS
from linkloom.plans.links_sql import RESOLVE_LINKS
from linkloom.plans.projects_sql import ARTICLE_PROJECTS

_NO_DIGITS = r"NOT regexp_matches(a.title || b.title, '\p{Nd}')"
_TITLED_SITELINKS_CTE = (
    f"titled AS MATERIALIZED (SELECT * FROM ({SITELINKS}) WHERE title != '')"
)


def title_pairs_sql(left_site: str, right_site: str, drop_digits: bool = True) -> str:
    """Build SQL that pairs each entity's titles on the two given sites."""
    return f"""
    WITH {_TITLED_SITELINKS_CTE}
    SELECT a.entity_id, replace(a.title, ' ', '_') AS left_title,
        replace(b.title, ' ', '_') AS right_title
    FROM titled a JOIN titled b USING (line_id)
    WHERE a.site = '{left_site}' AND b.site = '{right_site}' AND {_NO_DIGITS if drop_digits else "true"}
    """


def mapped_ids_sql(pairs_query: str, left_pages: str, right_pages: str) -> str:
    """Build SQL that resolves title pairs to article ids in two page tables, keeping duplicates."""
    return f"""
    SELECT l.page_id AS left_id, r.page_id AS right_id
    FROM ({pairs_query}) JOIN {left_pages} l ON l.title = left_title
        JOIN {right_pages} r ON r.title = right_title
    WHERE l.ns = 0 AND r.ns = 0 AND NOT l.is_redirect AND NOT r.is_redirect
    """


TITLE_PAIRS = title_pairs_sql("nlwiki", "bgwiki")

_ALL_PAIRS = title_pairs_sql("nlwiki", "bgwiki", drop_digits=False)

MAP_LANGUAGES = f"""
SELECT *, count(*) OVER (PARTITION BY left_id) = 1 AND count(*) OVER (PARTITION BY right_id) = 1
    AS one_to_one
FROM (SELECT DISTINCT * FROM ({mapped_ids_sql(_ALL_PAIRS, "wiki_pages", "sister_pages")}))
"""

UNMATCHED_TITLES = f"""
SELECT left_title, right_title,
    if(right_title IN (SELECT title FROM sister_pages WHERE ns = 0), 'redirect', 'missing')
        AS reason,
    count(*) AS n_lines
FROM ({TITLE_PAIRS})
WHERE right_title NOT IN (SELECT title FROM sister_pages WHERE ns = 0 AND NOT is_redirect)
GROUP BY left_title, right_title
"""

SITE_PAIR_COVERAGE = f"""
WITH {_TITLED_SITELINKS_CTE}
SELECT a.site AS site_a, b.site AS site_b, count(DISTINCT a.entity_id) AS n_entities,
    count(DISTINCT a.entity_id) FILTER ({_NO_DIGITS}) AS n_usable
FROM titled a JOIN titled b USING (line_id)
WHERE a.site < b.site AND ends_with(a.site, 'wiki') AND ends_with(b.site, 'wiki')
GROUP BY a.site, b.site
"""

TRANSLATION_GAPS = f"""
WITH gaps AS (
    SELECT page_id, count(DISTINCT src) AS n_sources
    FROM wiki_pages LEFT JOIN ({RESOLVE_LINKS}) ON dst = page_id AND src != dst
    WHERE ns = 0 AND NOT is_redirect AND page_id NOT IN (SELECT left_id FROM ({MAP_LANGUAGES}))
    GROUP BY page_id)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY n_sources DESC, page_id))::INT AS pos,
    page_id, n_sources
FROM gaps JOIN ({ARTICLE_PROJECTS}) USING (page_id) QUALIFY pos <= 20
"""

TRANSFER_PROJECT_LABELS = f"""
SELECT s.page_id, count(DISTINCT left_id) AS n_counterparts,
    list_sort(list_distinct(list(category))) AS labels
FROM sister_pages s LEFT JOIN ({MAP_LANGUAGES}) ON right_id = s.page_id
    LEFT JOIN ({ARTICLE_PROJECTS}) l ON l.page_id = left_id
WHERE ns = 0 AND NOT is_redirect GROUP BY s.page_id
"""

TRANSLATE_LINK_GRAPH = f"""
WITH mapping AS ({MAP_LANGUAGES})
SELECT s.right_id AS src, d.right_id AS dst, count(*) AS n_edges
FROM ({RESOLVE_LINKS}) e JOIN mapping s ON s.left_id = e.src JOIN mapping d ON d.left_id = e.dst
GROUP BY s.right_id, d.right_id
"""
