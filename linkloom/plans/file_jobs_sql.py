"""DuckDB SQL reference implementations of the batch jobs."""

from linkloom.plans import dumps_sql
from linkloom.plans.editors_sql import history_pages_sql, qualifying_revisions_sql
from linkloom.plans.graph_sql import IS_CLEAN, VERTEX_DEGREES, clean_edges_sql
from linkloom.plans.languages_sql import mapped_ids_sql, title_pairs_sql
from linkloom.plans.links_sql import resolved_links_sql
from linkloom.plans.projects_sql import labels_sql

_PAGES = f"(FROM ({dumps_sql.READ_PAGES}) WHERE wiki = 'enwiki')"
_SISTER_PAGES = f"(FROM ({dumps_sql.READ_PAGES}) WHERE wiki = 'ukwiki')"
_REDIRECTS = f"(FROM ({dumps_sql.READ_REDIRECTS}) WHERE wiki = 'enwiki')"
_LINKS = f"(FROM ({dumps_sql.READ_PAGELINKS}) WHERE wiki = 'enwiki')"
_CATEGORIES = f"(FROM ({dumps_sql.READ_CATEGORYLINKS}) WHERE wiki = 'enwiki')"
_TITLE_PAIRS = title_pairs_sql("enwiki", "ukwiki")
_QUALIFYING_REVISIONS = qualifying_revisions_sql(f"({dumps_sql.READ_REVISION_TSV})")

ARTICLE_GRAPH = (
    f"SELECT src, dst FROM ({resolved_links_sql(_LINKS, _PAGES, _REDIRECTS)})"
)

CLEAN_ARTICLE_GRAPH = f"""
WITH edges AS MATERIALIZED ({ARTICLE_GRAPH}) SELECT * FROM ({clean_edges_sql("FROM edges")})
"""

ARTICLE_CLASSIFICATION = labels_sql(_PAGES, _CATEGORIES)

SITELINK_EXTRACTION = f"SELECT entity_id, site, title FROM ({dumps_sql.SITELINKS})"

LANGUAGE_MAPPING = mapped_ids_sql(_TITLE_PAIRS, _PAGES, _SISTER_PAGES)

LANGUAGE_MAPPING_DEBUG = f"""
WITH pairs AS ({_TITLE_PAIRS}),
articles AS (SELECT title FROM {_SISTER_PAGES} WHERE ns = 0 AND NOT is_redirect)
SELECT 'title_pairs' AS measure, count(*) AS n FROM pairs
UNION ALL SELECT 'right_articles', count(*) FROM articles
UNION ALL SELECT 'unmatched_pairs', count(*) FROM pairs WHERE right_title NOT IN (FROM articles)
UNION ALL SELECT 'written_pairs', count(*) FROM ({LANGUAGE_MAPPING})
"""

EDITOR_HISTORIES = (
    f"SELECT user_id, pos, page_id FROM ({history_pages_sql(_QUALIFYING_REVISIONS)})"
)

_IS_UNIQUE_HISTORY = """count(DISTINCT page_id) <= 1000 AND count(*) - count(DISTINCT page_id) <= 20
    AND count(DISTINCT page_title) = count(DISTINCT page_id)"""
UNIQUE_HISTORIES = f"SELECT user_id, pos, page_id FROM ({history_pages_sql(_QUALIFYING_REVISIONS, _IS_UNIQUE_HISTORY)})"

EDITOR_STATISTICS = f"""
SELECT n_pages, count(*) AS n_users
FROM (SELECT count(DISTINCT page_id) AS n_pages FROM ({_QUALIFYING_REVISIONS}) GROUP BY user_id)
WHERE n_pages < 500 GROUP BY n_pages
"""

GRAPH_COUNT = f"""
SELECT (SELECT count(*) FROM ({VERTEX_DEGREES})) AS n_vertices, count(*) AS n_edges
FROM ({dumps_sql.EDGES})
"""

GRAPH_CLEANING = clean_edges_sql(dumps_sql.EDGES)

GRAPH_ANALYSIS = f"""
SELECT out_rate, count(*) AS n_vertices FROM ({VERTEX_DEGREES})
GROUP BY out_rate ORDER BY out_rate DESC LIMIT 100
"""

COMPACT_GRAPH = f"""
WITH numbers AS (
    SELECT vertex_id, row_number() OVER (ORDER BY vertex_id) - 1 AS number
    FROM ({VERTEX_DEGREES}) WHERE {IS_CLEAN})
SELECT row_number() OVER (ORDER BY src, dst) - 1 AS edge_no,
    s.number AS src_no, d.number AS dst_no, src, dst
FROM ({GRAPH_CLEANING}) JOIN numbers s ON src = s.vertex_id JOIN numbers d ON dst = d.vertex_id
"""
