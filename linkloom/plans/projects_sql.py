"""DuckDB SQL equivalents of the project queries."""

from linkloom.plans.editors_sql import QUALIFYING_REVISIONS, UTC_DATE, history_pages_sql
from linkloom.plans.graph_sql import IS_CLEAN, clean_edges_sql, degrees_sql
from linkloom.plans.links_sql import RESOLVE_LINKS


def labels_sql(pages: str = "wiki_pages", categories: str = "category_links") -> str:
    """Build SQL that derives project labels from the given page and category tables."""
    return f"""
    SELECT a.page_id, category
    FROM {pages} a JOIN {pages} talk USING (title) JOIN {categories} c ON c.page_id = talk.page_id
    WHERE a.ns = 0 AND talk.ns = 1 AND title != ''
        AND starts_with(category, 'WikiProject') AND ends_with(category, 'articles')
    """


ARTICLE_PROJECTS = f"SELECT DISTINCT * FROM ({labels_sql()})"

LABELED_CLEAN_GRAPH = f"""
WITH kept AS (SELECT vertex_id AS page_id FROM ({degrees_sql(RESOLVE_LINKS)}) WHERE {IS_CLEAN}),
lists AS (
    SELECT page_id, list(category ORDER BY category) AS labels
    FROM ({ARTICLE_PROJECTS}) GROUP BY ALL)
SELECT page_id, title, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
    coalesce(labels, []) AS labels
FROM kept LEFT JOIN wiki_pages USING (page_id) LEFT JOIN lists USING (page_id)
    LEFT JOIN ({degrees_sql(clean_edges_sql(RESOLVE_LINKS))}) ON vertex_id = page_id
"""

PROJECT_LINK_MATRIX = f"""
WITH labels AS ({ARTICLE_PROJECTS})
SELECT s.category AS src_category, d.category AS dst_category, count(*) AS n_edges,
    count(*) / sum(count(*)) OVER (PARTITION BY s.category) AS share
FROM ({RESOLVE_LINKS}) JOIN labels s ON s.page_id = src JOIN labels d ON d.page_id = dst
GROUP BY s.category, d.category
"""

EDITOR_PROJECT_AFFINITY = f"""
WITH edited AS (
    SELECT user_id, page_id, count(*) OVER (PARTITION BY user_id) AS total
    FROM ({history_pages_sql(QUALIFYING_REVISIONS)}))
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category))::INT AS pos,
    category, count(*) AS n_pages, count(*) / total AS share
FROM edited JOIN ({ARTICLE_PROJECTS}) USING (page_id)
GROUP BY user_id, category, total QUALIFY pos <= 3
"""

EXACT_PROJECT_EDITORS = f"""
SELECT category, coalesce(year, 'all') AS period, count(DISTINCT user_id) AS n_editors
FROM (SELECT *, strftime({UTC_DATE}, '%Y') AS year FROM ({QUALIFYING_REVISIONS}))
    JOIN ({ARTICLE_PROJECTS}) USING (page_id)
GROUP BY category, ROLLUP (year)
"""
