"""DuckDB SQL equivalents of the link and redirect queries."""


def _articles_sql(pages: str = "wiki_pages") -> str:
    return f"(SELECT * FROM {pages} WHERE ns = 0 AND title != '')"


def _fold_title_sql(title_col: str) -> str:
    return f"regexp_replace(replace({title_col}, ' ', '_'), '[''(),]', '', 'g')"


def title_index_sql(
    pages: str = "wiki_pages", redirects: str = "page_redirects"
) -> str:
    """Build SQL for the title index over the given page and redirect tables."""
    return f"""
    SELECT title, page_id, is_redirect FROM {_articles_sql(pages)} WHERE NOT is_redirect
    UNION ALL
    SELECT p.title, t.page_id, true
    FROM {_articles_sql(pages)} p JOIN {redirects} r USING (page_id)
        JOIN {_articles_sql(pages)} t ON t.title = r.target_title
    WHERE p.is_redirect AND r.target_ns = 0
    """


def resolved_links_sql(
    links: str = "page_links",
    pages: str = "wiki_pages",
    redirects: str = "page_redirects",
) -> str:
    """Build SQL that resolves links to page ids using the given link, page and redirect tables."""
    return f"""
    SELECT src, target_title, page_id AS dst, is_redirect AS via_redirect
    FROM {links} JOIN ({title_index_sql(pages, redirects)}) ON title = target_title
    WHERE src_ns = 0 AND target_ns = 0
    """


TITLE_INDEX = title_index_sql()
RESOLVE_LINKS = resolved_links_sql()

_ARTICLE_LINKS = "(SELECT * FROM page_links WHERE src_ns = 0 AND target_ns = 0)"

RESOLVE_REDIRECTS = f"""
SELECT r.page_id, t.page_id AS target_id, t.is_redirect AS target_is_redirect
FROM page_redirects r JOIN {_articles_sql()} t ON t.title = r.target_title WHERE r.target_ns = 0
"""

RESOLVE_LINKS_FOLDED = f"""
WITH keyed AS (SELECT *, {_fold_title_sql("title")} AS key FROM wiki_pages WHERE ns = 0 AND key != ''),
offers AS (
    SELECT key, page_id AS dst FROM keyed WHERE NOT is_redirect
    UNION ALL
    SELECT p.key, t.page_id FROM keyed p JOIN page_redirects r USING (page_id)
        JOIN keyed t ON t.key = {_fold_title_sql("r.target_title")}
    WHERE p.is_redirect AND r.target_ns = 0),
folded AS (
    SELECT src, dst, count(*) AS n_edges
    FROM {_ARTICLE_LINKS} JOIN offers ON key = {_fold_title_sql("target_title")} GROUP BY ALL),
exact AS (SELECT src, dst, count(*) AS n FROM ({RESOLVE_LINKS}) GROUP BY ALL)
SELECT src, dst, n_edges, coalesce(n, 0) AS n_exact FROM folded LEFT JOIN exact USING (src, dst)
"""

LINK_RESOLUTION_REPORT = f"""
SELECT CASE
        WHEN l.src_ns != 0 OR l.target_ns != 0 THEN 'other_namespace'
        WHEN p.page_id IS NULL THEN 'missing_title'
        WHEN NOT p.is_redirect THEN 'direct'
        WHEN r.target_id IS NULL THEN 'broken_redirect'
        WHEN r.target_is_redirect THEN 'double_redirect'
        ELSE 'via_redirect' END AS outcome,
    count(*) AS n_links, count(DISTINCT l.target_title) AS n_titles,
    count(*) FILTER (s.page_id IS NULL) AS n_unknown_source
FROM page_links l LEFT JOIN {_articles_sql()} p ON p.title = l.target_title
    LEFT JOIN ({RESOLVE_REDIRECTS}) r ON r.page_id = p.page_id
    LEFT JOIN wiki_pages s ON s.page_id = l.src
GROUP BY outcome
"""

WANTED_ARTICLES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, target_title))::INT AS pos,
    target_title AS title, count(*) AS n_links
FROM {_ARTICLE_LINKS}
WHERE target_title != '' AND target_title NOT IN (SELECT title FROM {_articles_sql()})
GROUP BY target_title QUALIFY pos <= 100
"""

FOLDED_TITLE_COLLISIONS = f"""
WITH shared AS (
    SELECT {_fold_title_sql("title")} AS title_key, list(page_id ORDER BY page_id) AS page_ids
    FROM wiki_pages WHERE ns = 0 AND title_key != '' GROUP BY title_key HAVING count(*) > 1),
linked AS (
    SELECT {_fold_title_sql("target_title")} AS title_key, count(*) AS n
    FROM {_ARTICLE_LINKS} GROUP BY ALL)
SELECT title_key, page_ids, coalesce(n, 0) AS n_links FROM shared LEFT JOIN linked USING (title_key)
"""

HOT_LINK_TARGETS = f"""
SELECT target_title, count(*) AS est_links FROM {_ARTICLE_LINKS} GROUP BY target_title
HAVING count(*) * 1000 >= (SELECT count(*) FROM {_ARTICLE_LINKS})
"""

REDIRECT_AUDIT = """
SELECT coalesce(p.page_id, r.page_id) AS page_id,
    CASE
        WHEN p.page_id IS NULL THEN 'unknown_page'
        WHEN NOT p.is_redirect THEN 'not_flagged'
        WHEN r.page_id IS NULL THEN 'no_row'
        WHEN t.page_id IS NULL THEN 'missing_target'
        WHEN t.page_id = p.page_id THEN 'self'
        WHEN t.ns != p.ns THEN 'cross_namespace'
        WHEN t.is_redirect THEN 'double'
        ELSE 'ok' END AS status,
    t.page_id AS target_id
FROM wiki_pages p FULL JOIN page_redirects r ON p.page_id = r.page_id
    LEFT JOIN wiki_pages t ON t.ns = r.target_ns AND t.title = r.target_title AND t.title != ''
WHERE p.is_redirect OR r.page_id IS NOT NULL
"""

RESOLVE_REDIRECT_CHAINS = f"""
WITH RECURSIVE hop AS ({RESOLVE_REDIRECTS}),
walk AS (
    SELECT page_id, page_id AS here, [page_id] AS visited, NULL::VARCHAR AS status
    FROM wiki_pages WHERE ns = 0 AND is_redirect
    UNION ALL
    SELECT walk.page_id, target_id, list_append(visited, target_id), CASE
        WHEN target_id IS NULL THEN 'broken'
        WHEN list_contains(visited, target_id) THEN 'loop'
        WHEN NOT target_is_redirect THEN 'resolved' END
    FROM walk LEFT JOIN hop ON hop.page_id = here WHERE status IS NULL)
SELECT page_id, status, if(status = 'resolved', here, NULL) AS final_id,
    if(status = 'resolved', len(visited) - 1, NULL)::INT AS hops
FROM walk WHERE status IS NOT NULL
"""

CANONICAL_ARTICLE_GRAPH = f"""
SELECT src, if(t.is_redirect, final_id, t.page_id) AS dst, count(*) AS n_links
FROM {_ARTICLE_LINKS} JOIN {_articles_sql()} t ON t.title = target_title
    LEFT JOIN ({RESOLVE_REDIRECT_CHAINS}) USING (page_id)
WHERE dst IS NOT NULL AND src IN (SELECT page_id FROM wiki_pages WHERE ns = 0 AND NOT is_redirect)
GROUP BY ALL
"""
