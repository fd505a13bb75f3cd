"""DuckDB SQL batch equivalents of the streaming jobs' final results."""

from linkloom.plans.dumps_sql import ENTITIES, SITELINKS
from linkloom.plans.editors_sql import QUALIFYING_REVISIONS, UTC_DATE, history_pages_sql
from linkloom.plans.graph_sql import IS_CLEAN, degrees_sql
from linkloom.plans.links_sql import RESOLVE_LINKS
from linkloom.plans.projects_sql import ARTICLE_PROJECTS

REVISION_INGEST = f"""
SELECT {UTC_DATE} AS edit_date, count(*) AS n_revisions,
    count(*) FILTER (user_id IS NULL) AS n_guest, count(*) FILTER (minor) AS n_minor
FROM (SELECT DISTINCT * FROM revisions) WHERE ts IS NOT NULL GROUP BY edit_date
"""

EDITOR_HISTORIES = f"""
SELECT user_id, list(page_id ORDER BY pos) AS page_ids, max(last_ts) AS last_ts
FROM ({history_pages_sql(QUALIFYING_REVISIONS)}) GROUP BY user_id
"""

HEAVY_EDITORS = f"""
SELECT user_id, count(*) AS n_pages, max(first_ts) FILTER (pos = 1001) AS heavy_since
FROM ({history_pages_sql(QUALIFYING_REVISIONS, keep="true")}) GROUP BY user_id
"""

EDIT_SESSIONS = f"""
WITH pauses AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS pause
    FROM ({QUALIFYING_REVISIONS})),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600e6) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM pauses)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_revisions,
    count(DISTINCT page_id) AS n_pages
FROM numbered GROUP BY user_id, sitting
"""

TRENDING_ARTICLES = f"""
SELECT window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, page_id))::INT AS pos,
    page_id, count(DISTINCT user_id) AS n_editors
FROM (SELECT *, {UTC_DATE} - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM ({QUALIFYING_REVISIONS}))
GROUP BY window_start, page_id QUALIFY pos <= 10
"""

PROJECT_ACTIVITY = f"""
SELECT date_trunc('month', {UTC_DATE})::DATE AS month_start,
    coalesce(category, '(none)') AS category,
    count(*) AS n_revisions, count(DISTINCT user_id) AS n_editors
FROM ({QUALIFYING_REVISIONS}) LEFT JOIN ({ARTICLE_PROJECTS}) USING (page_id) GROUP BY ALL
"""

LINK_DEGREES = f"""
SELECT vertex_id, in_degree, out_degree, {IS_CLEAN} AS kept FROM ({degrees_sql(RESOLVE_LINKS)})
"""

SITELINK_UPSERTS = f"""
SELECT entity_id, site, title, lastrevid FROM ({SITELINKS})
WHERE line_id IN (
    SELECT line_id FROM ({ENTITIES})
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY lastrevid DESC NULLS LAST, line_id DESC) = 1)
"""
