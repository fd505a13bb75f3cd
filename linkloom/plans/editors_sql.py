"""DuckDB SQL reference implementations of the editor activity queries."""

_IS_HUMAN_EDITOR = "user_id != 0 AND NOT contains(lower(user_name), 'bot')"
UTC_DATE = "make_timestamp(epoch_us(ts))::DATE"


def qualifying_revisions_sql(revisions: str = "revisions", minor: bool = False) -> str:
    """Build SQL that applies the default filter to the given revisions table."""
    return f"""
    SELECT * FROM {revisions}
    WHERE {_IS_HUMAN_EDITOR} AND minor = {minor} AND ts > '2015-02-01 00:00:00+00' AND bytes >= 50
    """


def history_pages_sql(
    revisions_sql: str, keep: str = "count(DISTINCT page_id) <= 1000"
) -> str:
    """Build SQL that numbers pages by first edit for editors passing HAVING condition ``keep``."""
    return f"""
    SELECT user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY min(ts), page_id))::INT AS pos,
        page_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({revisions_sql})
    WHERE user_id IN (SELECT user_id FROM ({revisions_sql}) GROUP BY user_id HAVING {keep})
    GROUP BY user_id, page_id
    """


QUALIFYING_REVISIONS = qualifying_revisions_sql()

FILTER_REVISIONS = (
    f"SELECT user_id, page_id, page_title, bytes, ts FROM ({QUALIFYING_REVISIONS})"
)

HEAVY_EDITORS = f"""
SELECT user_id, count(*) AS n_revisions, count(DISTINCT page_id) AS n_pages,
    n_pages > 1000 AS is_heavy
FROM ({QUALIFYING_REVISIONS}) GROUP BY user_id
"""

DROP_HEAVY_EDITORS = f"""
SELECT * FROM ({FILTER_REVISIONS})
WHERE user_id IN (SELECT user_id FROM ({HEAVY_EDITORS}) WHERE NOT is_heavy)
"""

EDITOR_HISTORIES = f"""
SELECT user_id, list(page_id ORDER BY pos) AS page_ids
FROM ({history_pages_sql(QUALIFYING_REVISIONS)}) GROUP BY user_id
"""

MINOR_EDIT_HISTORIES = f"""
SELECT user_id, list(page_id ORDER BY pos) AS page_ids
FROM ({history_pages_sql(qualifying_revisions_sql(minor=True))}) GROUP BY user_id
"""

_IS_MODERATE_EDITOR = """count(DISTINCT page_id) BETWEEN 10 AND 200
    AND count(*) - count(DISTINCT page_id) < 10
    AND count(DISTINCT page_title) = count(DISTINCT page_id)"""
EDITOR_PAGE_SETS = f"SELECT user_id, page_id FROM ({history_pages_sql(QUALIFYING_REVISIONS, _IS_MODERATE_EDITOR)})"

REVISION_STAGE_COUNTS = f"""
WITH staged AS (
    SELECT user_id, page_id, CASE
        WHEN user_id IS NULL OR user_id = 0 THEN 'no_user'
        WHEN minor THEN 'minor'
        WHEN user_name IS NULL OR contains(lower(user_name), 'bot') THEN 'bot_name'
        WHEN ts IS NULL OR ts <= '2015-02-01 00:00:00+00' THEN 'too_old'
        WHEN bytes IS NULL OR bytes < 50 THEN 'too_small'
        WHEN user_id IN (SELECT user_id FROM ({HEAVY_EDITORS}) WHERE is_heavy) THEN 'heavy_editor'
        ELSE 'kept' END AS stage
    FROM revisions),
stages AS (
    SELECT unnest(['no_user', 'minor', 'bot_name', 'too_old', 'too_small', 'heavy_editor', 'kept'])
        AS stage)
SELECT stage, count(page_id) AS n_revisions, count(DISTINCT user_id) AS n_users
FROM stages LEFT JOIN staged USING (stage) GROUP BY stage
"""

NEWCOMER_RETENTION = f"""
WITH edits AS (
    SELECT user_id, date_trunc('month', {UTC_DATE})::DATE AS month FROM revisions
    WHERE {_IS_HUMAN_EDITOR} AND ts IS NOT NULL),
members AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size
    FROM edits GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT user_id) AS n_editors, n_editors / any_value(size) AS retained
FROM edits JOIN members USING (user_id) GROUP BY cohort_month, months_since
"""

REVISION_SIZE_CHANGES = """
SELECT page_id, row_number() OVER page AS seq, ts, user_id, bytes,
    bytes - lag(bytes) OVER page AS size_change
FROM (SELECT DISTINCT page_id, ts, bytes, user_id FROM revisions)
WHERE ts IS NOT NULL AND bytes IS NOT NULL
WINDOW page AS (PARTITION BY page_id ORDER BY ts, bytes, user_id NULLS FIRST)
"""

MERGE_EDITOR_HISTORIES = f"""
WITH first_load AS (
    SELECT user_id, page_id, max(ts) AS old_ts FROM ({QUALIFYING_REVISIONS})
    WHERE ts < '2018-01-01 00:00:00+00' GROUP BY ALL)
SELECT user_id, page_id, pos, first_ts, last_ts, CASE
    WHEN old_ts IS NULL THEN 'inserted' WHEN old_ts != last_ts THEN 'updated' ELSE 'unchanged'
    END AS status
FROM ({history_pages_sql(QUALIFYING_REVISIONS)}) LEFT JOIN first_load USING (user_id, page_id)
"""
