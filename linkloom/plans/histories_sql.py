"""Brute-force DuckDB SQL equivalents of the editor history queries."""

from linkloom.plans.dumps_sql import HISTORY_MENTIONS, READ_EDGE_LIST, TO_INTERACTIONS
from linkloom.plans.graph_sql import IS_CLEAN, VERTEX_DEGREES

RECENT_EDIT_HOLDOUT = f"""
SELECT user_id, pos, page_id, n > 1 AND pos > n - ceil(n / 10) AS held_out
FROM (
    SELECT user_id, page_id, count(*) OVER (PARTITION BY user_id) AS n,
        (row_number() OVER (PARTITION BY user_id ORDER BY min([line_id, place])))::INT AS pos
    FROM ({HISTORY_MENTIONS}) GROUP BY user_id, page_id)
"""

_SPLIT_CTES = f"""history AS MATERIALIZED ({RECENT_EDIT_HOLDOUT}),
train AS (SELECT user_id, page_id FROM history WHERE NOT held_out),
test AS (SELECT user_id, page_id FROM history WHERE held_out)"""

_LINKS_CTE = f"links AS MATERIALIZED (SELECT src, dst FROM ({READ_EDGE_LIST}))"


def _user_metrics_sql(ranked_test_pages_query: str) -> str:
    """Build SQL for per-editor metrics from each test page's rank (``pos``, null for a miss)."""

    def ndcg_sql(k: int) -> str:
        ideal_dcg = f"list_sum(list_transform(range(least(count(*), {k})), lambda i: 1 / log2(i + 2)))"
        return f"coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= {k}), 0) / {ideal_dcg} AS ndcg_at_{k}"

    return f"""
    SELECT user_id, count(*) FILTER (pos <= 50) / 50 AS precision_at_50,
        count(*) FILTER (pos <= 100) / 100 AS precision_at_100,
        coalesce(sum(hit_no / pos), 0) / count(*) AS average_precision,
        count(pos) / count(*) AS recall, {ndcg_sql(50)}, {ndcg_sql(100)}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos NULLS LAST) AS hit_no
        FROM ({ranked_test_pages_query}))
    GROUP BY user_id
    """


POPULARITY_BASELINE_METRICS = f"""
WITH {_SPLIT_CTES},
popular AS (
    SELECT page_id, row_number() OVER (ORDER BY count(*) DESC, page_id) AS pos
    FROM train GROUP BY page_id QUALIFY pos <= 100),
scores AS ({_user_metrics_sql("FROM test LEFT JOIN popular USING (page_id)")})
SELECT unnest(['precision_at_50', 'precision_at_100', 'map', 'recall', 'ndcg_at_50', 'ndcg_at_100'])
        AS metric,
    unnest([avg(precision_at_50), avg(precision_at_100), avg(average_precision), avg(recall),
        avg(ndcg_at_50), avg(ndcg_at_100)]) AS value
FROM scores
"""

LINK_NEIGHBOR_RECOMMENDATIONS = f"""
WITH {_SPLIT_CTES}, {_LINKS_CTE},
candidates AS (
    SELECT user_id, dst AS page_id, count(*) AS score
    FROM train JOIN links ON src = train.page_id GROUP BY user_id, dst)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, page_id))::INT AS pos,
    page_id, score
FROM candidates ANTI JOIN train USING (user_id, page_id) QUALIFY pos <= 100
"""

LINK_RECOMMENDER_USER_METRICS = f"""
WITH {_SPLIT_CTES}, lists AS MATERIALIZED ({LINK_NEIGHBOR_RECOMMENDATIONS}),
scores AS ({_user_metrics_sql("FROM test LEFT JOIN lists USING (user_id, page_id)")})
SELECT * FROM (SELECT user_id, count(*) AS n_train FROM train GROUP BY ALL)
JOIN scores USING (user_id) WHERE user_id IN (SELECT user_id FROM lists)
"""

HELD_OUT_LINK_DISTANCE = f"""
WITH {_SPLIT_CTES}, {_LINKS_CTE},
one AS (SELECT DISTINCT user_id, dst AS page_id FROM train JOIN links ON src = train.page_id),
two AS (SELECT DISTINCT user_id, dst AS page_id FROM one JOIN links ON src = one.page_id),
three AS (SELECT DISTINCT user_id, dst AS page_id FROM two JOIN links ON src = two.page_id),
reached AS (
    SELECT *, 1 AS hops FROM one UNION ALL SELECT *, 2 FROM two UNION ALL SELECT *, 3 FROM three)
SELECT user_id, page_id, min(hops) AS hops FROM test LEFT JOIN reached USING (user_id, page_id)
GROUP BY ALL
"""

HISTORIES_ON_CLEAN_GRAPH = f"""
SELECT user_id, count(*) AS n_pages, count(vertex_id) AS n_in_graph,
    coalesce(list(page_id ORDER BY pos) FILTER ({IS_CLEAN}), []) AS page_ids
FROM ({RECENT_EDIT_HOLDOUT}) LEFT JOIN ({VERTEX_DEGREES}) ON vertex_id = page_id GROUP BY user_id
"""

CONSECUTIVE_EDIT_LINKS = f"""
WITH history AS MATERIALIZED ({RECENT_EDIT_HOLDOUT}), {_LINKS_CTE}
SELECT CASE
        WHEN there.src IS NOT NULL AND back.src IS NOT NULL THEN 'both'
        WHEN there.src IS NOT NULL THEN 'forward'
        WHEN back.src IS NOT NULL THEN 'backward'
        ELSE 'none' END AS relation,
    count(*) AS n_steps, count(DISTINCT a.user_id) AS n_users,
    count(*) / sum(count(*)) OVER () AS share
FROM history a JOIN history b ON a.user_id = b.user_id AND b.pos = a.pos + 1
    LEFT JOIN links there ON there.src = a.page_id AND there.dst = b.page_id
    LEFT JOIN links back ON back.src = b.page_id AND back.dst = a.page_id
GROUP BY relation
"""

_INTERACTIONS_WITH_PAGE_COUNT = f"SELECT *, count(*) OVER (PARTITION BY user_id) AS n_pages FROM ({TO_INTERACTIONS})"

COEDITED_ARTICLES = f"""
WITH pairs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY page_id) AS n FROM ({_INTERACTIONS_WITH_PAGE_COUNT}) WHERE n_pages <= 1000)
SELECT a.page_id,
    (row_number() OVER (PARTITION BY a.page_id ORDER BY count(*) DESC, b.page_id))::INT AS pos,
    b.page_id AS other_id, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.page_id != b.page_id
GROUP BY a.page_id, b.page_id, a.n, b.n HAVING count(*) >= 2 QUALIFY pos <= 10
"""

SIMILAR_EDITORS = f"""
WITH pairs AS MATERIALIZED (SELECT * FROM ({_INTERACTIONS_WITH_PAGE_COUNT}) WHERE n_pages BETWEEN 10 AND 1000)
SELECT a.user_id AS user_a, b.user_id AS user_b,
    count(*) / (a.n_pages + b.n_pages - count(*)) AS jaccard
FROM pairs a JOIN pairs b ON a.page_id = b.page_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n_pages, b.n_pages HAVING jaccard >= 0.5
"""
