"""DuckDB SQL for the reference scores that the recommenders are compared against."""

from linkloom.plans.streams_sql import EDITOR_HISTORIES

# Score all candidates for each editor with held-out pages, with no top-k cutoff.
BM25_SCORES = f"""
WITH articles AS (FROM wiki_pages WHERE ns = 0 AND NOT is_redirect),
terms AS (
    FROM (
        SELECT page_id, title AS term FROM articles
        UNION SELECT src, target_title FROM page_links WHERE target_ns = 0
        UNION SELECT page_id, category FROM category_links)
    WHERE term != '' AND page_id IN (SELECT page_id FROM articles)),
postings AS (
    SELECT *, (SELECT count(*) FROM articles) AS n_articles,
        count(*) OVER (PARTITION BY term) AS n,
        count(*) OVER (PARTITION BY page_id) / count(*) OVER () AS share
    FROM terms),
train AS (
    SELECT user_id, unnest(page_ids[:len(page_ids) - (len(page_ids) + 9) // 10]) AS page_id
    FROM ({EDITOR_HISTORIES})),
profiles AS (SELECT DISTINCT user_id, term FROM train JOIN terms USING (page_id))
SELECT user_id, page_id, sum(ln(1 + (n_articles - n + 0.5) / (n + 0.5))
    * 2.2 / (1 + 1.2 * (0.25 + 0.75 * share * n_articles))) AS score
FROM profiles JOIN postings USING (term) ANTI JOIN train USING (user_id, page_id)
GROUP BY ALL
"""
