"""DuckDB SQL equivalents of the degree and graph cleaning queries."""

from linkloom.plans.dumps_sql import EDGES

IS_CLEAN = "in_degree > 0 AND out_degree > 0 AND out_rate <= 20"


def degrees_sql(edges_query: str) -> str:
    """Build SQL that computes vertex degrees from a query with ``src`` and ``dst`` columns."""
    return f"""
    SELECT vertex_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
        coalesce(o.n // i.n, 0) AS out_rate
    FROM (SELECT dst AS vertex_id, count(*) AS n FROM ({edges_query}) GROUP BY ALL) i
    FULL JOIN (SELECT src AS vertex_id, count(*) AS n FROM ({edges_query}) GROUP BY ALL) o
        USING (vertex_id)
    """


def clean_edges_sql(edges_query: str) -> str:
    """Build SQL that selects the cleaned edges of a query with ``src`` and ``dst`` columns."""
    return f"""
    WITH kept AS (SELECT vertex_id FROM ({degrees_sql(edges_query)}) WHERE {IS_CLEAN})
    SELECT src, dst FROM ({edges_query}) WHERE src IN (FROM kept) AND dst IN (FROM kept)
    """


VERTEX_DEGREES = degrees_sql(EDGES)

CLEANING_THRESHOLD_SWEEP = f"""
WITH limits AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS max_rate),
linked AS (SELECT * FROM ({VERTEX_DEGREES}) WHERE in_degree > 0 AND out_degree > 0),
rated AS (
    SELECT s.out_rate AS src_rate, d.out_rate AS dst_rate
    FROM ({EDGES}) JOIN linked s ON s.vertex_id = src JOIN linked d ON d.vertex_id = dst)
SELECT max_rate, (SELECT count(*) FROM linked WHERE out_rate <= max_rate) AS n_vertices,
    (SELECT count(*) FROM rated WHERE src_rate <= max_rate AND dst_rate <= max_rate) AS n_edges
FROM limits
"""
