"""DuckDB SQL reference implementations of the dump parsers."""


def _parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


_FIELD = r"(?:[^''(),]+|''(?:[^''\\]|\\.)*'')"
_TUPLE = rf"\({_FIELD}(?:,{_FIELD})*\)"

_STATEMENTS = f"""
SELECT *, if(contains(line, ' VALUES '), line[strpos(line, ' VALUES ') + 8:], '') AS body,
    regexp_full_match(body, '{_TUPLE}(?:,{_TUPLE})*;', 's') AS whole
FROM sql_dump_lines WHERE starts_with(line, 'INSERT')
"""

_TUPLES = rf"""
SELECT line_id, wiki, dump_name, tuple_no::INT AS tuple_no,
    list_transform(regexp_extract_all(tuple, '{_FIELD}', 0, 's'), lambda field: CASE
        WHEN field = 'NULL' THEN NULL
        WHEN field[1] != '''' THEN field
        WHEN NOT contains(field, '\') THEN field[2:-2]
        ELSE array_to_string(list_transform(
            regexp_extract_all(field[2:-2], '\\.|[^\\]+', 0, 's'),
            lambda piece: CASE piece
                WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                WHEN '\0' THEN chr(0) WHEN '\Z' THEN chr(26)
                ELSE if(piece[1] = '\', piece[2:], piece) END), '') END) AS fields
FROM (
    SELECT line_id, wiki, dump_name,
        unnest(tuples) AS tuple, generate_subscripts(tuples, 1) AS tuple_no
    FROM (
        SELECT *, regexp_extract_all(body, '{_TUPLE}', 0, 's') AS tuples
        FROM ({_STATEMENTS}) WHERE whole))
"""

READ_SQL_DUMP = f"SELECT line_id, tuple_no, fields FROM ({_TUPLES})"


def _valid_rows_sql(dump_name: str, columns: str) -> str:
    typed_sql = (
        f"SELECT wiki, {columns} FROM ({_TUPLES}) WHERE dump_name = '{dump_name}'"
    )
    return f"SELECT * FROM ({typed_sql}) WHERE COLUMNS(*) IS NOT NULL"


_ID = _parse_integer_sql("fields[1]")
_NS = _parse_integer_sql("fields[2]", "INT")

READ_PAGES = _valid_rows_sql(
    "page",
    f"""{_ID} AS page_id, {_NS} AS ns, fields[3] AS title,
    {_parse_integer_sql("fields[6]", "INT")} > 0 AS is_redirect""",
)
READ_REDIRECTS = _valid_rows_sql(
    "redirect", f"{_ID} AS page_id, {_NS} AS target_ns, fields[3] AS target_title"
)
READ_PAGELINKS = _valid_rows_sql(
    "pagelinks",
    f"""{_ID} AS src, {_NS} AS target_ns, fields[3] AS target_title,
    {_parse_integer_sql("fields[4]", "INT")} AS src_ns""",
)
READ_CATEGORYLINKS = _valid_rows_sql(
    "categorylinks", f"{_ID} AS page_id, fields[2] AS category"
)

STAGE_DUMP_TABLES = f"""
WITH usable AS (
    SELECT wiki, 'page' AS dump_name, count(*) AS n FROM ({READ_PAGES}) GROUP BY wiki
    UNION ALL SELECT wiki, 'redirect', count(*) FROM ({READ_REDIRECTS}) GROUP BY wiki
    UNION ALL SELECT wiki, 'pagelinks', count(*) FROM ({READ_PAGELINKS}) GROUP BY wiki
    UNION ALL SELECT wiki, 'categorylinks', count(*) FROM ({READ_CATEGORYLINKS}) GROUP BY wiki),
tuples AS (SELECT wiki, dump_name, count(*) AS n FROM ({_TUPLES}) GROUP BY ALL),
bad AS (SELECT wiki, dump_name, count(*) AS n FROM ({_STATEMENTS}) WHERE NOT whole GROUP BY ALL),
lines AS (SELECT wiki, dump_name, count(*) AS n FROM sql_dump_lines GROUP BY ALL)
SELECT wiki, dump_name, lines.n AS n_lines, coalesce(bad.n, 0) AS n_bad_lines,
    coalesce(usable.n, 0) AS n_usable, coalesce(tuples.n, 0) - n_usable AS n_rejected
FROM lines LEFT JOIN bad USING (wiki, dump_name) LEFT JOIN tuples USING (wiki, dump_name)
    LEFT JOIN usable USING (wiki, dump_name)
"""

READ_REVISION_TSV = f"""
SELECT user_id, f[2] AS user_name, page_id, f[4] AS page_title, f[5] = 'True' AS minor,
    nullif(f[6], 'None') AS comment, bytes, to_timestamp(seconds) AS ts
FROM (
    SELECT string_split(line, chr(9)) AS f,
        {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[3]")} AS page_id,
        {_parse_integer_sql("f[7]")} AS bytes, {_parse_integer_sql("f[8]")} AS seconds
    FROM revision_lines)
WHERE len(f) = 8 AND page_id IS NOT NULL AND f[5] IN ('True', 'False')
    AND (user_id IS NOT NULL OR f[1] = 'None') AND (bytes IS NOT NULL OR f[7] = 'None')
    AND (seconds BETWEEN -62135596800 AND 253402300799 OR f[8] = 'None')
"""

EDGES = rf"""
SELECT * FROM (
    SELECT {_parse_integer_sql("f[1]")} AS src, {_parse_integer_sql("f[2]")} AS dst
    FROM (SELECT regexp_extract_all(line, '[^ \t]+') AS f FROM edge_lines))
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

READ_EDGE_LIST = f"SELECT src, dst, count(*) AS n_lines FROM ({EDGES}) GROUP BY ALL"

HISTORY_MENTIONS = f"""
WITH documents AS (
    SELECT line_id, if(json_valid(line), line, 'null')::JSON AS doc FROM history_lines),
lists AS (
    SELECT line_id, {_parse_integer_sql("(doc -> '$.userId')::VARCHAR")} AS user_id,
        json_extract(doc, '$.pageIds[*]') AS items
    FROM documents WHERE json_type(doc, '$.pageIds') = 'ARRAY'),
mentions AS (
    SELECT line_id, user_id, unnest(items)::VARCHAR AS item, generate_subscripts(items, 1) AS place
    FROM lists WHERE user_id IS NOT NULL)
SELECT line_id, place, user_id, {_parse_integer_sql("item")} AS page_id FROM mentions WHERE item != 'null'
QUALIFY bool_and(page_id IS NOT NULL) OVER (PARTITION BY line_id)
"""

TO_INTERACTIONS = f"""
SELECT DISTINCT user_id, page_id, 1.0::DOUBLE AS rating FROM ({HISTORY_MENTIONS})
"""

ENTITIES = rf"""
SELECT line_id, doc ->> '$.id' AS entity_id,
    {_parse_integer_sql("(doc -> '$.lastrevid')::VARCHAR")} AS lastrevid,
    if(json_type(doc, '$.sitelinks') = 'OBJECT', json_extract(doc, '$.sitelinks'), NULL) AS links
FROM (
    SELECT line_id, regexp_replace(line, ',\s*$', '') AS text,
        if(json_valid(text), text, 'null')::JSON AS doc
    FROM entity_lines)
WHERE json_type(doc, '$.id') = 'VARCHAR'
"""

SITELINKS = f"""
SELECT line_id, entity_id, lastrevid, site, link ->> '$.title' AS title
FROM (
    SELECT *, unnest(json_keys(links)) AS site, unnest(json_extract(links, '$.*')) AS link
    FROM ({ENTITIES}))
WHERE json_type(link, '$.title') = 'VARCHAR'
"""
