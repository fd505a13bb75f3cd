"""Lossless reader for SQL dumps made of ``INSERT INTO `name` VALUES (..),(..);`` lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.functions.text import parse_sql_integer, sql_text
from linkloom.sources.lines import ParseResult, Source, read_lines

BAD_LINE = "bad_line"

# Possessive quantifiers keep matching linear and avoid stack overflows on multi-megabyte lines.
_LITERAL = r"(?:[^'(),]++|'(?:[^'\\]++|\\.)*+')"
# Each match starts where the previous one ended. If no tuple follows, the second alternative
# consumes the rest of the line and captures nothing, which marks the line as malformed.
_NEXT_TUPLE = rf"(?s)\G(?:\(({_LITERAL}(?:,{_LITERAL})*+)\)(?:,(?=\()|;\z)|.++)"


class Field(NamedTuple):
    """A column's zero-based position in a dump's tuples, and its SQL type."""

    position: int
    sql_type: str


Layout = Mapping[str, Field]

# Field positions in the 2018 page, redirect, pagelinks and categorylinks dumps.
LAYOUTS: Mapping[str, Layout] = {
    "page": {
        "page_id": Field(0, "bigint"),
        "ns": Field(1, "int"),
        "title": Field(2, "string"),
        "is_redirect": Field(5, "boolean"),
    },
    "redirect": {
        "page_id": Field(0, "bigint"),
        "target_ns": Field(1, "int"),
        "target_title": Field(2, "string"),
    },
    "pagelinks": {
        "src": Field(0, "bigint"),
        "target_ns": Field(1, "int"),
        "target_title": Field(2, "string"),
        "src_ns": Field(3, "int"),
    },
    "categorylinks": {"page_id": Field(0, "bigint"), "category": Field(1, "string")},
}


def split_tuples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per tuple, with its ``tuple_no``, ``text`` and still-quoted ``literals``.

    A malformed or truncated INSERT line yields a single row instead, with the line as ``text`` and
    nulls in the other two columns. Columns listed in ``keep`` are passed through.
    """
    values = F.expr("get(split(line, ' VALUES ', 2), 1)")
    statements = with_columns_evaluated_once(
        lines.filter(F.col("line").startswith("INSERT")).select(*keep, "line"),
        tuples=F.regexp_extract_all(values, F.lit(_NEXT_TUPLE), 1),
    )
    is_complete = "try_element_at(tuples, -1) != ''"
    exploded = statements.selectExpr(
        *keep,
        f"{is_complete} AS whole",
        f"if({is_complete}, tuples, array(line)) AS pieces",
    ).select(*keep, "whole", F.posexplode_outer("pieces").alias("index", "text"))
    literals = F.regexp_extract_all("text", F.lit("(?s)" + _LITERAL), 0)
    return with_columns_evaluated_once(
        exploded, literals=F.when(F.col("whole"), literals)
    ).selectExpr(*keep, "if(whole, index + 1, NULL) AS tuple_no", "text", "literals")


def parse_sql_dump(lines: DataFrame) -> ParseResult:
    """Parse any dump into ``(line_id, tuple_no, fields)``, with fields as unescaped strings."""
    fields = F.transform("literals", sql_text).alias("fields")
    return ParseResult.classify(
        split_tuples(lines, ["line_id"]),
        ["line_id", "tuple_no", fields],
        F.when(F.col("literals").isNull(), BAD_LINE),
        F.col("text"),
    )


def parse_table(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> ParseResult:
    """Parse the columns in ``layout``, rejecting tuples where any of them is missing or invalid."""
    typed = with_columns_evaluated_once(
        split_tuples(lines, keep),
        **{name: _parse_field(field) for name, field in layout.items()},
    )
    last_position = max(field.position for field in layout.values())
    reason = F.when(F.col("literals").isNull(), BAD_LINE)
    reason = reason.when(F.size("literals") <= last_position, "short_tuple")
    for name in layout:
        reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    return ParseResult.classify(typed, [*keep, *layout], reason, F.col("text"))


def read_sql_dump(spark: SparkSession, source: Source) -> ParseResult:
    """Read any SQL dump into rows of string fields."""
    return parse_sql_dump(read_lines(spark, source))


def read_pages(
    spark: SparkSession, source: Source, redirect_pos: int = 5
) -> ParseResult:
    """Read a page dump. Newer dumps have fewer columns before the redirect flag."""
    layout = {**LAYOUTS["page"], "is_redirect": Field(redirect_pos, "boolean")}
    return parse_table(read_lines(spark, source), layout)


def read_redirects(spark: SparkSession, source: Source) -> ParseResult:
    """Read a redirect dump: the target title of each redirect page."""
    return parse_table(read_lines(spark, source), LAYOUTS["redirect"])


def read_pagelinks(spark: SparkSession, source: Source) -> ParseResult:
    """Read a pagelinks dump: links from a page id to a title."""
    return parse_table(read_lines(spark, source), LAYOUTS["pagelinks"])


def read_categorylinks(spark: SparkSession, source: Source) -> ParseResult:
    """Read a categorylinks dump: the categories of each page."""
    return parse_table(read_lines(spark, source), LAYOUTS["categorylinks"])


def _parse_field(field: Field) -> Column:
    literal = F.get("literals", field.position)
    if field.sql_type == "string":
        return sql_text(literal)
    if field.sql_type == "boolean":
        return parse_sql_integer(literal, "int") > 0
    return parse_sql_integer(literal, field.sql_type)
