"""Strict conversions between dump text and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the character after a backslash in a SQL string to its unescaped value.
SQL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "Z": "\x1a"}


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer. Invalid input or overflow yields null.

    A plain cast is too lenient here: it accepts padding and control characters.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def to_single_line(text: Column) -> Column:
    """Replace tabs and line breaks with spaces, so the text is safe to write as a TSV field."""
    return F.regexp_replace(text, "[\t\r\n]", " ")


def sql_text(literal: Column) -> Column:
    """Decode a SQL literal: unquote and unescape strings, and convert an unquoted NULL to null."""
    unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
    return (
        F.when(~literal.startswith("'"), F.nullif(literal, F.lit("NULL")))
        .when(literal.contains("\\"), _unescape_sql(unquoted))
        .otherwise(unquoted)
    )


def parse_sql_integer(literal: Column, sql_type: str = "bigint") -> Column:
    """Parse a quoted or unquoted SQL literal as an integer, or return null if it is invalid.

    Reusing :func:`sql_text` would make the generated code too large for the JVM to compile.
    """
    unquoted = F.regexp_replace(literal, r"\A'|'\z|\\(?=[1-9+-])", "")
    return to_integer(
        F.when(literal.startswith("'"), unquoted).otherwise(literal), sql_type
    )


def _unescape_sql(text: Column) -> Column:
    # Strip the backslash from unrecognized escapes first. The `\b` escape then cannot occur, so it
    # is a safe placeholder for an escaped backslash while the other escapes are replaced.
    escape_chars = "".join(SQL_ESCAPES)
    text = F.regexp_replace(text, rf"(?s)(\\[\\{escape_chars}])|\\(.)", "$1$2")
    for char, replacement in {"\\": r"\b", **SQL_ESCAPES, "b": "\\"}.items():
        text = F.replace(text, F.lit("\\" + char), F.lit(replacement))
    return text
