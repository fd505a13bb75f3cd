"""Reader for edge lists: a source id and a target id per line, separated by spaces or tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.sources.lines import ParseResult, Source, read_lines

_EDGE = r"\A[ \t]*+([+-]?[0-9]++)[ \t]++([+-]?[0-9]++)(?:[ \t]|\z)"
_BLANK_OR_COMMENT = r"\A[ \t]*+(?:#|\z)"
_ONE_FIELD = r"\A[ \t]*+[^ \t]++[ \t]*+\z"


def parse_edge_list(lines: DataFrame) -> ParseResult:
    """Parse lines into ``(src, dst)``, keeping duplicates and self-loops and ignoring extra fields.

    Blank lines and ``#`` comments are skipped; any other line without two ids is rejected.
    """
    line = F.col("line")
    parsed_lines = with_columns_evaluated_once(
        lines.select("line"),
        src=F.regexp_extract(line, _EDGE, 1).try_cast("bigint"),
        dst=F.regexp_extract(line, _EDGE, 2).try_cast("bigint"),
    )
    is_edge = F.expr("src IS NOT NULL AND dst IS NOT NULL")
    reason = F.when(
        ~is_edge, F.when(line.rlike(_ONE_FIELD), "one_field").otherwise("bad_id")
    )
    data_lines = parsed_lines.filter(is_edge | ~line.rlike(_BLANK_OR_COMMENT))
    return ParseResult.classify(data_lines, ["src", "dst"], reason, line)


def read_edge_list(spark: SparkSession, source: Source) -> ParseResult:
    """Read an edge list from files or from a table of raw lines."""
    return parse_edge_list(read_lines(spark, source))
