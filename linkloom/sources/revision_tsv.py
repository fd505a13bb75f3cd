"""Reader for revision TSV files: eight fields per line, with no header, quoting or escaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.functions.text import to_integer
from linkloom.sources.lines import ParseResult, Source, read_lines

# The format's field order and its literals for null, true and false.
FIELDS = (
    "user_id",
    "user_name",
    "page_id",
    "page_title",
    "minor",
    "comment",
    "bytes",
    "ts",
)
NULL_TEXT = "None"
TRUE_TEXT = "True"
FALSE_TEXT = "False"

# Epoch seconds at the start of year 1 and the end of year 9999.
_EARLIEST = -62_135_596_800
_LATEST = 253_402_300_799


def parse_revision_tsv(lines: DataFrame) -> ParseResult:
    """Parse each line into a revision, rejecting lines that do not have eight valid fields.

    ``None`` means null in numeric fields and the comment, but is a valid user name or page title.
    """
    split_lines = with_columns_evaluated_once(
        lines.select("line"), fields=F.split("line", "\t")
    )
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(FIELDS)
    }
    numeric_fields = {
        name: to_integer(raw_fields[name])
        for name in ("user_id", "page_id", "bytes", "ts")
    }

    reason = (
        F.when(F.size("fields") != len(FIELDS), "field_count")
        .when(F.col("page_id").isNull(), "bad_page_id")
        .when(~raw_fields["minor"].isin(TRUE_TEXT, FALSE_TEXT), "bad_minor")
        .when(~F.col("ts").between(_EARLIEST, _LATEST), "bad_ts")
    )
    for name in ("user_id", "bytes", "ts"):
        reason = reason.when(
            F.col(name).isNull() & (raw_fields[name] != NULL_TEXT), f"bad_{name}"
        )

    columns = [
        "user_id",
        raw_fields["user_name"].alias("user_name"),
        "page_id",
        raw_fields["page_title"].alias("page_title"),
        (raw_fields["minor"] == TRUE_TEXT).alias("minor"),
        F.nullif(raw_fields["comment"], F.lit(NULL_TEXT)).alias("comment"),
        "bytes",
        F.expr("timestamp_seconds(if(reason IS NULL, ts, NULL)) AS ts"),
    ]
    return ParseResult.classify(
        with_columns_evaluated_once(split_lines, **numeric_fields),
        columns,
        reason,
        F.col("line"),
    )


def read_revision_tsv(spark: SparkSession, source: Source) -> ParseResult:
    """Read revisions from the TSV files matching ``source``, or from a DataFrame of lines."""
    return parse_revision_tsv(read_lines(spark, source))
