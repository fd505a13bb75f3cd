"""Reader for editor histories: JSON lines such as ``{"userId":7,"pageIds":[30,10]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.lines import ParseResult, Source, read_lines, with_json_object


def parse_histories(lines: DataFrame) -> ParseResult:
    """Parse lines into ``(line_id, user_id, page_ids)``. An editor may appear on multiple lines."""
    parsed_lines = with_json_object(lines, "userId: bigint, pageIds: array<bigint>")
    user_id = F.col("object.userId")
    page_ids = F.col("object.pageIds")
    reason = (
        F.when(F.col("object").isNull(), "malformed_json")
        .when(user_id.isNull(), "no_user")
        .when(page_ids.isNull(), "no_pages")
    )
    columns = ["line_id", user_id.alias("user_id"), page_ids.alias("page_ids")]
    return ParseResult.classify(parsed_lines, columns, reason, F.col("line"))


def read_histories(spark: SparkSession, source: Source) -> ParseResult:
    """Read editor histories from files or from a table of raw lines."""
    return parse_histories(read_lines(spark, source))
