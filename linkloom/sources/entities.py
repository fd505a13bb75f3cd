"""Readers for knowledge-base entity dumps, which link pages on the same subject across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.sources.lines import (
    ParseResult,
    Source,
    read_lines,
    with_json_members,
    with_json_object,
)

# Variants preserve the JSON type of a value, so a number is not mistaken for a string. Labels
# and claims, the bulk of a dump, are skipped by the parser.
_FIELDS = "id: variant, sitelinks: string, lastrevid: variant"
_LINKS = "map<string, struct<title: variant>>"
# A variant cannot hold duplicate keys. If there are any, retry with only the title fields.
_SITELINKS = f"""coalesce(
    try_parse_json(object.sitelinks),
    try_parse_json(to_json(from_json(object.sitelinks, '{_LINKS}'))))"""
_TITLES = f"""
    transform_values(
        map_filter(
            coalesce(try_cast(links AS {_LINKS}), map()),
            (site, link) -> schema_of_variant(link.title) = 'STRING'),
        (site, link) -> cast(link.title AS string))
"""


def parse_entities(lines: DataFrame) -> ParseResult:
    """Parse a JSON array, one entity per line, into ``(line_id, entity_id, lastrevid, sitelinks)``.

    ``sitelinks`` maps site to title and is empty if the entity has none. Lines are parsed
    independently, so multiple versions of an entity produce multiple rows.
    """
    is_bracket = F.col("line").rlike(r"\A\s*[\[\]]\s*\z")
    entities = with_json_object(lines.filter(~is_bracket), _FIELDS, trailing_comma=True)
    entities = with_columns_evaluated_once(entities, links=F.expr(_SITELINKS))
    is_malformed = F.expr(
        "object IS NULL OR (links IS NULL AND startswith(object.sitelinks, '{'))"
    )
    reason = F.when(is_malformed, "malformed_json").when(
        F.expr("schema_of_variant(object.id) IS DISTINCT FROM 'STRING'"), "bad_id"
    )
    is_integer = F.expr("schema_of_variant(object.lastrevid) = 'BIGINT'")
    columns = [
        "line_id",
        F.col("object.id").cast("string").alias("entity_id"),
        F.when(is_integer, F.col("object.lastrevid").try_cast("bigint")).alias(
            "lastrevid"
        ),
        F.expr(_TITLES).alias("sitelinks"),
    ]
    classified = ParseResult.classify(entities, columns, reason, F.col("line")).records
    return ParseResult(
        with_columns_evaluated_once(classified, sitelinks=F.col("sitelinks"))
    )


def flatten_sitelinks(spark: SparkSession, source: Source) -> ParseResult:
    """Read ``(entity_id, sitelinks)`` for entities with sitelinks from plain or bzip2 dumps."""
    entities = parse_entities(read_lines(spark, source))
    return entities.narrowed(F.size("sitelinks") > 0, ["entity_id", "sitelinks"])


def read_sitelinks(spark: SparkSession, source: Source) -> ParseResult:
    """Read flattened ``{"enwiki":"Alpha", ...}`` lines. ``entity_id`` is null in this format.

    A line is rejected unless it is valid UTF-8 and contains exactly one JSON object with unique
    site keys and string titles. Sitelinks with a null title are dropped.
    """
    parsed_lines = with_columns_evaluated_once(
        with_json_members(read_lines(spark, source).select("line")),
        object=F.col("object"),
    )
    has_duplicate_sites = F.expr(
        "size(array_distinct(map_keys(object))) < size(object)"
    )
    has_non_string_title = F.expr(
        "exists(map_values(object), title -> schema_of_variant(title) NOT IN ('STRING', 'VOID'))"
    )
    reason = (
        F.when(~F.is_valid_utf8("line"), "bad_encoding")
        .when(F.col("object").isNull(), "malformed_json")
        .when(has_duplicate_sites, "repeated_site")
        .when(has_non_string_title, "bad_title")
    )
    titles = F.expr(
        "map_filter(cast(object AS map<string, string>), (_, t) -> t IS NOT NULL)"
    )
    columns = [
        F.lit(None).cast("string").alias("entity_id"),
        F.when(F.col("reason").isNull(), titles).alias("sitelinks"),
    ]
    return ParseResult.classify(
        parsed_lines, columns, reason, F.make_valid_utf8("line")
    )
