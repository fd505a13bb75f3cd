"""Reader for XML revision history dumps: ``<page>`` elements with one ``<revision>`` per edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.schemas import ARTICLE_NS
from linkloom.sources.lines import ParseResult, Source
from linkloom.sources.xml_pages import (
    END_TAG,
    LITERAL,
    START_TAG,
    ParsedPages,
    read_and_parse_pages,
)

# Read every value as a string, so that one invalid number does not fail the whole page.
PAGE_SCHEMA = """
    title string, ns string, id string, redirect struct<_title: string>,
    revision array<struct<
        timestamp: string,
        contributor: struct<id: string, username: string, ip: string>,
        minor: string, comment: string, text: struct<_bytes: string>>>,
    corrupt string
"""
_XML_PARSE_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_DELETED_COMMENT = (
    rf"<comment\s+deleted\s*=[^>/]*>((?:[^<]++|{LITERAL})*+)</comment\s*>"
)
_ISO_TIME = r"\A\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_STARTS_WITH_PAGE_TAG = rf"(?s)\A(?:\s++|<\?.*?\?>|<!--.*?-->)*+{START_TAG}"
_PAGE_FIELDS = ("title", "ns", "id", "redirect")
_EDIT_COLUMNS = [*_PAGE_FIELDS, "is_malformed", "edit", "raw"]

REVISIONS_PER_PART = 4096
# A rejected page with more parts than this is too large for one row and is split across several.
_PARTS_PER_REJECT = 32


def read_revision_xml(
    spark: SparkSession, source: Source, revisions_per_part: int = REVISIONS_PER_PART
) -> ParseResult:
    """Read article revisions from plain, gzip or bzip2 dumps, or from a ``page_xml`` DataFrame.

    Text that is neither a well-formed page nor the dump's envelope is rejected. Each page is parsed
    by the task that read it. A page that crosses an input split, or has many more revisions than
    ``revisions_per_part``, is parsed in parts. Each part then gets the page-level fields, whichever
    part they appear in, and the page is accepted or rejected as a whole. Page content, if the dump
    includes it, is ignored.
    """
    if isinstance(source, DataFrame):
        return parse_revision_xml(source)
    parsed = read_and_parse_pages(spark, source, revisions_per_part, _edits)
    return _revisions(
        parsed.whole[_EDIT_COLUMNS].union(_reassemble_parts(parsed)[_EDIT_COLUMNS])
    )


def parse_revision_xml(records: DataFrame) -> ParseResult:
    """Parse the ``<page>`` element in each row's ``page_xml`` into one row per article revision.

    Edits whose contributor was deleted are dropped. Anonymous edits are kept, with the IP address
    as the user name and a null user id. Edits to a redirect use the title of its target.
    """
    return _revisions(
        _edits(records.selectExpr("page_xml", "page_xml AS raw", "false AS is_part"))
    )


def _edits(records: DataFrame) -> DataFrame:
    """Explode records into one row per candidate ``edit``, with page fields and all other columns.

    A record that is rejected, or may be later, always yields at least one row. Its first row holds
    the ``raw`` text.
    """
    pages = with_columns_evaluated_once(
        _parse(records), is_accepted=_reject_reason().isNull()
    )
    is_candidate = F.col("is_part") | (F.col("is_accepted") & _is_article())
    entries = F.arrays_zip(
        F.coalesce(F.when(is_candidate, F.col("revision")), F.array()).alias("edit"),
        F.expr("if(is_part OR NOT is_accepted, array(raw), array())").alias("raw"),
    )
    passthrough_columns = pages.drop("revision", "raw", "is_accepted").columns
    return pages.select(*passthrough_columns, F.inline(entries).alias("edit", "raw"))


def _parse(records: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with its parsed fields and an ``is_malformed`` flag."""
    xml = F.col("page_xml")
    masked_xml = F.regexp_replace(xml, _DELETED_COMMENT, "<hidden>$1</hidden>")
    pages = with_columns_evaluated_once(
        records, page=F.from_xml(masked_xml, PAGE_SCHEMA, _XML_PARSE_OPTIONS)
    )
    # The XML parser accepts any root element and ignores trailing text, so check both separately.
    markup = F.when(xml.contains("<!"), F.regexp_replace(xml, LITERAL, "")).otherwise(
        xml
    )
    is_malformed = (
        F.expr("page IS NULL OR page.corrupt IS NOT NULL")
        | ~xml.rlike(_STARTS_WITH_PAGE_TAG)
        | markup.rlike(END_TAG + r"\s*\S")
    )
    fields = [f"page.{name}" for name in (*_PAGE_FIELDS, "revision")]
    validated = with_columns_evaluated_once(pages, is_malformed=is_malformed)
    return validated.select(*records.drop("page_xml").columns, *fields, "is_malformed")


def _reassemble_parts(parsed: ParsedPages) -> DataFrame:
    """Join page-level fields onto each part, and concatenate the raw text of rejected pages."""
    parts = parsed.parts
    raw_parts = parsed.parts.filter("raw IS NOT NULL")
    fields = (
        F.expr(f"max_by({name}, nvl2({name}, place, NULL)) {name}")
        for name in _PAGE_FIELDS
    )
    is_malformed = F.expr("any(is_malformed OR is_cut_off) AS is_malformed")
    pages = materialize(raw_parts.groupBy("record").agg(*fields, is_malformed))
    accepted = skew_join(
        parts.select("record", "edit"),
        pages.filter(_reject_reason().isNull()),
        "record",
    )
    raw_texts = raw_parts.drop(*_PAGE_FIELDS, "is_malformed", "edit")
    rejected = (
        parsed.with_text(
            skew_join(raw_texts, pages.filter(_reject_reason().isNotNull()), "record")
        )
        .groupBy(*pages.columns, F.expr(f"place div {_PARTS_PER_REJECT} AS place"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, raw))).raw, '') AS raw"
            )
        )
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _reject_reason() -> Column:
    has_invalid_id = F.col("id").try_cast("bigint").isNull()
    return F.when(F.col("is_malformed"), "malformed_xml").when(
        has_invalid_id, "bad_page_id"
    )


def _is_article() -> Column:
    return F.col("ns").try_cast("int") == ARTICLE_NS


def _revisions(edits: DataFrame) -> ParseResult:
    validated = edits.select(
        *_PAGE_FIELDS, "edit.*", _reject_reason().alias("reason"), "raw"
    )
    revisions = validated.filter(F.col("reason").isNotNull() | _is_article()).select(
        F.expr("try_cast(contributor.id AS bigint) AS user_id"),
        F.expr(
            "coalesce(nullif(contributor.username, ''), contributor.ip) AS user_name"
        ),
        F.expr("try_cast(id AS bigint) AS page_id"),
        F.expr("coalesce(redirect._title, title) AS page_title"),
        F.expr("minor IS NOT NULL AS minor"),
        F.expr("nullif(comment, '') AS comment"),
        F.expr("try_cast(text._bytes AS bigint) AS bytes"),
        _parse_utc_timestamp(F.col("timestamp")).alias("ts"),
        "reason",
        "raw",
    )
    return ParseResult(revisions.filter("reason IS NOT NULL OR user_name != ''"))


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC regardless of the session time zone."""
    has_zone = text.rlike(_ISO_TIME + r"(Z|[+-]\d\d:\d\d)\s*\z")
    utc_text = F.concat(
        F.regexp_extract(text, f"({_ISO_TIME})" + r"\s*\z", 1), F.lit("Z")
    )
    return F.when(has_zone, text).otherwise(utc_text).try_cast("timestamp")
