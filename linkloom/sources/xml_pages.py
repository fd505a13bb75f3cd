"""Split XML dump files into ``<page>`` elements of bounded size, without dropping any text.

A record is a page or the text between two pages. Files are split at page tags, so a truncated page
cannot consume the next one. Each task parses its own input split, so no text is shuffled. Only a
record that crosses an input split boundary, or is too long for one chunk, is emitted in parts. One
summary row per chunk is enough to determine which parts belong to the same record.

In a dump that includes page content, long pages account for most of the bytes. The raw text of a
long part is therefore not stored with its parsed fields. In the rare case that it is needed, it is
re-read from the files.

Gzip files are not splittable. The chunks of one large enough to cause a straggler task are
repartitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.core.frames import with_columns_evaluated_once
from linkloom.core.partitions import with_join_hint
from linkloom.core.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.sources.lines import read_records
from linkloom.sources.xml_chunks import CHUNK_SCHEMA, REVISION_TAG, join_revisions

# CDATA sections and comments, in which tags are plain text. An unterminated one escapes nothing.
LITERAL = (
    r"<!\[CDATA\[(?:[^<\]]++|<(?!!\[CDATA\[)|\](?!\]>))*+\]\]>"
    r"|<!--(?:[^-]++|-(?!-))*+-->"
)
START_TAG, END_TAG = r"<page[\s/>]", r"</page\s*>"

# Text immediately after an end tag indicates a corrupt page, and is rejected with that page.
_RECORD_END = rf"{END_TAG}[^<\s]*+"
_RECORD = rf"(?:{START_TAG})?(?:[^<]++|{LITERAL}|(?!{START_TAG}|{END_TAG})<)*+(?:{_RECORD_END})?"
_LITERAL_DELIMITERS = r"<!\[CDATA\[|\]\]>|<!--|-->"
# The markup and whitespace that surround the pages in a dump.
_DUMP_ENVELOPE = (
    r"\A(?:[\s\uFEFF]++|<\?[^>]*+>|<!DOCTYPE[^>]*+>|</?mediawiki[^<>]*+>"
    r"|(?s:<!--.*?-->|<siteinfo[\s>].*?</siteinfo\s*>))*+\z"
)
_MAX_STORED_PART_SIZE = 256 << 10
# This key is unique: a chunk has at most two parts, and only the first can continue a record.
_PART_KEY = ["file", "chunk", "continues"]


class ParsedPages(NamedTuple):
    """Parser output for whole records and for the parts of split records.

    Parts also have a ``record`` key, their position in that record (``place``), and ``is_cut_off``,
    which is true if the file ends in the middle of the part. Long parts are flagged ``lacks_text``:
    their ``raw`` is empty until restored by ``with_text``, which requires a second file scan.
    """

    whole: DataFrame
    parts: DataFrame
    with_text: Callable[[DataFrame], DataFrame]


def read_and_parse_pages(
    spark: SparkSession,
    path: str,
    revisions_per_part: int,
    parse: Callable[[DataFrame], DataFrame],
) -> ParsedPages:
    """Parse the records of the plain, gzip or bzip2 files matching ``path`` in a single pass.

    ``parse`` receives ``(raw, page_xml, is_part)`` and must pass all other columns through. A
    part's ``page_xml`` is its ``raw`` text with the missing page tags added back, and must yield at
    least one row. Chunk summaries also go through ``parse``, as parts without text.
    """
    build_chunks = partial(_build_chunks, n_revisions=revisions_per_part)
    chunks = read_records(
        spark, path, REVISION_TAG, build_chunks, keys=["file", "chunk"]
    )
    has_suspect_boundary = F.expr("summary.in_name OR summary.first_mark IS NOT NULL")
    parsed, counts = materialize_with_metrics(
        _drop_long_raw_text(parse(_split_records(chunks))),
        doubtful=F.count_if(has_suspect_boundary),
        lacking=F.count_if("lacks_text"),
    )
    if (
        counts["doubtful"]
        and (merge_targets := _find_invalid_splits(_get_chunk_summaries(parsed)))
        is not None
    ):
        # A rescan cannot reproduce a merged chunk, so its parts keep their raw text.
        reparsed = parse(
            _split_records(_merge_invalid_splits(chunks, merge_targets))
        ).withColumn("lacks_text", F.lit(False))
        parsed = parsed.join(merge_targets, ["file", "chunk"], "left_anti").unionByName(
            materialize(reparsed)
        )
    with_text = (
        partial(_restore_raw_text, chunks) if counts["lacking"] else lambda parts: parts
    )
    return ParsedPages(
        parsed.filter("NOT is_part"), _assign_part_positions(parsed), with_text
    )


def _build_chunks(pieces: DataFrame, n_revisions: int) -> DataFrame:
    binary_pieces = pieces.selectExpr("line_id.file", "line_id.block", "binary(line)")
    return binary_pieces.mapInArrow(
        partial(join_revisions, limit=n_revisions), CHUNK_SCHEMA
    ).selectExpr(
        "file",
        "struct(split, number) AS chunk",
        "continues",
        "goes_on",
        "string(text) AS text",
    )


def _split_records(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into its records and parts, followed by one ``summary`` row."""
    unmatched_delimiters = F.regexp_extract_all(
        F.regexp_replace("text", LITERAL, ""), F.lit(_LITERAL_DELIMITERS), 0
    )
    may_have_delimiters = F.expr(
        "contains(text, '<!') OR contains(text, ']]>') OR contains(text, '-->')"
    )
    tokenized = with_columns_evaluated_once(
        chunks,
        found=F.regexp_extract_all("text", F.lit(_RECORD), 0),
        loose_marks=F.when(may_have_delimiters, unmatched_delimiters),
        in_name=F.substring("text", 1, len(REVISION_TAG) + 1).rlike(
            rf"{REVISION_TAG}[^\s/>]"
        ),
    )
    # The last match is empty. Keep it only after an end tag, where it starts the next record.
    ends_with_end_tag = F.try_element_at("found", F.lit(-2)).rlike(
        _RECORD_END + r"(?<!\]\]>|-->)\z"
    )
    summary = """struct(
        last > 0 OR NOT continues AS opens_record,
        in_name,
        get(loose_marks, 0) AS first_mark,
        try_element_at(loose_marks, -1) AS last_mark) AS summary"""
    position_columns = ["file", "chunk", "continues", "goes_on", "last"]
    records = (
        tokenized.withColumn(
            "last", F.size("found") - F.when(~ends_with_end_tag, 2).otherwise(1)
        )
        .selectExpr(
            *position_columns,
            summary,
            "array_append(slice(found, 1, last + 1), NULL) AS found",
        )
        .selectExpr(*position_columns, "summary", "posexplode(found) AS (i, raw)")
        .select(
            "file",
            "chunk",
            "raw",
            F.expr("continues AND i = 0 AS continues"),
            F.expr("goes_on AND i = last AS goes_on"),
            F.expr("if(raw IS NULL, summary, NULL) AS summary"),
            F.col("raw").rlike(_DUMP_ENVELOPE).alias("is_frame"),
        )
    )
    page_xml = "concat(if(continues, '<page>', ''), raw, if(goes_on, '</page>', '')) AS page_xml"
    is_part = "continues OR goes_on OR raw IS NULL AS is_part"
    return records.selectExpr("*", page_xml, is_part).filter("is_part OR NOT is_frame")


def _drop_long_raw_text(parsed: DataFrame) -> DataFrame:
    is_long = F.expr(f"is_part AND nvl(octet_length(raw), 0) > {_MAX_STORED_PART_SIZE}")
    raw = F.when(is_long, "").otherwise(F.col("raw"))
    return parsed.withColumns({"lacks_text": is_long, "raw": raw})


def _restore_raw_text(chunks: DataFrame, parts: DataFrame) -> DataFrame:
    """Restore the dropped raw text of ``parts``, re-splitting only the chunks that contain it."""
    parts, counts = materialize_with_metrics(parts, lacking=F.count_if("lacks_text"))
    if not counts["lacking"]:
        return parts
    parts_without_text = with_join_hint(
        materialize(parts.filter("lacks_text").drop("raw"))
    )
    records = _split_records(
        chunks.join(parts_without_text, ["file", "chunk"], "left_semi")
    )
    raw_texts = records.filter("continues OR goes_on").select(*_PART_KEY, "raw")
    return parts.filter("NOT lacks_text").unionByName(
        materialize(raw_texts.join(parts_without_text, _PART_KEY))
    )


def _get_chunk_summaries(parsed: DataFrame) -> DataFrame:
    return parsed.filter("summary IS NOT NULL").select("file", "chunk", "summary.*")


def _find_invalid_splits(summaries: DataFrame) -> DataFrame | None:
    """Find the chunks around any boundary inside a CDATA section, comment or longer tag name.

    Chunks that must be merged share a ``target``. Returns None in the usual case that all
    boundaries are valid.
    """
    file_window = Window.partitionBy("file").orderBy("chunk")
    prev_delimiter = F.last("last_mark", True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_delimiter = F.last("first_mark", True).over(
        Window.partitionBy("file").orderBy(F.desc("chunk"))
    )
    in_literal = F.concat_ws("", prev_delimiter, next_delimiter).isin(
        "<![CDATA[]]>", "<!---->"
    )
    boundaries = summaries.withColumn(
        "cut", F.when(~in_literal & ~F.col("in_name"), F.col("chunk"))
    )
    target = F.coalesce(
        F.max("cut").over(file_window), F.min("chunk").over(file_window)
    )
    reassigned = boundaries.select("file", "chunk", target.alias("target")).filter(
        "chunk != target"
    )
    merge_targets, n_to_merge = materialize_with_count(
        reassigned.selectExpr(
            "file", "explode(array(chunk, target)) AS chunk", "target"
        ).distinct()
    )
    return with_join_hint(merge_targets) if n_to_merge else None


def _merge_invalid_splits(chunks: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Merge chunks across invalid boundaries. This rescans the files, as chunks are not stored."""
    grouped = chunks.join(merge_targets, ["file", "chunk"]).groupBy("file", "target")
    return grouped.agg(
        F.min_by("continues", "chunk").alias("continues"),
        F.max_by("goes_on", "chunk").alias("goes_on"),
        F.expr(
            "array_join(sort_array(collect_list(struct(chunk, text))).text, '') AS text"
        ),
    ).withColumnRenamed("target", "chunk")


def _assign_part_positions(parsed: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered = _get_chunk_summaries(parsed).withColumn(
        "number", F.row_number().over(file_window)
    )
    boundaries = numbered.select(
        "file",
        "chunk",
        "number",
        F.max(F.expr("if(opens_record, number, 0)"))
        .over(preceding_window)
        .alias("opened_in"),
        F.lead("number").over(file_window).isNull().alias("ends_file"),
    )
    parts = parsed.filter("continues OR goes_on")
    joined = parts.join(with_join_hint(materialize(boundaries)), ["file", "chunk"])
    return joined.filter("continues OR NOT (is_frame AND ends_file)").selectExpr(
        *parts.columns,
        "struct(file, if(continues, opened_in, number) AS opened_in) AS record",
        "if(continues, number - opened_in, 0) AS place",
        "goes_on AND ends_file AS is_cut_off",
    )
