"""Remove passages that are duplicated across documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.partitions import spread
from linkloom.core.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from linkloom.core.skew import HotKeys
from linkloom.llm.common.batches import to_utf8_bytes
from linkloom.llm.common.tables import (
    ensure_file_backed,
    repartition_across_cores,
    shuffles_released,
)
from linkloom.llm.repeats.doubling import MAX_SORT_BYTES, repeated_windows
from linkloom.llm.repeats.segments import find_shared_segments

# Approximate number of bytes that one suffix sort round shuffles per byte of input text.
_SORT_GROWTH = 12
_MIN_PASS_SHUFFLE = 512 << 20

_KEPT_TEXT_SQL = """binary(concat_ws('', transform(
    arrays_zip(concat(array(0), removed.end), concat(removed.start, array(length(text)))),
    gap -> string(substring(text, gap.`0` + 1, gap.`1` - gap.`0`)))))"""


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 50, sort_copies: bool = False
) -> DataFrame:
    """Remove every ``min_bytes`` window that also occurs in a document with a smaller ``doc_id``.

    ``text`` is replaced by three columns: ``n_bytes``, its UTF-8 length; ``removed``, the maximal
    ``(start, end)`` ranges of removed bytes; and ``kept``, the remaining bytes, which may contain
    partial characters. Passages are matched against the original input and never span documents.

    All rows are preserved, as are other columns unless their names collide with the three new ones.
    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Very long texts are processed in full, in
    chunks. Empty input produces empty output.

    Exact duplicate segments are detected by digest. With ``sort_copies`` they also go through the
    suffix sort, so its ranks determine every removed byte. This is far more expensive.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    # The text hash distinguishes different texts that share a doc_id.
    row_key = F.struct(F.col("doc_id").cast("long"), F.hash("text").alias("text_key"))
    join_key = row_key.cast("struct<doc_id long, text_key int>").alias("origin")
    binary_df = documents.withColumn("text", to_utf8_bytes("text")).drop("removed")
    keyed_df = ensure_file_backed(binary_df).select(
        join_key, F.struct("*").alias("row")
    )
    texts = keyed_df.select("origin.*", "row.text").filter("doc_id IS NOT NULL")
    with shuffles_released(documents.sparkSession):
        spans = reduce(DataFrame.union, _repeated_spans(texts, min_bytes, sort_copies))

    packed = F.collect_set(F.expr("shiftleft(bigint(start), 32) + start + size"))
    merge_spans_udf = F.arrow_udf(_merge_spans, "array<struct<start int, end int>>")
    spans_by_text = spans.groupBy(F.struct("doc_id", "text_key").alias("origin"))
    removals_df = spans_by_text.agg(packed.alias("removed")).withColumn(
        "removed", merge_spans_udf("removed")
    )
    return (
        HotKeys(keyed_df, "origin")
        .salted_join(keyed_df, removals_df, "left")
        .select("row.*", "removed")
        .withColumn("n_bytes", F.length("text").cast("long"))
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn("kept", F.expr(_KEPT_TEXT_SQL))
        .drop("text")
    )


def _repeated_spans(
    texts: DataFrame, length: int, sort_copies: bool
) -> Iterator[DataFrame]:
    """Yield DataFrames of overlapping ``(doc_id, text_key, start, size)`` covering all repeats.

    Identical windows have the same anchor, so the sort can be split by anchor into independent
    passes. The number of passes is chosen to keep each shuffle about the size of the corpus.
    """
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    segments, metrics = materialize_with_metrics(
        find_shared_segments(
            repartition_across_cores(texts), n_bytes, length, sort_copies
        ),
        contested=F.sum(F.when(F.col("anchor").isNotNull(), F.col("size"))),
    )
    yield segments.filter("anchor IS NULL").select(
        "doc_id", "text_key", "start", "size"
    )

    pass_bytes = min(max(n_bytes, _MIN_PASS_SHUFFLE) // _SORT_GROWTH, MAX_SORT_BYTES)
    if n_passes := -(-(metrics["contested"] or 0) // pass_bytes):
        passages = _attach_segment_text(segments.filter("anchor IS NOT NULL"), texts)
        passages = passages.withColumn("turn", F.pmod("anchor", F.lit(n_passes)))
        passages = materialize(passages.sortWithinPartitions("turn", "anchor"))
    for pass_index in range(n_passes):
        pass_df = spread(
            passages.filter(F.col("turn") == pass_index), "anchor", "address"
        )
        sorted_df = pass_df.sortWithinPartitions("anchor").select(
            "doc_id", "text_key", "start", "text"
        )
        yield materialize_result(repeated_windows, sorted_df, length)


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "text_key"]
    segments_by_text = segments.groupBy(join_keys).agg(
        F.collect_set(F.struct("start", "size", "anchor", "address")).alias("segments")
    )
    # Duplicate rows are dropped before the shuffle, and the join reuses the window's sort order.
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
    deduped_df = texts.withColumn("copy", row_number).filter("copy = 1")
    segment_sql = "struct(s.start, s.anchor, s.address, substring(text, s.start + 1, s.size) AS text)"
    return deduped_df.join(segments_by_text, join_keys).selectExpr(
        *join_keys, f"inline(transform(segments, s -> {segment_sql}))"
    )


def _merge_spans(packed: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent spans, given as 64-bit ``(start << 32) + end``."""
    spans = packed.flatten().to_numpy()
    row_prefixes = np.repeat(np.arange(len(packed)), packed.value_lengths()) << 32
    starts = np.sort(row_prefixes + (spans >> 32))
    ends = np.sort(row_prefixes + (spans & 0xFFFFFFFF))
    is_after_gap = starts > np.append(-1, ends)[:-1]
    starts = starts[is_after_gap]
    ends = ends[np.roll(is_after_gap, -1)]
    merged_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    offsets = np.searchsorted(starts, np.arange(len(packed) + 1) << 32)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), merged_spans)
