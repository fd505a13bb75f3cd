"""Read and write WARC files, plain or gzipped, on any file system that Spark supports."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.partitions import with_join_hint
from linkloom.core.scratch import materialize_with_count
from linkloom.llm.common.batches import split_batches, map_texts
from linkloom.llm.warc.records import (
    EMPTY_LINE,
    RECORD_END,
    Message,
    is_digest_mismatch,
    count_missing_bytes,
)

MAX_RECORD_BYTES = 1 << 30

_RECORD_START = b"WARC/"
_BOUNDARY = RECORD_END + _RECORD_START
# A possible record start: after a boundary, or at a version line inside a truncated record.
_RECORD_HEADER_START = re.compile(rb"WARC/(?:(?<=\r\n\r\nWARC/)|[01]\.[0-9]+\r?\n)")
_RECORDS_PER_BATCH = 64
_RECORD_SCHEMA = "file string, split long, record binary, size long, missing long"


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: float = MAX_RECORD_BYTES
) -> DataFrame:
    """Return a ``(file, record)`` row for each record in the files at a path or glob.

    Bytes that do not form a complete record are also emitted as a row, so nothing is silently
    dropped. An incorrect length affects only its own record. Validating a length requires reading
    that far ahead, so for lengths above ``max_record_bytes`` (which may be infinite) the read-ahead
    stops at the next record header.

    A gzipped file is streamed by a single task, while a plain file is split across tasks. A first
    pass finds the rare records that cross a split boundary, and only those splits are merged.
    """
    fragments_df = spark.read.text(path, lineSep=_BOUNDARY.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) text",
    )
    read_batches = partial(_read_record_batches, max_record_bytes=max_record_bytes)
    records = fragments_df.mapInArrow(read_batches, _RECORD_SCHEMA)
    if all(name.endswith(".gz") for name in fragments_df.inputFiles()):
        return records.select("file", "record")
    spanned_splits_df, n_spanned_splits = materialize_with_count(
        _splits_to_join(records)
    )
    if n_spanned_splits:
        spanned_splits_df = with_join_hint(spanned_splits_df)
        reassembled_df = (
            fragments_df.selectExpr("*", "monotonically_increasing_id() AS place")
            .join(spanned_splits_df, ["file", "split"])
            .repartition("file", "first")
            .sortWithinPartitions("file", "split", "place")
            .selectExpr("file", "first AS split", "text")
            .mapInArrow(read_batches, _RECORD_SCHEMA)
        )
        records = records.join(spanned_splits_df, ["file", "split"], "left_anti").union(
            reassembled_df
        )
    return records.select("file", "record")


def write_archives(records: DataFrame, folder: str) -> None:
    """Write the ``record`` column to a new folder, as one ``.warc.gz`` file per partition.

    Each record is a separate gzip member, so an index can point to its offset. Nulls are skipped.
    """
    # The text sink appends a separator to every row, which supplies the gzip member's last byte.
    gzip_members = map_texts(
        lambda batch: [_gzip_record(record)[:-1] for record in batch],
        "record",
        "binary",
    )
    records.dropna(subset="record").select(gzip_members.cast("string")).write.text(
        folder, lineSep="\0"
    )
    for part_file in files.glob_in_folder(records.sparkSession, folder, "part-*.txt"):
        files.rename(
            records.sparkSession, part_file, part_file.removesuffix(".txt") + ".warc.gz"
        )


def _splits_to_join(records: DataFrame) -> DataFrame:
    """Return ``(file, split, first)`` for consecutive splits that must be read together.

    ``first`` identifies each group by its first split.
    """
    split_window = Window.partitionBy("file").orderBy("split")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.max(F.expr("end + missing")).over(preceding_window) > F.expr(
        "end - size"
    )
    return (
        records.groupBy("file", "split")
        .agg(F.sum("size").alias("size"), F.max("missing").alias("missing"))
        .withColumn("end", F.sum("size").over(split_window))
        .withColumn("is_reached", is_continuation)
        .withColumn(
            "first", F.max(F.expr("if(is_reached, NULL, split)")).over(split_window)
        )
        .filter("is_reached")
        .selectExpr("file", "explode(array(first, split)) AS split", "first")
        .distinct()
    )


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the high byte of the uncompressed size, which is zero below 16 MiB. For larger
    records, an empty gzip member is appended to supply the zero.
    """
    member = gzip.compress(record + RECORD_END, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], max_record_bytes: float
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for (file, split), split_rows in groupby(
        rows, key=lambda row: (row["file"], row["split"])
    ):
        fragments = (
            (_RECORD_START if split or index else b"") + row["text"] + RECORD_END
            for index, row in enumerate(split_rows)
            if split or index or row["text"]
        )
        records = _reassemble_records(fragments, max_record_bytes)
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "split": split} | row for row in chunk]
            )


def _reassemble_records(
    fragments: Iterator[bytes], max_record_bytes: float
) -> Iterator[dict]:
    """Reassemble records from fragments that were split at every candidate record boundary.

    Declared lengths distinguish real boundaries from those inside a record, such as a captured
    archive. If a length is incorrect, the record is assumed to end at the next header. Each result
    holds the ``record``, the ``size`` consumed, and the bytes ``missing`` to validate its length.
    """
    buffer = bytearray()
    # A file's last fragment retains its original terminator, leaving an extra RECORD_END at EOF.
    while (buffer := buffer or bytearray(next(fragments, b""))) not in (
        b"",
        RECORD_END,
    ):
        declared_end = _get_declared_end(buffer)
        required_bytes = (
            declared_end + len(_BOUNDARY) if 0 < declared_end <= max_record_bytes else 0
        )
        while len(buffer) < required_bytes and (fragment := next(fragments, None)):
            buffer += fragment
        if declared_end and _is_record_boundary(buffer, declared_end):
            consumed_bytes = declared_end + len(RECORD_END)
            missing_bytes = 0
        else:
            next_header = _RECORD_HEADER_START.search(buffer, 1)
            consumed_bytes = next_header.start() if next_header else len(buffer)
            missing_bytes = max(0, required_bytes - len(buffer))
        record = bytes(buffer[:consumed_bytes]).removesuffix(RECORD_END)
        yield {"record": record, "size": consumed_bytes, "missing": missing_bytes}
        del buffer[:consumed_bytes]


def _get_declared_end(buffer: bytearray) -> int:
    """Return the first record's declared end offset, or 0 if it has no complete, valid header."""
    empty_line = EMPTY_LINE.search(buffer)
    header = bytes(buffer[: empty_line.end()]) if empty_line else b""
    content_length = count_missing_bytes(Message.parse(header))
    # A truncated header runs into the next record's header, so WARC-Type appears more than once.
    is_truncated = (
        _RECORD_HEADER_START.search(header, 1)
        and header.lower().count(b"\nwarc-type:") > 1
    )
    return 0 if content_length is None or is_truncated else len(header) + content_length


def _is_record_boundary(buffer: bytearray, end: int) -> bool:
    """Return whether the first record can end at offset ``end``.

    A record that would contain other record headers must also be followed by a new record or EOF,
    and must not fail its block digest check.
    """
    trailer = buffer[end : end + len(_BOUNDARY)]
    if not trailer.startswith(RECORD_END) or not _RECORD_HEADER_START.search(
        buffer, 1, end
    ):
        return trailer.startswith(RECORD_END)
    record = Message.parse(bytes(buffer[:end]))
    is_boundary = trailer in (_BOUNDARY, RECORD_END, 2 * RECORD_END)
    return is_boundary and not is_digest_mismatch(
        record.get("WARC-Block-Digest"), record.content
    )
