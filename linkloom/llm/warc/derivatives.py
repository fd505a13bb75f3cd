"""Derive metadata and plain-text records from a crawl's response records.

Both derivatives reference their response in ``WARC-Refers-To``, and the metadata record references
the text record in ``WARC-Concurrent-To``. Ids and dates are derived deterministically from the
response, so a rerun, or a partial recomputation after executor loss, produces identical bytes.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common.batches import map_texts
from linkloom.llm.common.tables import repartition_across_cores, unique_column_name
from linkloom.llm.warc.payloads import (
    MAX_DECOMPRESSED_BYTES,
    Page,
    UnreadablePayload,
    extract_payload,
    parse_page,
)
from linkloom.llm.warc.records import (
    Message,
    is_digest_mismatch,
    digest,
    format_record,
    count_missing_bytes,
)


class Derivative(NamedTuple):
    """A derived record, with its main fields exposed as columns for filtering and joining."""

    warc_type: str
    record_id: str | None
    refers_to: str | None
    target_uri: str | None
    block_digest: str | None
    source_payload_digest: str | None
    problem: str | None
    record: bytes


_DERIVATIVE_SCHEMA = (
    ", ".join(f"{name} string" for name in Derivative._fields[:-1]) + ", record binary"
)


def build_derivatives(
    records: DataFrame, max_decompressed_bytes: float = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive records from the binary ``record`` column, with the columns of :class:`Derivative`.

    Each HTTP response produces a ``metadata`` record: JSON with all its WARC and HTTP headers,
    digests, title and links. HTML and plain-text responses, even empty ones, also produce a
    ``conversion`` record with the full text. ``problem`` reports a digest mismatch, an undecodable
    body, or an unclosed element that hides the rest of the page. It also reports a body that
    decompresses to more than ``max_decompressed_bytes``, a limit that protects task memory and may
    be infinite. Other record types are skipped, and null, truncated or otherwise malformed records
    are passed through as ``rejected``.

    Duplicate responses produce duplicate derivatives, and empty input produces empty output. Other
    columns are copied to each derivative unless they share a name with an output column.
    """

    def derive_batch(batch: list[bytes]) -> list[list[Derivative]]:
        return [derive_records(raw, max_decompressed_bytes) for raw in batch]

    temp_column = unique_column_name(records, "derived")
    derivatives = map_texts(
        derive_batch, "record", f"array<struct<{_DERIVATIVE_SCHEMA}>>"
    )
    nested_df = (
        repartition_across_cores(records)
        .withColumn(temp_column, derivatives)
        .drop(*Derivative._fields)
    )
    return nested_df.select("*", F.inline(temp_column)).drop(temp_column)


def derive_records(
    raw: bytes, max_decompressed_bytes: float = MAX_DECOMPRESSED_BYTES
) -> list[Derivative]:
    """Return the derivatives of a single WARC record."""
    source = Message.parse(raw)
    if count_missing_bytes(source) != 0:
        return [_build_rejected_record(source, raw, "malformed_record")]
    if source.get("WARC-Type") != "response":
        return []
    if not source.get("WARC-Record-ID") or not source.get("WARC-Date"):
        return [_build_rejected_record(source, raw, "missing_id_or_date")]
    response = Message.parse(source.content)
    if not response.first_line.startswith("HTTP/"):
        return [_build_rejected_record(source, raw, "not_http")]

    payload = response.content
    page = None
    problem = None
    try:
        payload = extract_payload(response)
        page = parse_page(response, payload, max_decompressed_bytes)
        problem = "unclosed_element" if page and page.ends_hidden else None
    except UnreadablePayload as error:
        problem = str(error)
    declared_digest = source.get("WARC-Payload-Digest")
    # Crawlers disagree on whether a payload's digest includes its transfer encoding.
    if is_digest_mismatch(source.get("WARC-Block-Digest"), source.content) or (
        is_digest_mismatch(declared_digest, payload)
        and is_digest_mismatch(declared_digest, response.content)
    ):
        problem = "digest_mismatch"

    source_record = _SourceRecord(source, declared_digest or digest(payload), problem)
    text_records = (
        [source_record.derived("conversion", "text/plain; charset=utf-8", page.text)]
        if page
        else []
    )
    metadata_json = json.dumps(
        source_record.description(response, page), ensure_ascii=False
    )
    text_id = text_records[0].record_id if text_records else None
    return [
        source_record.derived("metadata", "application/json", metadata_json, text_id),
        *text_records,
    ]


class _SourceRecord(NamedTuple):
    source: Message
    payload_digest: str
    problem: str | None

    def description(self, response: Message, page: Page | None) -> dict:
        return {
            "warc_headers": self.source.fields,
            "http_status_line": response.first_line,
            "http_headers": response.fields,
            "block_digest": self.source.get("WARC-Block-Digest")
            or digest(self.source.content),
            "payload_digest": self.payload_digest,
            "problem": self.problem,
            "title": page and page.title,
            "links": page.links if page else [],
        }

    def derived(
        self,
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> Derivative:
        source_id = self.source.get("WARC-Record-ID")
        date = self.source.get("WARC-Date")
        uri = self.source.get("WARC-Target-URI")
        record_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
        )
        block = content.encode(errors="replace")
        block_digest = digest(block)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": self.source.get("WARC-Truncated"),
            "WARC-Source-Payload-Digest": self.payload_digest,
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        column_values = (
            record_id,
            source_id,
            uri,
            block_digest,
            self.payload_digest,
            self.problem,
        )
        return Derivative(warc_type, *column_values, format_record(fields, block))


def _build_rejected_record(source: Message, raw: bytes, problem: str) -> Derivative:
    source_id = source.get("WARC-Record-ID")
    uri = source.get("WARC-Target-URI")
    return Derivative("rejected", None, source_id, uri, None, None, problem, raw)
