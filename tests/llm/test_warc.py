"""Tests for WARC processing. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import math
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.core.frames import create_local_df
from linkloom.llm.warc import archives
from linkloom.llm.warc.archives import read_archives, write_archives
from linkloom.llm.warc.derivatives import build_derivatives, derive_records
from linkloom.llm.warc.payloads import parse_html
from linkloom.llm.warc.records import Message, digest, format_record
from tests.llm.support import (
    VisibleTextParser,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, physical_plan, rows, settings

PAGE = """<!DOCTYPE html><title>A &amp; B</title><script>var p = "</p>";</script><!-- <p>no -->
<h1>Café</h1><p class="a>b">one <b>tw</b>o &lt;3 < 4<br><a href='/x?a=1&amp;b=2'>link</a>"""
TEXT = "Café\none two <3 < 4\nlink".encode()


def response(body, *http_fields, **changes):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + body
    fields = {
        "Type": "response",
        "Record-ID": "<urn:test:1>",
        "Date": "2020-02-02T00:00:00Z",
        "Target-URI": "http://example.org/",
        "Payload-Digest": digest(body),
        "Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **changes,
    }
    return format_record(
        {f"WARC-{name}": value for name, value in fields.items()}, block
    )


def encode_chunked(body):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:20], body[20:], b"")
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests():
    raw = response(PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b;", "\tc")
    metadata, text = (Message.parse(derived.record) for derived in derive_records(raw))
    assert (text.get("WARC-Type"), text.content) == ("conversion", TEXT)
    assert metadata.get("WARC-Concurrent-To") == text.get("WARC-Record-ID")
    assert metadata.get("WARC-Record-ID") != text.get("WARC-Record-ID")
    for record in metadata, text:
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert record.get("WARC-Source-Payload-Digest") == digest(PAGE.encode())
        assert int(record.get("Content-Length")) == len(record.content)
        block_digest = base64.b32decode(
            record.get("WARC-Block-Digest").removeprefix("sha1:")
        )
        assert block_digest == hashlib.sha1(record.content).digest()
    payload = json.loads(metadata.content)
    assert list(map(tuple, payload["warc_headers"])) == Message.parse(raw).fields
    assert payload["http_headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b; c"]]
    assert (payload["title"], payload["links"]) == ("A & B", [["a", "/x?a=1&b=2"]])


@pytest.mark.parametrize(
    "body, fields",
    [
        (PAGE.encode("latin-1"), ["Content-Type: TEXT/HTML; charset=ISO-8859-1"]),
        (f"<meta charset=cp1252>{PAGE}".encode("cp1252"), []),
        (PAGE.encode("utf-16"), ["Content-Type: text/html; charset=utf-8"]),
        (PAGE.encode(), ["Content-Type: text/html; charset=nonsense"]),
        (PAGE.encode(), ["Transfer-Encoding: chunked"]),
        (
            encode_chunked(gzip.compress(PAGE.encode(), mtime=0)),
            ["Transfer-Encoding: chunked", "content-encoding: gzip"],
        ),
        (TEXT, ["Content-Type: text/plain"]),
        (
            b"".join(gzip.compress(part.encode()) for part in (PAGE[:99], PAGE[99:]))
            + b"\0\0",
            ["Content-Encoding: gzip"],
        ),
        (zlib.compress(PAGE.encode(), wbits=-15), ["Content-Encoding: deflate"]),
    ],
)
def test_decodes_charsets_and_http_encodings(body, fields):
    _, text = derive_records(response(body, *fields))
    assert (text.problem, Message.parse(text.record).content) == (None, TEXT)


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<!--", "<script>", "&#1", "1", "<", "<style/>"]
)
def test_parses_long_pathological_markup_quickly(unit):
    assert parse_html("<p>start</p>&#" + unit * 200_000).text.startswith("start")


@pytest.mark.parametrize(
    "page, text, problem",
    [
        ("<svg><title/></svg><p>body text</p>", "body text", None),
        ("a<!-->b<!--->c<!-- d --!>e", "abce", None),
        ('<script src="a.js"/><p>a<script>b</script>c', "ac", None),
        ("<script src=a/>hidden</script>a", "a", None),
        ("<script>a</script foo='>'>b<style>c</styles></STYLE/>d", "bd", None),
        (
            "a  b<pre>\nif <b>x</b>:\n\n  y&lt;1\n</pre> c  d",
            "a b\nif x:\n\n  y<1\nc d",
            None,
        ),
        ("a<script>b<p>c", "a", "unclosed_element"),
        ("a<!-- b<p>c", "a", "unclosed_element"),
    ],
)
def test_follows_html_closing_rules_and_reports_unclosed_elements(page, text, problem):
    _, converted = derive_records(response(page.encode()))
    assert (Message.parse(converted.record).content.decode(), converted.problem) == (
        text,
        problem,
    )


def matches_reference_parser(page):
    _, converted = derive_records(
        response(page.encode(), "Content-Type: text/html; charset=utf-8")
    )
    texts = (
        Message.parse(converted.record).content.decode(),
        VisibleTextParser(page).text,
    )
    return "".join(texts[0].split()) == "".join(texts[1].split())


MARKUP = """<p>|</p>|<pre>|</pre>|<br/>|<a href='a>b'>|<svg><title/></svg>|<script src="a"/>|é
|<script>x<y</script>|<style>p{}</style >|<title>t</title>|<!-- <p> -->|word| < |&amp;|&#233;"""


@given(st.lists(st.sampled_from(MARKUP.split("|"))).map("".join))
def test_generated_markup_matches_reference_parser(page):
    assert matches_reference_parser(page)


def test_stored_pages_match_reference_parser(medium_dir):
    for (page,) in read_table_rows(medium_dir, "pages", "html"):
        assert matches_reference_parser(page)


def test_decompression_limit_is_reported_and_configurable():
    raw = response(gzip.compress(b"a" * 1000), "Content-Encoding: gzip")
    problems = [
        [derived.problem for derived in derive_records(raw, limit)]
        for limit in (999, 1000, math.inf)
    ]
    assert problems == [["unpacks_too_far"], [None, None], [None, None]]


def test_build_derivatives_handles_edge_case_records(spark):
    both_types = ["metadata", "conversion"]
    rejected = ["rejected"]
    cases = [
        *[(response(b""), both_types, None)] * 2,
        (response(b"<p>word" * 300_000), both_types, None),
        (
            response(b"a", **{"Payload-Digest": digest(b"b")}),
            both_types,
            "digest_mismatch",
        ),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (
            response(b"plain", "Content-Encoding: gzip"),
            ["metadata"],
            "broken_compression",
        ),
        (response(b"", Type="request"), [], None),
        (response(b"", Date=None), rejected, "missing_id_or_date"),
        (response(b"cut off")[:-3], rejected, "malformed_record"),
        (b"", rejected, "malformed_record"),
        (None, rejected, "malformed_record"),
    ]
    records_df = create_local_df(
        spark, [(n, c[0]) for n, c in enumerate(cases)], "n int, record binary"
    )
    derived_df = build_derivatives(
        with_conflicting_columns(records_df, "derived", "problem")
    )
    assert rows(derived_df.select("n", "warc_type", "problem", "derived")) == sort_rows(
        (n, warc_type, problem, "extra")
        for n, (_, warc_types, problem) in enumerate(cases)
        for warc_type in warc_types
    )
    assert "Exchange" not in physical_plan(derived_df)
    assert rows(build_derivatives(records_df.limit(0))) == []


def test_write_and_read_archives_round_trip(spark, tmp_path):
    inner = response(b"inner") + b"\r\n\r\n"
    bodies = [
        bytes(range(256)),
        b"",
        b"\r\n\r\n",
        inner * 3,
        b"x\r\n\r\nWARC/",
        b"x" * 3_000_000,
    ]
    records = [*map(response, bodies), *(format_record({}, body) for body in bodies)]
    df = create_local_df(spark, [(record,) for record in records * 2], "record binary")
    for name, partitioned_df in {"few": df, "many": df.repartition(12)}.items():
        write_archives(partitioned_df, str(tmp_path / name))
        assert rows(
            read_archives(spark, str(tmp_path / name)).select("record")
        ) == rows(df)


def test_corrupt_records_in_archive_are_reported(spark, tmp_path):
    content = b"\r\n\r\n".join([b"junk", response(b"whole"), response(b"cut off")[:-3]])
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(content[:90]) + gzip.compress(content[90:])
    )
    types_df = build_derivatives(read_archives(spark, str(tmp_path))).select(
        "warc_type"
    )
    assert rows(types_df) == [
        ("conversion",),
        ("metadata",),
        ("rejected",),
        ("rejected",),
    ]
    (tmp_path / "b.warc").write_bytes(content)
    combined_df = read_archives(spark, str(tmp_path))
    assert rows(combined_df.groupBy("record").count().select("count")) == [(2,)] * 3


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_truncated_record_does_not_affect_other_records(spark, tmp_path, name):
    valid_records = [response(b"page %03d" % n) for n in range(100)]
    large = response(b"x" * 500_000)
    stride = len(valid_records[0]) + 4
    # The third record is truncated so that its declared length ends exactly where a later record ends.
    truncated = [
        large[:400] + b"\r\n\r\n",
        large[:-999],
        large[: -3 * stride] + b"\r\n\r\n",
        large[:70],
    ]
    valid_bytes = b"".join(record + b"\r\n\r\n" for record in valid_records)
    content = b"".join(fragment + valid_bytes for fragment in truncated)
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith("gz") else content
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        actual = rows(read_archives(spark, str(tmp_path)).select("record"))
    assert [record for (record,) in actual] == sorted(
        [*valid_records * 4, *(fragment.rstrip() for fragment in truncated)]
    )


def test_read_ahead_limit_is_configurable(spark, tmp_path):
    inner = response(b"inner")
    plain = response(b"x" * 5000)
    nested_archive = response(b"\r\n\r\n".join([inner] * 9))
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"\r\n\r\n".join([nested_archive, plain, b""]))
    )
    within_limit, over_limit = (
        [record for _, record in rows(read_archives(spark, str(tmp_path), limit))]
        for limit in (len(nested_archive), len(nested_archive) - 1)
    )
    assert within_limit == sorted([nested_archive, plain])
    assert (len(over_limit), over_limit.count(inner), over_limit.count(plain)) == (
        11,
        9,
        1,
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        response(b"first"),
        response(b"x" * (17 << 20)),
        response(bytes(range(256))),
    ]
    df = create_local_df(
        spark, [(record,) for record in (None, *records)], "record binary"
    )
    write_archives(df.coalesce(1), str(tmp_path / "some"))
    [file] = (tmp_path / "some").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [record + b"\r\n\r\n" for record in records]

    write_archives(df.limit(0), str(tmp_path / "none"))
    assert rows(read_archives(spark, str(tmp_path / "none"))) == []


@pytest.mark.parametrize("split_bytes", [701, 4096])
def test_uncompressed_records_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    simple = [response(b"page %d" % n * n) for n in range(20)]
    nested_archive = response(b"".join(record + b"\r\n\r\n" for record in simple))
    files = {
        "simple.warc": simple,
        "nested.warc": [*simple[:3], nested_archive, *simple[3:6]],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(
            b"".join(record + b"\r\n\r\n" for record in records)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = read_archives(spark, str(tmp_path)).collect()
    assert sorted(
        (file.rpartition("/")[2], bytes(record)) for file, record in actual
    ) == sorted((name, record) for name, records in files.items() for record in records)


def test_merges_only_splits_spanning_nested_archive(spark, tmp_path, monkeypatch):
    simple = [response(b"page %d" % n) for n in range(100)]
    nested_archive = response(b"".join(record + b"\r\n\r\n" for record in simple[:15]))
    records = [*simple[:50], nested_archive, *simple[50:], simple[0][:-3]]
    (tmp_path / "a.warc").write_bytes(b"\r\n\r\n".join(records))
    splits_to_join = archives._splits_to_join
    merged_splits = []

    def spy_splits_to_join(df):
        merged_splits.extend(rows(splits_to_join(df).select("split", "first")))
        return splits_to_join(df)

    monkeypatch.setattr(archives, "_splits_to_join", spy_splits_to_join)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = rows(read_archives(spark, str(tmp_path)).select("record"))
    assert [record for (record,) in actual] == sorted(records)
    assert (
        2 <= len(merged_splits) <= 3 and len({first for _, first in merged_splits}) == 1
    )
