"""Decode captured HTTP responses and extract their visible text, title and links."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

from linkloom.llm.warc.records import Message

# Default limit on decompressed body size. Larger bodies are reported as unreadable.
MAX_DECOMPRESSED_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESS_CHUNK_SIZE = 1 << 13
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Unclosed markup matches to the end of the page, which avoids rescanning. A self-closing hidden
# element is treated as empty, as in XHTML and SVG, unless the next tag is its end tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|(\Z)))
        | (script|style|template|title)(?=[\s/>]){_ATTRIBUTES}(?:
            (?<=/)>(?![^<]*+</\2[\s/>])
            | >?(.*?)(?:</\2(?=[\s/>]){_ATTRIBUTES}>?|(\Z))
        )
        | (/?[a-z][^\s/>]*+|[!?])({_ATTRIBUTES})>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LINK_ATTRIBUTE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{20,};?")
# Elements that introduce a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr
    ul""".split()
)


class UnreadablePayload(ValueError):
    """Raised when a body cannot be decoded. The message is a short reason code."""


class Page(NamedTuple):
    """A page's title, newline-separated visible text, and links as ``(tag, url)`` pairs.

    ``ends_hidden`` is true if an unclosed comment or hidden element hides the rest of the page.
    """

    title: str | None
    text: str
    links: list[tuple[str, str]]
    ends_hidden: bool = False


def extract_payload(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed."""
    if "chunked" not in response.get("Transfer-Encoding", "").lower():
        return response.content
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_HEADER.match(response.content, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = chunk_header.end() + size
        chunks.append(response.content[chunk_header.end() : offset])
    if not chunk_header and chunks:
        raise UnreadablePayload("broken_chunks")
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunk_header else response.content


def parse_page(
    response: Message, payload: bytes, max_decompressed_bytes: float
) -> Page | None:
    """Parse an HTML or plain-text response, or return None. Content-Type defaults to HTML."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body = _decompress(
        payload, response.get("Content-Encoding", ""), max_decompressed_bytes
    )
    text = _decode_text(body, content_type)
    return Page(None, text, []) if media_type == "text/plain" else parse_html(text)


def parse_html(source: str) -> Page:
    """Extract a page's title, text and links in linear time, tolerating malformed markup.

    Whitespace is collapsed, except inside ``pre``.
    """
    leading_text, *segments = _MARKUP.split(
        _OVERSIZED_CHAR_REF.sub("�", source.replace("\0", ""))
    )
    title = None
    links = []
    parts = [leading_text]
    pre_depths = [0]
    ends_hidden = False
    for (
        unclosed_comment,
        hidden_tag,
        content,
        unclosed_element,
        tag,
        attributes,
        tail,
    ) in batched(segments, 7):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                parts.append("\0")
                pre_depths.append(
                    max(0, pre_depths[-1] + (tag == "pre") - (tag == "/pre"))
                )
            if attributes and (link_match := _LINK_ATTRIBUTE.search(attributes)):
                links.append(
                    (
                        tag,
                        link_match[link_match.lastindex].strip().replace("&amp;", "&"),
                    )
                )
        else:
            ends_hidden = unclosed_comment is not None or unclosed_element is not None
            if content is not None and title is None and hidden_tag.lower() == "title":
                title = " ".join(html.unescape(content).split())
        parts.append(tail)
    blocks = zip(html.unescape("".join(parts)).split("\0"), pre_depths)
    lines = (
        text.strip("\r\n") if in_pre else " ".join(text.split())
        for text, in_pre in blocks
    )
    return Page(title, "\n".join(filter(None, lines)), links, ends_hidden)


def _decompress(payload: bytes, content_encoding: str, max_bytes: float) -> bytes:
    if content_encoding.lower() in ("", "identity") or not payload:
        return payload
    if content_encoding.lower() not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayload("unknown_content_encoding")
    # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return _inflate(payload, window_bits, max_bytes)
    raise UnreadablePayload("broken_compression")


def _inflate(payload: bytes, window_bits: int, max_bytes: float) -> bytes:
    """Decompress all members of a stream, ignoring any trailing padding."""
    body = bytearray()
    offset = 0
    decompressor = zlib.decompressobj(window_bits)
    while not decompressor.eof:
        if not (chunk := payload[offset : offset + _DECOMPRESS_CHUNK_SIZE]):
            raise zlib.error("the stream breaks off")
        body += decompressor.decompress(chunk)
        offset += len(chunk) - len(decompressor.unused_data)
        if len(body) > max_bytes:
            raise UnreadablePayload("unpacks_too_far")
        if decompressor.eof and payload.startswith(_GZIP_MAGIC, offset):
            decompressor = zlib.decompressobj(window_bits)
    return bytes(body)


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, Content-Type charset, in-page charset or UTF-8, in that order."""
    encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    encodings += [charset_match[1].decode()] if charset_match else []
    for encoding in encodings:
        try:
            return body.decode(encoding, errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
