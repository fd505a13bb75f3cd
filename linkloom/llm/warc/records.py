"""Parse and serialise WARC records: version line, header fields, empty line and content block."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple

# Terminates each record in a file. It is not included in ``record`` column values.
RECORD_END = b"\r\n\r\n"
EMPTY_LINE = re.compile(rb"\n\r?\n")

_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_BREAKS_TO_SPACE = str.maketrans("\r\n", "  ")
_CONTENT_LENGTH = re.compile("[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

Fields = list[tuple[str, str]]


class Message(NamedTuple):
    """A parsed WARC record or HTTP response. Header fields keep their order and case."""

    first_line: str
    fields: Fields
    content: bytes
    by_name: dict[str, str]

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        """Parse arbitrary bytes. The content is empty if no empty line terminates the header."""
        header, *content = EMPTY_LINE.split(raw, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        by_name = {name.lower(): value for name, value in reversed(fields)}
        return cls(first_line.strip(), fields, b"".join(content), by_name)

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header field with this name (case-insensitive)."""
        return self.by_name.get(name.lower(), default)


def count_missing_bytes(record: Message) -> int | None:
    """Return the declared block length minus the actual one, or None if not a valid WARC record."""
    declared_length = record.get("Content-Length", "")
    if record.first_line.startswith("WARC/") and _CONTENT_LENGTH.fullmatch(
        declared_length
    ):
        return int(declared_length) - len(record.content)
    return None


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and setting ``Content-Length``."""
    all_fields = {**fields, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in all_fields.items() if value]
    header = "\r\n".join(
        ["WARC/1.1", *(line.translate(_LINE_BREAKS_TO_SPACE) for line in lines)]
    )
    return header.encode() + b"\r\n\r\n" + block


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether a hex or Base32 digest does not match the content.

    A missing digest or an unsupported algorithm does not count as a mismatch.
    """
    label, _, value = (declared_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.upper().rstrip("=")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex().upper() and value != base64.b32encode(
        actual
    ).decode().rstrip("=")
