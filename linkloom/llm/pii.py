"""Detect and mask personal data (PII) and secrets.

A regular expression finds candidate spans, a validator checks them, and context words raise or
lower their scores. Distinctive formats have a base score high enough to be reported in any context.
A bare number or random string starts below the threshold and is reported only near a supporting
context word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm import checksums
from linkloom.llm.common.batches import map_texts
from linkloom.llm.common.tables import repartition_across_cores

DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 48
_SUPPORT, _DOUBT = 0.3, 0.25

# Context words for each kind of data, followed by words that suggest a non-sensitive number.
_EMAIL_WORDS = frozenset("email mail mailto contact write".split())
_IP_WORDS = frozenset("ip address host server client login".split())
_CARD_WORDS = frozenset("card credit debit visa mastercard amex payment".split())
_PHONE_WORDS = frozenset("phone telephone tel call mobile cell fax".split())
_BANK_WORDS = frozenset("iban bank account routing aba wire transfer".split())
_SSN_WORDS = frozenset("ssn social security taxpayer".split())
_SECRET_WORDS = frozenset(
    "token secret key apikey password passwd credentials auth authorization bearer".split()
)
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build isbn sku serial order invoice dummy".split()
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_LAST_WORD_PATTERN = re.compile(r"\w*\Z")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_PATTERN = re.compile(
    r"[A-Z][A-Z](?<!\w..)[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
# Match from the first colon, which is much faster to find than the hex digits before it.
_IPV6_TAIL_PATTERN = re.compile(r":[0-9A-Fa-f]{0,4}+:(?:[0-9A-Fa-f:]++|\.(?=[0-9]))*+")
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:][ \t]{0,8}+["']?(?:Bearer |Basic )?([A-Za-z0-9_+/-]{20,}+={0,2})"""
)
# Credentials with known prefixes: AWS access key ids, GitHub and Slack tokens, JWTs and private
# keys. Each pattern is searched separately, which is fast because it starts with a literal.
_CREDENTIAL_PATTERNS = (
    re.compile(r"AKIA(?<!\w....)[A-Z0-9]{16}\b"),
    re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    re.compile(r"xox[abprs]-[A-Za-z0-9-]{20,}+"),
    re.compile(r"eyJ(?<![\w-]...)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+", re.ASCII),
    re.compile(
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY-----)[\sA-Za-z0-9+/=]++-----END \1"
    ),
)
# Every numeric format falls inside such a region, so all numeric finders share one full-text scan.
_NUMERIC_REGION_PATTERN = re.compile(r"[0-9+(][0-9 ().+-]{6,}")

Bounds = tuple[int, int]
CandidateFinder = Callable[[str, list[Bounds]], Iterator[Bounds]]


class Span(NamedTuple):
    """A personal data match covering the code points in ``[start, end)``."""

    kind: str
    start: int
    end: int
    score: float


class Detector(NamedTuple):
    """Detection rule for one kind. Secondary detectors skip matches covered by earlier spans."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    is_secondary: bool = False


def _find_emails(text: str, stretches: list[Bounds]) -> Iterator[Bounds]:
    # Scanning outwards from the @ takes linear time even if the text is one very long word.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_ibans(text: str, stretches: list[Bounds]) -> Iterator[Bounds]:
    # A trailing bank code, amount or second account can match as extra groups, so trim them.
    position = 0
    while match := _IBAN_PATTERN.search(text, position):
        account = match[0]
        while " " in account and not checksums.is_iban(account):
            account = account.rpartition(" ")[0]
        position = match.start() + len(account)
        yield match.start(), position


def _find_ipv6_addresses(text: str, stretches: list[Bounds]) -> Iterator[Bounds]:
    for tail in _IPV6_TAIL_PATTERN.finditer(text):
        prefix = text[max(0, tail.start() - 5) : tail.start()]
        word = _LAST_WORD_PATTERN.search(prefix)[0]
        # Treat anything other than a group of hex digits as a label, as in "host:".
        is_hex_group = len(word) <= 4 and not word.strip(string.hexdigits)
        starts_address = is_hex_group and (word or tail[0].startswith("::"))
        start = tail.start() - len(word) if starts_address else tail.start() + 1
        end = tail.end() - (tail[0].endswith(":") and not tail[0].endswith("::"))
        if not text[end : end + 1].isalnum():
            yield start, end


def _find_credentials(text: str, stretches: list[Bounds]) -> Iterator[Bounds]:
    candidates = (
        match.span()
        for pattern in _CREDENTIAL_PATTERNS
        for match in pattern.finditer(text)
    )
    min_start = 0
    for start, end in sorted(candidates):
        if start >= min_start:
            min_start = end
            yield start, end


def _find_assigned_values(text: str, stretches: list[Bounds]) -> Iterator[Bounds]:
    return (match.span(1) for match in _ASSIGNED_VALUE_PATTERN.finditer(text))


def _make_numeric_finder(regex: str) -> CandidateFinder:
    pattern = re.compile(regex)
    return lambda text, stretches: (
        match.span()
        for start, end in stretches
        for match in pattern.finditer(text, start, end + 1)
    )


_IPV4_FINDER = _make_numeric_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN_FINDER = _make_numeric_finder(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_FINDER = _make_numeric_finder(r"\+[0-9][ ().0-9-]+[0-9]")
# The next two catch matches that the two above miss when another number immediately follows.
_CARD_FINDER = _make_numeric_finder(
    r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_AREA_CODE_PHONE_FINDER = _make_numeric_finder(
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b"
)
_LOCAL_PHONE_FINDER = _make_numeric_finder(r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b")
_SSN_FINDER = _make_numeric_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_NINE_DIGIT_FINDER = _make_numeric_finder(r"\b[0-9]{9}\b")

DETECTORS = (
    Detector("email", _find_emails, bool, 0.9, _EMAIL_WORDS),
    Detector("ip", _IPV4_FINDER, checksums.is_ip_address, 0.8, _IP_WORDS),
    Detector("card", _DIGIT_RUN_FINDER, checksums.is_card_number, 0.8, _CARD_WORDS),
    Detector(
        "phone",
        _INTERNATIONAL_PHONE_FINDER,
        checksums.is_phone_number,
        0.8,
        _PHONE_WORDS,
    ),
    Detector("iban", _find_ibans, checksums.is_iban, 0.9, _BANK_WORDS),
    Detector("ipv6", _find_ipv6_addresses, checksums.is_ipv6_address, 0.7, _IP_WORDS),
    Detector(
        "listed_card", _CARD_FINDER, checksums.is_card_number, 0.6, _CARD_WORDS, True
    ),
    Detector(
        "area_phone",
        _AREA_CODE_PHONE_FINDER,
        checksums.is_phone_number,
        0.6,
        _PHONE_WORDS,
        True,
    ),
    Detector(
        "local_phone",
        _LOCAL_PHONE_FINDER,
        checksums.is_phone_number,
        0.3,
        _PHONE_WORDS,
        True,
    ),
    Detector(
        "ssn", _SSN_FINDER, checksums.is_social_security_number, 0.3, _SSN_WORDS, True
    ),
    Detector(
        "routing",
        _NINE_DIGIT_FINDER,
        checksums.is_routing_number,
        0.3,
        _BANK_WORDS,
        True,
    ),
    Detector("credential", _find_credentials, bool, 0.9, _SECRET_WORDS),
    Detector(
        "secret",
        _find_assigned_values,
        checksums.is_random_string,
        0.45,
        _SECRET_WORDS,
        True,
    ),
)


def find_personal_data(
    documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, score)`` matches found in ``text``.

    Only matches scoring at least ``threshold`` are included. Spans are ordered by kind, following
    ``DETECTORS``, and then by start; spans of the same kind never overlap. A null or empty text has
    no spans, and runtime is linear in text length. All rows (including duplicates) and columns are
    preserved, except that an existing ``spans`` column is overwritten. Empty input produces empty
    output.
    """

    def detect_batch(texts: list[bytes]) -> list[list[Span]]:
        return [find_spans(_decode(text), threshold) for text in texts]

    spans = map_texts(
        detect_batch,
        "text",
        "array<struct<kind string, start int, end int, score double>>",
    )
    return repartition_across_cores(documents).withColumn("spans", spans)


def mask_personal_data(
    documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replace :func:`find_personal_data` matches in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. Null texts stay null, and all rows and
    columns are preserved.
    """

    def mask_batch(texts: list[bytes]) -> list[bytes | None]:
        return [_mask_text(_decode(text), threshold) for text in texts]

    masked = map_texts(mask_batch, "text", "binary").cast("string")
    return repartition_across_cores(documents).withColumn(
        "text", F.coalesce(masked, "text")
    )


def find_spans(text: str, threshold: float = DEFAULT_THRESHOLD) -> list[Span]:
    """Return the personal data spans in a single text."""
    numeric_regions = [match.span() for match in _NUMERIC_REGION_PATTERN.finditer(text)]
    spans = []
    covered = bytearray(len(text))
    for detector in DETECTORS:
        for start, end in detector.propose(text, numeric_regions):
            if detector.is_secondary and all(covered[start:end]):
                continue
            if not detector.confirm(text[start:end]):
                continue
            if (score := _score_candidate(detector, text, start, end)) >= threshold:
                spans.append(Span(detector.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _score_candidate(detector: Detector, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_WORD_PATTERN.findall(context.lower()))
    boost = _SUPPORT if words & detector.context else 0
    penalty = _DOUBT if words & _NEGATIVE_CONTEXT_WORDS else 0
    return round(min(1.0, detector.score + boost - penalty), 2)


def _mask_text(text: str, threshold: float) -> bytes | None:
    """Return the masked text, or None if nothing matched, to avoid sending it back to the JVM."""
    parts, position = [], 0
    for span in sorted(
        find_spans(text, threshold), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return (
        "".join([*parts, text[position:]]).encode(errors="surrogateescape")
        if parts
        else None
    )


def _decode(text: bytes) -> str:
    return text.decode(errors="surrogateescape")
