"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.pii import find_personal_data, find_spans, mask_personal_data
from tests.llm.support import read_table_rows, texts_table, with_conflicting_columns
from tests.support import sort_rows, rows

CARD = "4111111111111111"
RANDOM_HEX = hashlib.sha1(b"made up").hexdigest()


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(text)))
    )
    return (
        13 <= len(digits(text)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, validate) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validate(match[0])
    ]


FRAGMENTS = [
    *"@.-+ ()_é😀a07",
    "b.c",
    "x@y.z",
    "256",
    "1.2.3.4",
    CARD,
    "+1 (555) 010-0199",
    "version ",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_core_pii_kinds_match_reference_regexes_in_any_context(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("4111111111111112", []),
        (f"{CARD} {CARD}", ["listed_card", "listed_card"]),
        ("+1 (555) 010-0199 12345678901234567", ["area_phone"]),
        ("her SSN is 123-45-6789", ["ssn"]),
        ("her SSN is 666-45-6789", []),
        ("item 123-45-6789", []),
        ("routing 123456780", ["routing"]),
        ("routing 123456781", []),
        ("call 555-010-0199", ["local_phone"]),
        ("call about order 555-010-0199", []),
        (f'token = "{RANDOM_HEX}"', ["secret"]),
        (f'{{"version": 2, "API_KEY":"{RANDOM_HEX.upper()}"}}', ["secret"]),
        (f"Authorization: Bearer {RANDOM_HEX}", ["secret"]),
        (f"commit: {RANDOM_HEX}", []),
        ("token = your_token_goes_here_123", []),
        (f"password: {'a1' * 20}", []),
        (f"key: ghp_{RANDOM_HEX}", ["credential"]),
        (
            f"AKIA{RANDOM_HEX[:16].upper()} or eyJ{RANDOM_HEX}.{RANDOM_HEX}.{RANDOM_HEX}",
            ["credential"] * 2,
        ),
        (
            f"-----BEGIN EC PRIVATE KEY-----\n{RANDOM_HEX}\n-----END EC PRIVATE KEY-----",
            ["credential"],
        ),
    ],
)
def test_detection_applies_validators_and_context(text, kinds):
    assert [span.kind for span in find_spans(text)] == kinds


@pytest.mark.parametrize(
    "marked",
    [
        "IBAN <BE68 5390 0754 7034> BIC ABCDBEBB",
        "<BE68539007547034> 100 EUR",
        "<BE68 5390 0754 7034> <GB82 WEST 1234 5698 7654 32>",
        "AB13 <BE68 5390 0754 7034>",
        "at <2001:db8::8a2e:370:7334>.",
        "host:<2001:db8::1>: down, (addr):<2001:DB8:0:0:0:0:0:2>",
        "http://[<2001:db8:1::>]:80 and <64:ff9b::192.0.2.1>",
        "12:30:45 00:1a:2b:3c:4d:5e std::vector face::add x[1::2] 2001:db8::1st",
    ],
)
def test_iban_and_ipv6_spans_exclude_adjacent_text(marked):
    text = re.sub("[<>]", "", marked)
    spans = [span for span in find_spans(text) if span.kind in ("iban", "ipv6")]
    assert [text[span.start : span.end] for span in spans] == re.findall(
        "<(.*?)>", marked
    )


def test_only_nearby_context_words_affect_score():
    contexts = "version ", "", "login" + " " * 60, "login "
    assert [find_spans(f"{context}1.2.3.4")[0].score for context in contexts] == [
        0.55,
        0.8,
        0.8,
        1.0,
    ]
    assert find_spans("version 1.2.3.4", threshold=0.7) == []


@pytest.mark.parametrize(
    "unit", ["a", "9", "a@", "+1(", "999.", "@a-", "a:", "eyJ", "= "]
)
def test_long_adversarial_input_is_fully_scanned(unit):
    assert [span.kind for span in find_spans(unit * 200_000 + "; x@y.z")] == ["email"]


def test_masking_preserves_rows_and_columns(spark):
    texts = [
        (1, f"é x@y.z, {CARD}@b.c!"),
        (2, None),
        (3, ""),
        (None, "clean"),
        (None, "clean"),
    ]
    masked_df = mask_personal_data(
        with_conflicting_columns(texts_table(spark, texts), "spans")
    )
    expected = [(1, "é <EMAIL>, <EMAIL>!"), *texts[1:]]
    assert rows(masked_df) == sort_rows((*row, "extra", "extra") for row in expected)
    assert rows(find_personal_data(masked_df).select("spans")) == [([],)] * 5
    for transform in mask_personal_data, find_personal_data:
        assert rows(transform(texts_table(spark, []))) == []


def test_masks_corpus_tokens_without_false_positive_secrets(spark, medium_dir):
    def count_tokens(text):
        return len(re.findall(r'(?i)token = "\w{40}"', text))

    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    masked_df = mask_personal_data(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    )
    for doc_id, text in rows(masked_df.select("doc_id", "text")):
        assert (count_tokens(text), text.count("<SECRET>")) == (
            0,
            count_tokens(texts[doc_id]),
        )
        assert "<CREDENTIAL>" not in text
    assert sum(map(count_tokens, texts.values())) > 5


def test_audit_query_matches_reference_regexes(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows(
        queries.personal_data_audit(spark, medium_dir).drop("spans")
    ) == sort_rows(expected)
