"""Tests for repeated passage removal, checked against a brute-force index of all windows."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.core.frames import create_local_df
from linkloom.llm import queries
from linkloom.llm.repeats import removal
from linkloom.llm.repeats.doubling import (
    doubling_offsets,
    dense_rank_pairs,
    repeated_windows,
)
from linkloom.llm.repeats.removal import remove_repeated_passages
from tests.llm.support import (
    random_text,
    read_table_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows, settings


def brute_force_dedup(documents, length):
    """Return the expected ``(doc_id, n_bytes, starts, ends, kept)`` for each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sort_rows(documents)]
    first_doc_by_window, results = {}, []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [s[0] for s in spans],
                [s[1] for s in spans],
                kept_bytes,
            )
        )
    return sort_rows(results)


def run_dedup(df, length, **options):
    result = remove_repeated_passages(df, length, **options)
    return rows(
        result.select("doc_id", "n_bytes", "removed.start", "removed.end", "kept")
    )


def make_overlapping_documents(seed, n_documents):
    """Generate documents over a three-character alphabet that share substrings of varying length."""
    rng, texts = random.Random(seed), ["a"]
    for _ in range(n_documents):
        excerpts = (
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(120)]
            for _ in range(4)
        )
        parts = (
            excerpt + "".join(rng.choices("aé\0", k=rng.randrange(20)))
            for excerpt in excerpts
        )
        texts.append("".join(parts))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_doubling_offsets_reach_exact_window_length():
    assert doubling_offsets(50) == (6, 12, 25)
    assert doubling_offsets(64) == (8, 16, 32)


def test_edge_case_documents_match_brute_force(spark):
    passage = random_text(1, 30).encode()[:50].decode()
    long_text = random_text(2, 100_000)
    documents = [
        *[(1, f"<{passage}>")] * 2,
        (1, random_text(3, 40)),
        (2, f"[{passage}]"),
        (3, f"({passage[:-1]})"),
        (4, "z" * 500),
        (5, "z" * 49 + "-" + "z" * 50),
        (6, long_text),
        (7, f"{long_text[30_000:70_000]}!{long_text[-50:]}"),
        (7, f"{random_text(3, 40)}è"),
        (8, f"{random_text(3, 40)}é"),
        (2**62, long_text),
        (9, ""),
        (10, None),
        (None, passage),
    ]
    df = with_conflicting_columns(
        texts_table(spark, documents), "origin", "removed", "kept", "start"
    )
    assert run_dedup(df, 50) == brute_force_dedup(documents, 50)


@pytest.mark.parametrize("length", [1, 9, 50])
def test_overlaps_of_varying_length_match_brute_force(spark, length):
    documents = make_overlapping_documents(length, 300)
    assert run_dedup(texts_table(spark, documents), length) == brute_force_dedup(
        documents, length
    )


def test_sort_copies_finds_all_repeats_without_digests(spark, monkeypatch):
    documents = make_overlapping_documents(3, 300) + [
        (1000 + n, random_text(n % 2, 40)) for n in range(50)
    ]
    original_repeated_spans = removal._repeated_spans

    def get_sort_spans_only(*args):
        digest_spans, *sort_spans = original_repeated_spans(*args)
        assert rows(digest_spans) == []
        return sort_spans

    monkeypatch.setattr(removal, "_repeated_spans", get_sort_spans_only)
    actual = run_dedup(texts_table(spark, documents), 50, sort_copies=True)
    assert actual == brute_force_dedup(documents, 50)


def test_multi_pass_sort_handles_high_frequency_passage(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(removal, "_MIN_PASS_SHUFFLE", 3 << 20)
    documents = [
        (n, f"{random_text(n, 8)} {random_text(0, 20)} {random_text(-n, 8)}")
        for n in range(1500)
    ]
    assert run_dedup(texts_table(spark, documents), 50) == brute_force_dedup(
        documents, 50
    )


def test_suffix_sort_on_full_texts_matches_brute_force(spark):
    documents = make_overlapping_documents(0, 400)
    passages = [(doc_id, 0, 0, text.encode()) for doc_id, text in documents]
    passages_df = create_local_df(
        spark, passages, "doc_id long, text_key int, start int, text binary"
    )
    spans = rows(repeated_windows(passages_df, 50))
    assert {
        (doc_id, offset)
        for doc_id, _, start, size in spans
        for offset in range(start, start + size)
    } == {
        (doc_id, offset)
        for doc_id, _, starts, ends, _ in brute_force_dedup(documents, 50)
        for byte_range in map(range, starts, ends)
        for offset in byte_range
    }


@pytest.mark.parametrize("documents", [[], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, documents):
    assert run_dedup(texts_table(spark, documents), 50) == brute_force_dedup(
        documents, 50
    )


def test_query_matches_brute_force(spark, medium_dir):
    documents = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert rows(queries.repeated_passages(spark, medium_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, kept_bytes in brute_force_dedup(documents, 50)
    ]


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    text_expr = f"'{random_text(1, 30)}' || if(id = 0, ' and more', '!') AS text"
    documents = spark.range(0, 4001, 1, 16).selectExpr(
        "least(id, 1) AS doc_id", text_expr
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated_df = remove_repeated_passages(
            with_conflicting_columns(documents, "row", "_salt", "copy")
        )
        with_task_df = deduplicated_df.selectExpr(
            "doc_id", "kept", "spark_partition_id() AS task"
        )
        kept_texts, _, row_counts = zip(
            *rows(with_task_df.filter("doc_id = 1").groupBy("kept", "task").count())
        )
    assert set(kept_texts) == {b"!"} and sum(row_counts) == 4000 and len(row_counts) > 1


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**40, 2**64 - 1])] * 2)))
def test_pairs_are_dense_ranked_in_ascending_order(pairs):
    ranks = dense_rank_pairs(*np.array(pairs, np.uint64).reshape(-1, 2).T)
    assert ranks.tolist() == list(map(sorted(set(pairs)).index, pairs))
