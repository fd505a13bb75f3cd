"""Test harmonic packing by reconstructing each document's token IDs from its packed pieces."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm import corpus, queries, tokenizing
from linkloom.llm.packing import (
    HarmonicPacker,
    assemble_sequences,
    split_document,
    pack_documents,
)
from tests.llm.support import (
    random_text,
    read_table_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import sort_rows, physical_plan, rows

EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ e\u0301 \u0301x 1,5\x0b\x1c\u00a0y\u2028😀",
    "a<|endoftext|> <|startoftext|>b",
    "x" * 30_000,
    " \n",
    "",
]


def tokenizer_file(name=corpus.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference(texts, name=corpus.TOKENIZER, ending=(2,)):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, *ending], "<u4").tobytes() for token_ids in encoded]


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def is_contiguous(pieces, position_col):
    lengths = [piece["length"] for piece in pieces]
    return [piece[position_col] for piece in pieces] == [0, *accumulate(lengths)][:-1]


@given(st.lists(st.integers(1, 300), max_size=200), st.integers(0, 128))
def test_closed_sequence_has_exactly_k_pieces_of_class_k(lengths, max_slack):
    packer = HarmonicPacker(128, 0)
    for doc_id, length in enumerate(lengths):
        for piece in split_document(doc_id, bytes(4 * length), 128, max_slack):
            packer.add(piece)
    closed = packer.take_placed().to_pylist()
    for pieces in group_pieces(closed, "sequence_id", "offset").values():
        assert {128 // piece["length"] for piece in pieces} == {len(pieces)}
        assert all(
            128 // len(pieces) - piece["length"] <= max_slack for piece in pieces
        )
    packer.finish()
    placed = closed + packer.take_placed().to_pylist()
    assert sum(piece["length"] for piece in placed) == sum(lengths)
    assert all(piece["offset"] + piece["length"] <= 128 for piece in placed)


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = tokenizing.Encoder(
        Tokenizer.from_file(tokenizer_file()).to_str(), by_words=True
    )
    texts = [*(random_text(seed, 50) for seed in range(5)), *EDGE_CASE_TEXTS] * 2
    assert [encoder.encode([text.encode()])[0] for text in texts] == encode_reference(
        texts, ending=()
    )


@pytest.mark.parametrize(
    "name, by_words", [(corpus.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_sequences(spark, name, by_words):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, None, random_text(1, 20_000)]),
        (None, "no id"),
    ]
    df = with_conflicting_columns(
        texts_table(spark, documents), "worker", "ids", "length"
    )
    packed_df = pack_documents(
        df, tokenizer_file(name), 2, capacity=96, by_words=by_words
    )
    assert "Exchange" not in physical_plan(packed_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 96).collect()
    }
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 96
        )
    restored = {
        doc_id: b"".join(
            sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length]
            for p in doc_pieces
        )
        for doc_id, doc_pieces in group_pieces(
            packed_df.collect(), "doc_id", "start"
        ).items()
    }
    assert restored == dict(
        zip(dict(documents), encode_reference(dict(documents).values(), name))
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    packed_df = corpus.tokenize_and_pack(
        texts_table(spark, [(1, "a"), (1, "a")]).repartition(2)
    )
    assert rows(packed_df.select("doc_id", "start", "length")) == [(1, 0, 2)] * 2
    assert len(set(rows(packed_df.select("sequence_id", "offset")))) == 2
    assert rows(corpus.tokenize_and_pack(texts_table(spark, []))) == []


def test_by_words_rejects_whitespace_preserving_tokenizer(spark):
    byte_bpe_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        pack_documents(texts_table(spark, []), byte_bpe_path, 2, by_words=True)


def test_query_packs_every_token_once_with_low_padding(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert sort_rows(pieces_by_doc) == sort_rows(texts)
    for doc_id, ids in zip(texts, encode_reference(texts.values())):
        doc_pieces = pieces_by_doc[doc_id]
        assert is_contiguous(doc_pieces, "start") and 4 * (
            doc_pieces[-1].start + doc_pieces[-1].length
        ) == len(ids)
        for piece in doc_pieces:
            assert 4 * piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(
                ids[4 * piece.start :][: 4 * piece.length]
            )
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    assert all(
        is_contiguous(sequence_pieces, "offset") for sequence_pieces in sequences
    )
    assert max(piece.offset + piece.length for piece in pieces) == 4096
    assert sum(piece.length for piece in pieces) > 0.97 * 4096 * len(sequences)
