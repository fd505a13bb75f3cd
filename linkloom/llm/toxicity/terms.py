"""Term features for text classification: words, plus word prefixes that approximate stems."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEM_LENGTHS = (4, 5, 6)
_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class TermCounts(NamedTuple):
    """Sparse counts: ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def count_terms(texts: list[bytes], vocabulary: pa.Array | None = None) -> TermCounts:
    """Count terms in UTF-8 texts without truncation, restricted to ``vocabulary`` if given."""
    normalized = [
        text.translate(_ASCII_SEPARATORS_TO_SPACE).strip().decode(errors="replace")
        for text in texts
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    encoded_tokens = tokens.flatten().dictionary_encode()

    # Run the slow, Unicode-aware steps only once per distinct token.
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]", " "
    )
    token_words = pc.ascii_split_whitespace(cleaned)
    words = pc.if_else(pc.equal(token_words.flatten(), ""), None, token_words.flatten())
    terms = pa.concat_arrays(
        [words, *(_extract_stems(words, length) for length in _STEM_LENGTHS)]
    )
    vocabulary = terms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary)
    in_vocabulary = term_ids.is_valid().to_numpy(zero_copy_only=False)
    token_ids = np.tile(token_words.value_parent_indices(), 1 + len(_STEM_LENGTHS))[
        in_vocabulary
    ]
    term_ids_by_token = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(np.bincount(token_ids, minlength=len(token_words)))),
        term_ids.drop_null().take(np.argsort(token_ids)),
    )

    occurrences = term_ids_by_token.take(encoded_tokens.indices)
    text_ids = np.repeat(
        tokens.value_parent_indices().to_numpy(), occurrences.value_lengths()
    )
    packed_keys, counts = np.unique(
        (text_ids << 32) + occurrences.flatten().to_numpy(), return_counts=True
    )
    n_words = tokens.value_lengths().to_numpy() * [bool(text) for text in normalized]
    return TermCounts(
        vocabulary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, n_words
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
