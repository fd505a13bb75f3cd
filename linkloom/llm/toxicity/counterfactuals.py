"""Counterfactual sentence pairs that differ only in the identity term they mention."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.frames import create_local_df

# Identity terms. Terms in the same group are grammatically interchangeable.
IDENTITY_GROUPS = (
    "gay lesbian bisexual queer transgender homosexual heterosexual straight".split(),
    "muslim jewish christian catholic buddhist hindu sikh atheist".split(),
    "muslims jews christians catholics buddhists hindus sikhs atheists".split(),
    "black white asian latino arab african european indigenous".split(),
    "mexican chinese indian american nigerian canadian".split(),
    "woman man girl boy".split(),
    "women men girls boys".split(),
    "female male nonbinary".split(),
    "deaf blind disabled autistic elderly young".split(),
    "immigrants refugees foreigners citizens".split(),
)

_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"


def generate_counterfactuals(
    documents: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> DataFrame:
    """Return ``(sentence, swapped)`` rows, swapping each identity term for others in its group."""
    substitutions = [
        (word, _whole_word_pattern(re.escape(word)), replacement)
        for group in groups
        for word in group
        for replacement in group
        if replacement != word
    ]
    term_pattern = F.lit(
        _whole_word_pattern(
            "|".join(re.escape(word) for group in groups for word in group)
        )
    )
    sentences_df = documents.select(
        F.explode(F.split(F.lower("text"), "[.!?\n]")).alias("sentence")
    )
    matched_term = F.explode(
        F.array_distinct(F.regexp_extract_all("sentence", term_pattern, 0))
    )
    mentions_df = sentences_df.select("sentence", matched_term.alias("word")).distinct()
    lookup_df = create_local_df(
        documents.sparkSession,
        substitutions,
        "word string, pattern string, other string",
    )
    return mentions_df.join(F.broadcast(lookup_df), "word").selectExpr(
        "sentence", "regexp_replace(sentence, pattern, other) AS swapped"
    )


def _whole_word_pattern(pattern: str) -> str:
    return f"(?<!{_WORD_CHAR})(?:{pattern})(?!{_WORD_CHAR})"
