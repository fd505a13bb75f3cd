"""Normalization of page titles for use as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation stripped from titles when matching with `fold=True`.
FOLDED_PUNCTUATION = "'(),"


def normalize_title(title: Column | str, fold: bool = False) -> Column:
    """Replace spaces with underscores to match page tables. ``fold`` also strips punctuation."""
    normalized = F.replace(title, F.lit(" "), F.lit("_"))
    return (
        F.regexp_replace(normalized, f"[{FOLDED_PUNCTUATION}]", "")
        if fold
        else normalized
    )


def title_join_key(title_col: str, fold: bool = False) -> Column:
    """Return the join key for a page or link title column: exact, or normalized if ``fold``."""
    return normalize_title(title_col, fold=True) if fold else F.col(title_col)


def has_digit(title: Column) -> Column:
    """Check whether a title contains a Unicode decimal digit, as dates and numbered pages do."""
    return title.rlike(r"\p{Nd}")
