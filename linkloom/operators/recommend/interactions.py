"""Convert editor histories to (editor, page) pairs and split them into training and test sets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.ranking import add_row_numbers
from linkloom.core.scratch import materialize
from linkloom.core.skew import skew_join
from linkloom.functions.draws import DEFAULT_SEED, uniform

# By default, one in this many pairs is held out.
HOLD_OUT_ONE_IN = 10


class TrainTestSplit(NamedTuple):
    """Disjoint training and test sets of ``(user_id, page_id)`` pairs."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, flagged: DataFrame) -> TrainTestSplit:
        """Materialize the pairs and split them on their ``held_out`` flag."""
        pairs = materialize(flagged.select("user_id", "page_id", "held_out"))
        return cls(
            *(
                pairs.filter(F.col("held_out") == is_test).drop("held_out")
                for is_test in (False, True)
            )
        )


def to_interactions(histories: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, page_id, rating)``. Edits are implicit feedback, rated 1."""
    pairs = histories.select("user_id", F.explode("page_ids").alias("page_id")).dropna()
    return pairs.distinct().withColumn("rating", F.lit(1.0))


def filter_by_history_size(
    interactions: DataFrame, min_pages: int, max_pages: int
) -> DataFrame:
    """Keep editors with ``min_pages`` to ``max_pages`` pages, adding the page count as ``size``."""
    pairs = materialize(interactions.select("user_id", "page_id"))
    sizes = pairs.groupBy("user_id").agg(F.count("*").alias("size"))
    return skew_join(
        pairs, sizes.filter(F.col("size").between(min_pages, max_pages)), "user_id"
    )


def split_interactions(
    interactions: DataFrame,
    test_fraction: float = 1 / HOLD_OUT_ONE_IN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(user_id, page_id, held_out)``, sampling pairs independently and reproducibly."""
    held_out = uniform(seed, "user_id", "page_id") < test_fraction
    return interactions.select("user_id", "page_id", held_out.alias("held_out"))


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per editor and page, numbered by first occurrence.

    Returns ``(user_id, pos, page_id, previous, n_pages)``. Duplicates and null elements are
    dropped. If an editor has multiple rows, they are ordered by ``line_id``.
    """
    line_cols = ["line_id"] if "line_id" in histories.columns else []
    exploded = histories.select(
        "user_id", *line_cols, F.posexplode("page_ids").alias("index", "page_id")
    ).filter("page_id IS NOT NULL")
    first_seen = exploded.groupBy("user_id", "page_id").agg(
        F.min(F.struct(*line_cols, "index")).alias("place")
    )
    return add_row_numbers(
        first_seen, "user_id", ["place"], previous="page_id"
    ).selectExpr(
        "user_id",
        "cast(pos AS int) AS pos",
        "page_id",
        "previous",
        "group_size AS n_pages",
    )


def recent_edit_holdout(
    histories: DataFrame, one_in: int = HOLD_OUT_ONE_IN
) -> DataFrame:
    """Return ``(user_id, pos, page_id, held_out)``, holding out the end of each history.

    The last ``1 / one_in`` of the pages are held out, rounded up, but never an editor's first page.
    """
    held_out = (F.col("pos") > 1) & (
        (F.col("n_pages") - F.col("pos")) * one_in < F.col("n_pages")
    )
    return explode_histories(histories).select(
        "user_id", "pos", "page_id", held_out.alias("held_out")
    )


def split_by_recency(
    ordered_pages: DataFrame, one_in: int = HOLD_OUT_ONE_IN
) -> TrainTestSplit:
    """Split the output of :func:`explode_histories` by the :func:`recent_edit_holdout` rule.

    The training set keeps ``pos`` and has a recomputed ``n_pages``, so it can be split again.
    """
    n_train = F.expr(f"greatest(n_pages - (n_pages + {one_in - 1}) div {one_in}, 1)")
    with_cutoff = ordered_pages.select(
        "user_id", "pos", "page_id", n_train.alias("n_pages")
    )
    test = with_cutoff.filter("pos > n_pages").select("user_id", "page_id")
    return TrainTestSplit(with_cutoff.filter("pos <= n_pages"), test)
