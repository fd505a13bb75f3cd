"""Find similar editors with a set similarity join on their edited pages."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core.partitions import spread
from linkloom.core.scratch import materialize, materialize_with_count
from linkloom.core.skew import materialize_if_expensive, skew_join
from linkloom.operators.editors import MAX_PAGES
from linkloom.operators.recommend.interactions import filter_by_history_size

# Extend a signature if it yields more than this many candidate pairs per row the extension adds.
_PAIRS_PER_ROW = 8
_SKETCH_WORDS = range(4)
# Editors with identical page sets are joined in blocks of about this size.
_COPIES_PER_BLOCK = 500
_ROUNDING_TOLERANCE = 1e-9
_SMALLER_SET_FIRST = "size_a < size_b OR (size_a = size_b AND set_a < set_b)"


def find_similar_editors(
    interactions: DataFrame,
    min_jaccard: float = 0.5,
    min_pages: int = 10,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return ``(user_a, user_b, jaccard)`` for editors whose page sets reach ``min_jaccard``.

    Uses prefix filtering: two sets can only reach the threshold if they share several of their
    rarest pages, so candidates are generated from those alone. Every candidate is verified on the
    full sets, and there are no false negatives. Identical sets are deduplicated before the search
    and expanded back to their editors at the end.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    pairs = materialize_if_expensive(
        filter_by_history_size(interactions, min_pages, max_pages)
    )
    editors = materialize(
        skew_join(pairs, pairs.groupBy("page_id").count(), "page_id")
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, page_id))).page_id AS pages")
        )
    )
    sets = materialize(
        editors.groupBy("pages").agg(
            F.min("user_id").alias("set"), F.count("*").alias("copies")
        )
    )

    candidates = spread(
        generate_candidate_pairs(sets, min_jaccard, min_pages), "set_a", "set_b"
    ).distinct()
    for side in "ab":
        candidates = skew_join(
            candidates, _add_column_suffix(sets, side), f"set_{side}"
        )
    similar = (
        candidates.withColumn("shared", F.size(F.array_intersect("pages_a", "pages_b")))
        .withColumn(
            "jaccard", F.expr("shared / (size(pages_a) + size(pages_b) - shared)")
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .select("set_a", "copies_a", "set_b", "copies_b", "jaccard")
        .union(
            sets.filter("copies > 1").selectExpr("set", "copies", "set", "copies", "1D")
        )
    )

    members = skew_join(editors, sets, "pages").select(
        "set",
        F.pmod(F.xxhash64("user_id"), _n_blocks("copies")).alias("block"),
        F.col("user_id").alias("user"),
    )
    for side in "ab":
        block_ids = F.explode(F.sequence(F.lit(0), _n_blocks(f"copies_{side}") - 1))
        similar = similar.withColumn(f"block_{side}", block_ids).join(
            _add_column_suffix(members, side), [f"set_{side}", f"block_{side}"]
        )
    return similar.filter("set_a != set_b OR user_a < user_b").selectExpr(
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
        "jaccard",
    )


def generate_candidate_pairs(
    sets: DataFrame, min_jaccard: float, min_pages: int
) -> DataFrame:
    """Return ``(set_a, set_b)`` for the ``(set, pages)`` rows that could reach ``min_jaccard``.

    Candidates must share a signature, have enough pages after it to reach the required overlap
    (positional filter), and have 256-bit sketches whose Hamming distance is within the allowed
    symmetric difference (bitmap filter). The result may contain duplicates.
    """
    signatures = build_prefix_signatures(sets, min_jaccard, min_pages)
    smaller, larger = (
        _add_column_suffix(df, side).withColumnRenamed(f"signature_{side}", "signature")
        for df, side in ((signatures.filter("can_be_smaller"), "a"), (signatures, "b"))
    )
    total_size = F.col("size_a") + F.col("size_b")
    min_overlap = total_size * (min_jaccard / (1 + min_jaccard) - _ROUNDING_TOLERANCE)
    hamming_distance = sum(
        F.expr(f"bit_count(sketch_a[{n}] ^ sketch_b[{n}])") for n in _SKETCH_WORDS
    )
    return (
        skew_join(larger, smaller, "signature")
        .filter(_SMALLER_SET_FIRST)
        .filter(F.least("most_shared_a", "most_shared_b") >= min_overlap)
        .filter(hamming_distance <= total_size - 2 * min_overlap)
        .select("set_a", "set_b")
    )


def build_prefix_signatures(
    sets: DataFrame, min_jaccard: float, min_pages: int
) -> DataFrame:
    """Build each set's prefix signatures: hashes of the first pages it could share with a match.

    Pages are ordered by ascending frequency. A signature starts as one page. A frequent signature
    is replaced by its one-page extensions, as long as those partition its sets well.
    """
    larger_overlap_ratio = min_jaccard - _ROUNDING_TOLERANCE
    smaller_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard) - _ROUNDING_TOLERANCE

    def extend_signatures(df: DataFrame) -> DataFrame:
        skipped = F.expr(
            f"explode(sequence(0, int(most_shared - size * {larger_overlap_ratio})))"
        )
        return df.withColumn("skipped", skipped).selectExpr(
            "set",
            "size",
            "sketch",
            "signature AS parent",
            "xxhash64(signature, pages[used + skipped]) AS signature",
            "used + skipped + 1 AS used",
            "most_shared - skipped AS most_shared",
            f"most_shared - skipped >= size * {smaller_overlap_ratio} AS can_be_smaller",
        )

    sketched = sets.withColumns({"size": F.size("pages"), "sketch": _page_bitmap()})
    empty_prefixes = sketched.selectExpr(
        "*", "0L AS signature", "0 AS used", "size AS most_shared"
    )
    level = materialize(extend_signatures(empty_prefixes))
    finalized = []
    for _ in range(1, math.ceil(min_pages * smaller_overlap_ratio)):
        n_pairs = F.count("*") * F.count_if("can_be_smaller")
        n_rows = F.sum(
            F.floor(F.col("most_shared") - F.col("size") * larger_overlap_ratio) + 1
        )
        flagged = level.groupBy("signature").agg(
            (n_pairs > _PAIRS_PER_ROW * n_rows).alias("common")
        )
        frequent, n_frequent = materialize_with_count(
            flagged.filter("common").select("signature")
        )
        if not n_frequent:
            break
        to_extend = skew_join(level, frequent, "signature", "left_semi")
        extended = materialize(
            extend_signatures(to_extend.join(sets.select("set", "pages"), "set"))
        )
        splittable = materialize(_find_splittable_parents(extended))
        finalized.append(
            skew_join(level, splittable.toDF("signature"), "signature", "left_anti")
        )
        level = skew_join(extended, splittable, "parent", "left_semi")
    return reduce(DataFrame.unionByName, finalized, level)


def _page_bitmap() -> Column:
    """Build a bitmap sketch of ``pages`` by hashing each page to one bit."""
    bit_mask = "if(pmod(hash(page) >> 6, {}) = {}, shiftleft(1L, hash(page)), 0)".format
    word_masks = (bit_mask(len(_SKETCH_WORDS), n) for n in _SKETCH_WORDS)
    return F.array(
        *(
            F.expr(f"aggregate(pages, 0L, (bits, page) -> bits | {w})")
            for w in word_masks
        )
    )


def _find_splittable_parents(signatures: DataFrame) -> DataFrame:
    """Return the parent signatures where no extension covers more than half of the sets.

    The sets under any other parent are mostly similar, so extending it would prune few pairs.
    """
    max_counts = (
        signatures.groupBy("parent", "signature").count().groupBy("parent").max("count")
    )
    set_counts = signatures.groupBy("parent").agg(
        F.count_distinct("set").alias("n_sets")
    )
    return (
        set_counts.join(max_counts, "parent")
        .filter("2 * `max(count)` <= n_sets")
        .select("parent")
    )


def _n_blocks(copies_col: str) -> Column:
    return F.ceil(F.col(copies_col) / _COPIES_PER_BLOCK)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
