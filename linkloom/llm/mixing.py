"""Interleave sources so that every interval of a training run matches the target mixture.

A Pfair schedule assigns a source block to each slot, and a seeded shuffle assigns documents to each
block. Both are computed on compact keys, so the full documents are shuffled only once, when they
are joined to their positions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from linkloom.core.frames import create_local_df
from linkloom.core.partitions import with_join_hint, spread, get_task_count
from linkloom.core.scratch import materialize
from linkloom.core.skew import HotKeys
from linkloom.functions.draws import DEFAULT_SEED
from linkloom.llm.common.tables import ensure_file_backed
from linkloom.llm.pfair import MAX_LEAD, pfair_schedule, to_integer_shares

# Bounds the data that is collected to the driver and broadcast.
MAX_SOURCES = 1 << 18

_ROWS_PER_SLICE = 1 << 15
# Approximate size of a document relative to its key and position.
_DOCUMENT_COST = 64
_ADDED_COLUMNS = ("position", "epoch", "weight", "block", "release", "deadline", "slot")
# Rows that match on these columns are duplicates, and so are interchangeable.
_ROW_KEY = ["number", "draw", "row_hash"]
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def count_by_source(documents: DataFrame) -> dict[str | None, int]:
    """Count the documents per ``source``. Null is treated as a source of its own."""
    counts = documents.groupBy(F.col("source").cast("string")).count()
    sizes = dict(counts.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mixture can have at most {MAX_SOURCES} sources")
    return sizes


def compute_temperature_weights(
    documents: DataFrame, temperature: float = 2.0
) -> dict[str | None, float]:
    """Return source weights: proportional to size at temperature 1, nearing uniform as it rises."""
    return {
        source: n ** (1 / temperature)
        for source, n in count_by_source(documents).items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    total: int | None = None,
    block_size: int = 4,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
    max_lead: float = MAX_LEAD,
) -> DataFrame:
    """Build a mixture of ``total`` documents, by default the combined size of the weighted sources.

    Each source is shuffled by a hash of the ``shuffle_by`` columns and read in blocks of
    ``block_size`` documents. An exhausted source wraps around, and a source larger than its share
    is only partly read. The result has the input columns plus the following, which replace any of
    the same name: ``position`` in the mixture, contiguous from 0; ``epoch``, the number of earlier
    occurrences of the document; the source's ``weight``; and the document's ``block`` with its
    ``release``, ``deadline`` and ``slot``.

    Weights are relative and always met exactly. A share below 1 / ``max_lead`` would slow every
    task of a mixture with more than ``max_lead`` blocks, so such a mixture is rejected unless
    ``max_lead`` is increased.

    Sources with no weight or no documents are skipped, so an empty input gives an empty result.
    Every row counts as a document, regardless of null or long values. Duplicate rows are shuffled
    independently, and distinct rows with equal ``shuffle_by`` values are adjacent in their source.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    spark, documents = documents.sparkSession, ensure_file_backed(documents)
    sizes = {
        name: n for name, n in count_by_source(documents).items() if weights.get(name)
    }
    names = sorted(sizes, key=lambda name: (name is not None, name))
    shares = to_integer_shares([weights[name] for name in names])
    total_shares = sum(shares)
    total = sum(sizes.values()) if total is None else total
    sources = create_local_df(
        spark,
        [
            (name, i, sizes[name], shares[i] / total_shares)
            for i, name in enumerate(names)
        ],
        "name string, number long, size long, weight double",
    )

    schedule = pfair_schedule(spark, shares, -(-total // block_size), max_lead=max_lead)
    reads = _map_schedule_to_reads(schedule, sources, block_size).filter(
        F.col("position") < total
    )
    keyed = _add_row_keys(documents, sources, F.xxhash64(F.lit(seed), *shuffle_by))
    n_slices = max(
        4 * get_task_count(documents), max(sizes.values(), default=0) // _ROWS_PER_SLICE
    )
    # Spark estimates the schedule's size from its short list of intervals and would broadcast it.
    positions = materialize(
        _rank_within_source(keyed, n_slices).join(
            reads.hint("merge"), ["number", "place"]
        )
    )

    # Duplicates are dropped before the shuffle, whose sort order the join then reuses.
    row_num = F.row_number().over(Window.partitionBy(_ROW_KEY).orderBy(_ROW_KEY))
    deduplicated = keyed.withColumn("copy", row_num).filter("copy = 1")
    # Heavily duplicated rows, and rows from tiny high-weight sources, skew the join.
    hot_keys = HotKeys(positions, _ROW_KEY, _DOCUMENT_COST)
    return hot_keys.salted_join(positions, deduplicated).select(
        "row.*", *_ADDED_COLUMNS
    )


def _map_schedule_to_reads(
    schedule: DataFrame, sources: DataFrame, block_size: int
) -> DataFrame:
    """Expand the schedule to one row per ``position``, with the source offset (``place``) read."""
    return (
        schedule.join(F.broadcast(sources), "number")
        .withColumn("within", F.expr(f"explode(sequence(0, {block_size - 1}))"))
        .selectExpr(
            *schedule.columns,
            "weight",
            f"slot * {block_size} + within AS position",
            f"(block * {block_size} + within) div size AS epoch",
            f"(block * {block_size} + within) % size AS place",
        )
    )


def _add_row_keys(
    documents: DataFrame, sources: DataFrame, shuffle_hash: Column
) -> DataFrame:
    """Return each row of the weighted sources as a ``row`` struct, with its key columns."""
    rows = documents.select(
        F.col("source").cast("string"),
        shuffle_hash.alias("draw"),
        F.struct("*").dropFields(*_ADDED_COLUMNS).alias("row"),
    )
    # xxhash64 skips nulls and rejects maps, so add null flags and serialize nested values.
    hash_inputs = []
    for field in rows.schema["row"].dataType:
        value = F.col("row").getField(field.name)
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        hash_inputs += [value.isNull(), F.to_json(value) if is_nested else value]
    weighted = rows.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    return weighted.withColumn("row_hash", F.xxhash64(*hash_inputs)).select(
        *_ROW_KEY, "row"
    )


def _rank_within_source(keyed: DataFrame, n_slices: int) -> DataFrame:
    """Return each row's key with its zero-based rank (``place``) within its source.

    Shuffle keys are uniformly distributed, so their leading bits range-partition a source into even
    slices and no task sorts a whole source. The ranks do not depend on the number of slices.
    """
    shuffle_keys = materialize(_assign_shuffle_keys(keyed))
    sliced = shuffle_keys.withColumn(
        "slice", F.shiftright("lot", 64 - n_slices.bit_length())
    )
    slice_sizes = sliced.groupBy("number", "slice").count()
    running_total = F.sum("count").over(Window.partitionBy("number").orderBy("slice"))
    offsets = materialize(
        slice_sizes.select(
            "number", "slice", (running_total - F.col("count")).alias("start")
        )
    )
    slice_rank = F.row_number().over(
        Window.partitionBy("number", "slice").orderBy("lot", "row_hash")
    )
    numbered = sliced.withColumn("within", slice_rank - 1).join(
        with_join_hint(offsets), ["number", "slice"]
    )
    return numbered.selectExpr(*_ROW_KEY, "start + within AS place")


def _assign_shuffle_keys(keyed: DataFrame) -> DataFrame:
    """Give each row a shuffle key (``lot``). Duplicates are counted, then expanded in chunks."""
    chunk_starts = F.expr(f"explode(sequence(0, count - 1, {_ROWS_PER_SLICE}))")
    chunks = keyed.groupBy(_ROW_KEY).count().withColumn("first", chunk_starts)
    expanded = spread(chunks, *_ROW_KEY, "first").withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {_ROWS_PER_SLICE}, count) - 1))"
        ),
    )
    return expanded.select(*_ROW_KEY, F.xxhash64("draw", "copy").alias("lot"))
