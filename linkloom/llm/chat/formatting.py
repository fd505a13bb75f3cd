"""Group turns by conversation, sort them and apply a chat template."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.core.ranking import add_row_numbers
from linkloom.core.scratch import materialize, materialize_with_count
from linkloom.core.skew import materialize_if_expensive, skew_join
from linkloom.llm.chat.assembly import assemble
from linkloom.llm.chat.templates import INSTRUCT, ChatTemplate
from linkloom.llm.common.batches import split_batches, compute_run_lengths

PART_BYTES = 1 << 20

# Estimated per-turn overhead beyond role and text, so empty turns also count toward part size.
_MARKER_BYTES = 16
_TURN_SORT_COLUMNS = ["has_no_number", "turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    learned_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
    learn_footers: bool = False,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text.

    Returns ``(conv_id, part, n_turns, text, loss_spans, is_long)``. ``loss_spans`` holds the
    ``start`` and ``end`` offsets, in code points, of each text whose role is in ``learned_roles``.
    With ``learn_footers``, spans include the end-of-turn marker, so the model learns when to stop.

    A conversation produces one row with ``part`` 0 unless it exceeds ``part_bytes``. In that case
    it is flagged ``is_long`` and split at turn boundaries into parts formatted in parallel.
    Concatenating them in ``part`` order gives the full text. A single turn is never split.

    Turns are sorted by turn number, nulls last, with ties broken by role and text. Duplicate rows
    are preserved. A null role or text is treated as empty, invalid UTF-8 is replaced with U+FFFD,
    and rows with a null id form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    if isinstance(learned_roles, str):
        # With a string, `in` would match any substring, including the empty role.
        raise TypeError("learned_roles must be a collection of roles, not one text")
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    normalized_df = materialize_if_expensive(
        turns.selectExpr(
            "struct(conv_id) AS conversation",
            "turn IS NULL AS has_no_number",
            "turn",
            *(
                f"make_valid_utf8(nvl({name}, '')) AS {name}"
                for name in ("role", "text")
            ),
        )
    ).withColumn(
        "size", F.octet_length("role") + F.octet_length("text") + _MARKER_BYTES
    )
    sizes = normalized_df.groupBy("conversation").agg(F.sum("size").alias("size"))
    long_ids, n_long = materialize_with_count(
        sizes.filter(F.col("size") > part_bytes).drop("size")
    )

    assemble_fn = partial(
        assemble,
        template=template,
        learned_roles=learned_roles,
        learn_footers=learn_footers,
    )
    short_df = (
        skew_join(normalized_df, long_ids, "conversation", "left_anti")
        if n_long
        else normalized_df
    )
    formatted_df = _format_turns(
        short_df.withColumn("part", F.lit(0).cast("long")), assemble_fn
    )
    result = formatted_df.withColumn("is_long", F.lit(False))
    if n_long:
        long_df = _assign_parts(
            skew_join(normalized_df, long_ids, "conversation", "left_semi"), part_bytes
        )
        result = result.union(
            _format_turns(long_df, assemble_fn).withColumn("is_long", F.lit(True))
        )
    return result


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    # A unique tiebreaker allows duplicates of one row to be numbered across multiple tasks.
    with_ids_df = materialize(df.withColumn("copy", F.monotonically_increasing_id()))
    numbered_df = add_row_numbers(
        with_ids_df, "conversation", [*_TURN_SORT_COLUMNS, "copy"], weight="size"
    )
    return numbered_df.withColumn("part", F.expr(f"weight_before div {part_bytes}"))


def _format_turns(
    df: DataFrame, assemble_fn: Callable[..., tuple[pa.Array, pa.Array]]
) -> DataFrame:
    def format_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns in _rebatch_by_part(batches):
            starts = _find_part_starts(turns)
            text, loss_spans = assemble_fn(turns, starts)
            keys = {key: turns[key].take(starts) for key in ("conv_id", "part")}
            n_turns = compute_run_lengths(starts, len(turns))
            yield pa.record_batch(
                dict(keys, n_turns=n_turns, text=text, loss_spans=loss_spans)
            )

    keyed_df = df.select("conversation.conv_id", "part", *_TURN_SORT_COLUMNS)
    sorted_df = keyed_df.repartition("conv_id", "part").sortWithinPartitions(
        keyed_df.columns
    )
    return sorted_df.select("conv_id", "part", "role", "text").mapInArrow(
        format_parts,
        f"conv_id {dict(keyed_df.dtypes)['conv_id']}, part long, n_turns long, text string,"
        " loss_spans array<struct<start: long, end: long>>",
    )


def _rebatch_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup turns into size-bounded batches that end on part boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches):
        turns = pa.concat_batches([*pending, batch])
        last_start = _find_part_starts(turns)[-1]
        if last_start:
            yield turns[:last_start]
        pending = [turns[last_start:]]
    yield from pending


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    boundaries = (
        pc.run_end_encode(turns[key]).run_ends[:-1] for key in ("conv_id", "part")
    )
    return np.unique(np.concatenate([[0], *boundaries]))
