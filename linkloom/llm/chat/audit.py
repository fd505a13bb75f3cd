"""Round-trip validation: parse formatted conversations to verify their turns and loss masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.chat.templates import INSTRUCT, ChatTemplate
from linkloom.llm.common.batches import split_batches

_ROWS_PER_BATCH = 4096


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Return one row of digests per conversation, using only its formatted text and loss spans.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` code points in the loss spans, after unescaping.
    Hashing is order-dependent, so the parts of a long conversation are streamed sequentially
    through a single task. All other conversations are processed without a shuffle.
    """
    schema = StructType.fromDDL(
        f"conv_id {dict(formatted_df.dtypes)['conv_id']}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_compute_digests(conv_parts, template)}
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    long_df = (
        formatted_df.where("is_long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    short_df = formatted_df.where("NOT is_long")
    return short_df.mapInArrow(digest_partition, schema).union(
        long_df.mapInArrow(digest_partition, schema)
    )


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            span_text = template.unescaped(part["text"][span["start"] : span["end"]])
            loss_chars += len(span_text)
            loss_hash.update(span_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
