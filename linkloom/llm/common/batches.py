"""Utilities for processing Arrow batches in chunks whose size is independent of the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size of at most ``limit`` plus its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    for start, stop in pairwise([*find_run_starts(chunk_ids).tolist(), len(sizes)]):
        yield slice(start, stop)


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Apply :func:`chunk_slices` to the byte lengths of ``texts``, which must not contain nulls."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], limit):
            yield batch[chunk]


def map_texts(
    func: Callable[[list[bytes]], Sequence], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to lists of whole texts as an Arrow UDF. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk].to_pylist()) for chunk in text_chunk_slices(texts)]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    # Mark as nondeterministic, or Spark duplicates the UDF call in every filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(to_utf8_bytes(text))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def compute_run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total row count."""
    return np.diff(starts, append=total)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    padded_width = max(lengths.max(initial=0), width or 0)
    matrix = np.zeros((len(lengths), padded_width), values.dtype)
    matrix[np.arange(padded_width) < lengths[:, None]] = values
    return matrix[:, :width]
