"""DataFrame partitioning and sampling utilities for steps that cost far more than their scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core.frames import create_local_df
from linkloom.core.partitions import estimate_input_bytes, is_plain_scan
from linkloom.core.scratch import materialize
from linkloom.functions.draws import DEFAULT_SEED

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_BYTES = 128 << 20
_ROWS_PER_RUN = 64
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def ensure_file_backed(df: DataFrame) -> DataFrame:
    """Return ``df`` as a plain file scan, so that task retries see rows in the same order."""
    return df if df.inputFiles() and is_plain_scan(df) else materialize(df)


def repartition_across_cores(
    df: DataFrame, min_task_bytes: int = 256 << 10
) -> DataFrame:
    """Repartition a table that is stored in too few files to give each core a split.

    Runs of adjacent rows stay together and in order. Any other table is returned unchanged.
    """
    if not (n_partitions := _get_repartition_count(df, min_task_bytes)):
        return df
    index_col = unique_column_name(df, "place")
    indexed_df = df.withColumn(index_col, F.monotonically_increasing_id())
    repartitioned_df = indexed_df.repartition(
        n_partitions, F.expr(f"{index_col} div {_ROWS_PER_RUN}")
    )
    return repartitioned_df.sortWithinPartitions(index_col).drop(index_col)


def split_into_row_ranges(
    df: DataFrame, range_col: str, min_task_bytes: int
) -> DataFrame:
    """Split a file-backed table into contiguous row ranges, numbered by file order.

    Spark's partitions are not in file order, because it schedules the largest splits first. A range
    is one split, or part of one if there are too few for the cores. Its rows stay together and in
    order. Only one row per range is collected and broadcast, comparable to Spark's own split list.
    """
    n_partitions = _get_repartition_count(df, min_task_bytes)
    range_size = df.count() // n_partitions + 1 if n_partitions else _ROWS_PER_TASK
    index_col, origin_col, key_col = (
        unique_column_name(df, name) for name in ("place", "origin", "key")
    )
    split_sql = "length(input_file_name()), input_file_name(), input_file_block_start()"
    indexed_df = (
        df.withColumn(index_col, F.monotonically_increasing_id() % _ROWS_PER_TASK)
        .withColumn(
            origin_col, F.expr(f"struct({split_sql}, {index_col} div {range_size})")
        )
        .withColumn(key_col, F.xxhash64(origin_col))
    )
    keys = [
        row[key_col]
        for row in sorted(indexed_df.select(origin_col, key_col).distinct().collect())
    ]
    range_ids = create_local_df(
        df.sparkSession, list(enumerate(keys)), f"{range_col} int, {key_col} long"
    )
    result = indexed_df.join(F.broadcast(range_ids), key_col, "left").drop(
        origin_col, key_col
    )
    if n_partitions:
        result = result.repartitionById(
            n_partitions, F.col(range_col)
        ).sortWithinPartitions(range_col, index_col)
    return result.drop(index_col)


def bounded_sample(
    df: DataFrame, n_rows: int, size: int, key: Column | str
) -> DataFrame:
    """Sample roughly ``size`` of the ``n_rows`` rows in ``df``, never more, by hashing ``key``."""
    key_hash = F.xxhash64(F.lit(DEFAULT_SEED), key)
    if n_rows > size:
        df = df.filter(key_hash < int((2 * size / n_rows - 1) * 2**63))
    return df.orderBy(key_hash).limit(size)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a job's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_repartition_count(df: DataFrame, min_task_bytes: int) -> int:
    """Return the target partition count if the table has too few files to reach it, else 0."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    n_partitions = min(n_cores, input_bytes // min_task_bytes)
    is_small_scan = input_bytes < n_cores * _SPLIT_BYTES and is_plain_scan(df)
    return (
        n_partitions if is_small_scan and 0 < len(df.inputFiles()) < n_partitions else 0
    )
