"""DataFrame size estimation, partition sizing and join hints."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Input below this many bytes fits in a single task, so key skew cannot overload one.
LARGE_INPUT_SETTING = "spark.linkloom.largeInputBytes"
_DEFAULT_LARGE_INPUT = 64 << 20

_MAX_BROADCAST_ROWS = 5_000_000
_MIN_TASK_BYTES = 256 << 10
_SPLIT_BYTES = 32 << 20
_ROWS_PER_TASK, _MAX_TASKS = 1_000_000, 100_000
_EXPENSIVE_OPERATORS = (
    "Join|Aggregate|Deduplicate|Distinct|Intersect|Except|Window|Generate|Sort|GlobalLimit"
    "|Repartition|Rebalance|MapIn|FlatMap"
)


def get_task_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, capped by input size but at least one per core."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    capped_partitions = min(
        shuffle_partitions, estimate_input_bytes(rows) // _MIN_TASK_BYTES
    )
    return max(capped_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(rows: DataFrame, n_rows: int) -> int:
    """Return a task count for a step that expands ``rows`` to ``n_rows``, bounding task size."""
    return max(get_task_count(rows), min(n_rows // _ROWS_PER_TASK + 1, _MAX_TASKS))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's leaf relations. Very large if any size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_large(rows: DataFrame, cost_factor: int = 1) -> bool:
    """Return whether ``rows`` is large enough to justify extra passes over the data.

    ``cost_factor`` is the cost of the operation relative to a join.
    """
    threshold = rows.sparkSession.conf.get(
        LARGE_INPUT_SETTING, str(_DEFAULT_LARGE_INPUT)
    )
    return estimate_input_bytes(rows) * cost_factor > int(threshold)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be recomputed without shuffling or parsing."""
    plan = rows._jdf.queryExecution().analyzed().toString()
    return not re.search(rf"(?m)^[ :+-]*({_EXPENSIVE_OPERATORS})", plan)


def is_broadcastable(rows: DataFrame, n_broadcasts: int = 1) -> bool:
    """Return whether ``n_broadcasts`` copies of a materialized table fit the broadcast threshold.

    The row count is also checked, because duplicate rows compress to almost nothing.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        size_bytes * n_broadcasts <= threshold
        and rows.count() * n_broadcasts <= _MAX_BROADCAST_ROWS
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, or a sort-merge join hint otherwise.

    Either hint prevents the other side of the join from being broadcast. This matters after
    ``explode``, whose output Spark estimates to be no larger than its input.
    """
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` before a step that is far more expensive than its input size suggests.

    AQE coalesces partitions by byte size, leaving too few tasks for a step that multiplies rows.
    """
    return rows.repartition(get_task_count(rows), *keys)


def repartition_if_few_splits(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition input that is large enough to parallelize but has fewer splits than cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        _MIN_TASK_BYTES < estimate_input_bytes(rows) < n_cores * _SPLIT_BYTES
    )
    return rows.repartition(n_cores, *keys) if has_few_splits else rows
