"""Skew-aware top-k and row numbering that avoid sorting a very large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.core.partitions import get_task_count
from linkloom.core.scratch import materialize
from linkloom.core.skew import HotKeys, materialize_if_expensive

# Sorting and numbering rows costs far more than joining them, and a broadcast cannot avoid the
# shuffle. The input size threshold for hot key detection is therefore lowered by this factor.
_WINDOW_COST = 32


def top_k_per_group(
    df: DataFrame, key: Column | str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``pos``.

    Each partition is limited to ``k`` rows per group before the groups are merged. Spark does
    this automatically up to ``windowGroupLimitThreshold``; for larger ``k`` it is done explicitly.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        pos = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("pos", pos).filter(F.col("pos") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df.withColumn("_part", F.spark_partition_id()), key, "_part")
    return take_top_k(df, key).drop("_part")


def top_k_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``order_by`` values, with a 1-based rank in ``pos``."""
    entry = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    top_k_df = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_k_df.select(F.posexplode("best.row")).selectExpr(
        "pos + 1 AS pos", "col.*"
    )


def add_row_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    previous: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Number the rows of each non-null ``key`` by ascending ``order_by``, which must have no ties.

    Adds a 1-based ``pos`` and ``group_size``. If ``previous`` names a column, its lagged value is
    added as ``previous``. If ``weight`` names a column, its cumulative sum over the preceding rows
    is added as ``weight_before`` and its group total as ``group_weight``.

    Hot keys are range-partitioned into slices that are numbered in parallel. Per-slice aggregates
    then provide the offsets and lagged value for each slice.
    """
    df = materialize_if_expensive(df, _WINDOW_COST)
    prepared_df = df.withColumns(
        {
            "_weight": F.col(weight) if weight else F.lit(1),
            "_carried": F.col(previous) if previous else F.lit(0),
        }
    )
    hot_keys = HotKeys(df, key, _WINDOW_COST)
    if hot_keys.salts:
        numbered_df = _add_row_numbers_by_window(
            prepared_df.filter(~hot_keys.is_hot()), [key], order_by
        ).unionByName(
            _add_row_numbers_by_slice(
                prepared_df.filter(hot_keys.is_hot()), key, order_by
            )
        )
    else:
        numbered_df = _add_row_numbers_by_window(prepared_df, [key], order_by)
    added_cols = ["pos", "group_size"]
    added_cols += ["previous"] if previous else []
    added_cols += ["weight_before", "group_weight"] if weight else []
    return numbered_df.select(*df.columns, *added_cols)


def _add_row_numbers_by_window(
    df: DataFrame, partition_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "pos": F.row_number().over(window).cast("long"),
            "group_size": F.count("*").over(group_window),
            "previous": F.lag("_carried").over(window),
            "weight_before": F.sum("_weight").over(cumulative_window)
            - F.col("_weight"),
            "group_weight": F.sum("_weight").over(group_window),
        }
    )


def _add_row_numbers_by_slice(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned_df = df.repartitionByRange(get_task_count(df), key, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_stats = sliced_df.groupBy(key, "_slice").agg(
        F.count("*").alias("size"),
        F.sum("_weight").alias("weight"),
        F.max_by("_carried", F.struct(*order_by)).alias("last"),
    )
    slice_window = Window.partitionBy(key).orderBy("_slice")
    group_window = Window.partitionBy(key)
    slice_offsets = slice_stats.select(
        key,
        "_slice",
        (F.sum("size").over(slice_window) - F.col("size")).alias("_rows_before"),
        (F.sum("weight").over(slice_window) - F.col("weight")).alias("_weight_before"),
        F.lag("last").over(slice_window).alias("_last_before"),
        F.sum("size").over(group_window).alias("group_size"),
        F.sum("weight").over(group_window).alias("group_weight"),
    )
    numbered_df = _add_row_numbers_by_window(sliced_df, [key, "_slice"], order_by).drop(
        "group_size", "group_weight"
    )
    return numbered_df.join(slice_offsets, [key, "_slice"]).select(
        *df.columns,
        F.expr("pos + _rows_before AS pos"),
        "group_size",
        F.expr("if(pos = 1, _last_before, previous) AS previous"),
        F.expr("weight_before + _weight_before AS weight_before"),
        "group_weight",
    )
