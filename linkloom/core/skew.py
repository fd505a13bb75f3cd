"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Hot keys are common in wiki data: heavily linked titles, bots that edit every page, the giant
component. Aggregations handle them through partial aggregation before the shuffle, but a shuffle
join sends all rows of a key to one task, and adaptive execution only splits some plan shapes.

For large inputs, these joins first check the size of the lookup side. If it can be broadcast, the
large side is not shuffled at all. Otherwise, hot keys are detected and only those are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.core import partitions
from linkloom.core.frames import create_local_df
from linkloom.core.scratch import materialize
from linkloom.functions.draws import DEFAULT_SEED

# Broadcasts go through the driver, so loops split the broadcast limit across this many iterations.
LOOP_PASSES = 16

_SAMPLE_BYTES_PER_TASK = 1 << 20
_MIN_SAMPLE = 0.001
# Minimum input per task in a loop, since every task adds driver overhead on every iteration.
_LOOP_TASK_BYTES = 8 << 20
# Salts are hash-partitioned, so an even distribution needs several small salt buckets per task.
_SALTS_PER_SHARE = 4
_SALT = "_salt"


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    passes: int = 1,
) -> DataFrame:
    """Equivalent to ``rows.join(lookup, keys, how)``, but handles skewed keys in ``rows``.

    When joining in a loop, set ``passes`` to the approximate number of iterations.
    """
    if partitions.is_large(rows, passes):
        lookup = _ensure_materialized(lookup)
        if partitions.is_broadcastable(lookup, passes):
            return rows.join(F.broadcast(lookup), keys, how)
        rows = _ensure_materialized(rows)
    return HotKeys(rows, keys, passes).salted_join(rows, lookup, how)


def materialize_if_expensive(rows: DataFrame, cost: int = 1) -> DataFrame:
    """Materialize ``rows`` for reuse, unless it is cheap to recompute."""
    return _ensure_materialized(rows) if partitions.is_large(rows, cost) else rows


class HotKeys:
    """Detects and salts values of ``keys`` that exceed one task's fair share of ``rows``.

    There are always fewer hot keys than tasks, which bounds the data collected and broadcast. They
    are estimated from a sample on first use. The estimate affects only partitioning, never results,
    so one instance can be reused for any table with a similar key distribution.
    """

    def __init__(self, rows: DataFrame, keys: str | Sequence[str], cost: int = 1):
        self._rows = rows
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.can_occur = partitions.is_large(rows, cost)

    @cached_property
    def salts(self) -> dict[int, int]:
        """Mapping from each hot key's hash to its number of salt buckets."""
        if not self.can_occur:
            return {}
        tasks = partitions.get_task_count(self._rows)
        fraction = (
            tasks * _SAMPLE_BYTES_PER_TASK / partitions.estimate_input_bytes(self._rows)
        )
        hashes_df = self._rows.select(self._hash().alias("key"))
        sample_df = hashes_df.sample(min(1.0, max(_MIN_SAMPLE, fraction)), DEFAULT_SEED)
        top_keys_df = (
            sample_df.rollup("key").count().orderBy(F.desc("count")).limit(tasks + 1)
        )
        counts = dict(top_keys_df.collect())
        fair_share = counts.pop(None, 0) / tasks
        skew_ratios = {
            key: n / fair_share for key, n in counts.items() if n > fair_share
        }
        return {
            key: math.ceil(ratio * _SALTS_PER_SHARE)
            for key, ratio in skew_ratios.items()
        }

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._hash().isin(list(self.salts))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if ``lookup`` is small enough, otherwise a salted join."""
        if self.can_occur:
            lookup = _ensure_materialized(lookup)
            if partitions.is_broadcastable(lookup):
                return rows.join(F.broadcast(lookup), self.keys, how)
        return self.salted_join(rows, lookup, how)

    def salted_join(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt hot keys and replicate their lookup rows. Small inputs use a regular join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if not self.can_occur:
            return rows.join(lookup, self.keys, how)
        return self.merge(self.scattered(rows), lookup, how)

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, plus the salt column if there are hot keys."""
        return [*self.keys, _SALT] if self.salts else self.keys

    def scattered(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        # Hashing the partition id spreads out duplicate rows and, unlike a random number, stays
        # deterministic across task retries.
        scalar_cols = [f"`{name}`" for name, dtype in rows.dtypes if "<" not in dtype]
        hash_expr = f"xxhash64({', '.join(['spark_partition_id()', *scalar_cols])})"
        return self._salted(rows, f"int(pmod({hash_expr}, _salts))")

    def merge(
        self,
        salted_df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Sort-merge join ``salted_df`` to ``lookup``, replicating lookup rows once per salt.

        If ``salted_df`` is already partitioned, pass its partition count as ``tasks`` to
        co-partition the lookup.
        """
        replicated_df = self._salted(lookup, "explode(sequence(0, _salts - 1))")
        if tasks:
            replicated_df = replicated_df.repartition(tasks, *self.salted_keys)
        return salted_df.join(replicated_df.hint("merge"), self.salted_keys, how).drop(
            _SALT
        )

    def _hash(self) -> Column:
        # Cast first, since equal keys of different types would hash differently.
        dtypes = dict(self._rows.dtypes)
        return F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in self.keys))

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if not self.salts:
            return rows
        hot_df = create_local_df(
            rows.sparkSession, list(self.salts.items()), "_hot long, _salts int"
        )
        return (
            rows.join(F.broadcast(hot_df), self._hash() == F.col("_hot"), "left")
            .fillna({"_salts": 1})
            .select(*rows.columns, F.expr(salt_expr).alias(_SALT))
        )


class RepeatedJoin(AbstractContextManager):
    """Joins a materialized table, such as a graph's edges, to a new lookup on every iteration.

    A large table is salted, repartitioned and sorted once, then cached until the context exits, so
    each iteration only shuffles the lookup. Partitions lost with an executor are recomputed from
    the materialized table.
    """

    def __init__(self, rows: DataFrame, keys: str | Sequence[str]):
        self._rows = rows
        self._hot = HotKeys(rows, keys, LOOP_PASSES)
        self._arranged: DataFrame | None = None

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with ``lookup``, broadcasting it if it is small enough."""
        if not self._hot.can_occur:
            return self._rows.join(lookup, self._hot.keys)
        lookup = _ensure_materialized(lookup)
        if partitions.is_broadcastable(lookup, LOOP_PASSES):
            return self._rows.join(F.broadcast(lookup), self._hot.keys)
        return self.join_in_place(lookup)

    def join_in_place(self, lookup: DataFrame) -> DataFrame:
        """Inner join without checking the lookup's size, so several joins can run as one query."""
        hot_keys = self._hot
        if not hot_keys.can_occur:
            return self._rows.join(lookup.hint("shuffle_hash"), hot_keys.keys)
        cores = self._rows.sparkSession.sparkContext.defaultParallelism
        tasks_by_size = partitions.estimate_input_bytes(self._rows) // _LOOP_TASK_BYTES
        tasks = min(partitions.get_task_count(self._rows), max(cores, tasks_by_size))
        if self._arranged is None:
            shuffled_df = hot_keys.scattered(self._rows).repartition(
                tasks, *hot_keys.salted_keys
            )
            self._arranged = shuffled_df.sortWithinPartitions(
                *hot_keys.salted_keys
            ).persist()
        return hot_keys.merge(self._arranged, lookup, tasks=tasks)

    def __exit__(self, *exc_info) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()


def _ensure_materialized(rows: DataFrame) -> DataFrame:
    return rows if partitions.is_plain_scan(rows) else materialize(rows)
