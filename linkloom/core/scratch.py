"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or that feed the next iteration of a loop, are written as
Parquet under ``spark.checkpoint.dir``. This truncates their lineage and tolerates executor loss.
It also gives the optimizer accurate size statistics, so a join side is broadcast only when it is
known to be small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_NAME = f"linkloom-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Point Spark's built-in checkpointing at the shared directory, unless already configured."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    run_dir = files.join_path(get_checkpoint_dir(spark), _RUN_NAME)
    _run_folders.add(run_dir)
    return files.join_path(run_dir, f"{label}-{uuid.uuid4().hex[:12]}")


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directories, invalidating any DataFrames that read from them."""
    while _run_folders:
        _delete_path(spark, _run_folders.pop())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            _delete_path(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"), {})[0]


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"), measures)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n=F.count("*"))
    return materialized_df, metrics["n"]


def materialize_result(
    transform: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Materialize ``transform(rows, *args)`` and delete its intermediate tables."""
    spark = rows.sparkSession
    outer_context = copy_context()
    with temporary_tables(spark):
        return outer_context.run(materialize, transform(rows, *args))


class LoopState:
    """Materialized state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self, rows: DataFrame, **measures: Column):
        self._measures = measures
        self._path: str | None = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Materialize ``rows`` as the new state, collect its metrics and delete the old state."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, new_scratch_path(spark, "state")
        self.rows, self.measured = _write(rows, self._path, self._measures)
        if previous_path:
            _delete_path(spark, previous_path)


def _write(
    rows: DataFrame, path: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if (created_paths := _temporary_paths.get()) is not None:
        created_paths.append(path)
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    rows.write.option(files.SUCCESS_MARKER_OPTION, "false").parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if measures else {}


def _delete_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, own_path)
    fs.delete(hadoop_path, True)
