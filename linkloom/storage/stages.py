"""Restartable stages for long-running jobs. Completed stages are skipped on a rerun."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from linkloom.core import files

log = logging.getLogger(__name__)

_MARKER = "_FINISHED-"

Inputs = Mapping[str, str | DataFrame]


def run_stage(
    spark: SparkSession,
    job: Callable,
    output: str,
    inputs: Inputs | None = None,
    **options,
) -> None:
    """Call ``job(spark, output=output, **inputs, **options)`` unless an earlier run completed it.

    A marker file written after the job records a digest of its inputs and options. Existing output
    with a different digest raises ``FileExistsError`` instead of being reused. Partial output from
    an interrupted run is moved to a sibling folder prefixed with ``_unfinished-``, which Spark's
    readers skip.
    """
    inputs = inputs or {}
    _run_and_mark_finished(
        spark,
        job,
        output,
        _compute_digest(spark, inputs, options),
        {**inputs, **options},
    )


def run_versioned_stage(
    spark: SparkSession, job: Callable, folder: str, inputs: Inputs, **options
) -> str:
    """Like :func:`run_stage`, but write to a subfolder named by the digest and return its path."""
    digest = _compute_digest(spark, inputs, options)
    _run_and_mark_finished(
        spark, job, files.join_path(folder, digest), digest, {**inputs, **options}
    )
    return files.join_path(folder, digest)


def _compute_digest(spark: SparkSession, inputs: Inputs, options: Mapping) -> str:
    """Hash the options and inputs: files by name, size and mtime, DataFrames by a row checksum."""
    fingerprints = {
        name: (
            source.selectExpr(
                "count(*)", "sum(cast(xxhash64(*) AS decimal(28)))"
            ).first()
            if isinstance(source, DataFrame)
            else files.list_file_statuses(spark, source)
        )
        for name, source in inputs.items()
    }
    payload = json.dumps([fingerprints, options], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def _run_and_mark_finished(
    spark: SparkSession, job: Callable, output: str, digest: str, job_kwargs: Mapping
) -> None:
    marker = files.join_path(output, _MARKER + digest)
    if files.exists(spark, marker):
        log.info("reusing finished stage %s", output)
        return
    if files.glob_in_folder(spark, output, _MARKER + "*"):
        raise FileExistsError(f"{output} was finished with other inputs or options")
    if files.exists(spark, output):
        parent, slash, name = output.rstrip("/").rpartition("/")
        backup_path = f"{parent}{slash}_unfinished-{name}-{uuid.uuid4().hex[:8]}"
        log.warning(
            "redoing unfinished stage %s; its files are kept in %s", output, backup_path
        )
        files.rename(spark, output, backup_path)
    job(spark, output=output, **job_kwargs)
    files.touch(spark, marker)
