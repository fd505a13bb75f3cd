"""Helpers for loading job inputs and quarantining rejected records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from linkloom.core import files
from linkloom.core.session import run_concurrently
from linkloom.sources.lines import ParseResult

log = logging.getLogger(__name__)

REJECTS_FOLDER = "_rejects"


class JobInputs:
    """A job's named inputs, parsed concurrently and exactly once."""

    def __init__(self, **inputs: ParseResult):
        self._spark = next(iter(inputs.values())).records.sparkSession
        staged = run_concurrently(
            self._spark, [parsed.staged for parsed in inputs.values()]
        )
        self.parsed = dict(zip(inputs, staged))
        for name, parsed in self.parsed.items():
            _log_rejects(name, parsed)

    def __getitem__(self, name: str) -> DataFrame:
        return self.parsed[name].rows

    def quarantine(self, output_dir: str) -> None:
        """Write each input's rejected records under ``output_dir``, once the output is complete."""
        write_tasks = [
            partial(
                parsed.quarantine, files.join_path(output_dir, REJECTS_FOLDER, name)
            )
            for name, parsed in self.parsed.items()
        ]
        run_concurrently(self._spark, write_tasks)


def load_input(name: str, parsed: ParseResult, rejects_path: str | None) -> DataFrame:
    """Return the valid rows of a job's single input.

    Rejected records are counted, and written to ``rejects_path`` if given.
    """
    _require_new_rejects_path(parsed, rejects_path)
    staged = JobInputs(**{name: parsed}).parsed[name]
    if rejects_path is not None:
        staged.quarantine(rejects_path)
    return staged.rows


def summarize_input(
    name: str,
    parsed: ParseResult,
    agg_fn: Callable[[DataFrame], DataFrame],
    rejects_path: str | None,
) -> DataFrame:
    """Like ``agg_fn(load_input(...))``, but skips staging for a single-pass aggregation."""
    _require_new_rejects_path(parsed, rejects_path)
    summary_df, parsed_with_counts = parsed.summarized(agg_fn)
    _log_rejects(name, parsed_with_counts)
    if rejects_path is not None:
        parsed_with_counts.quarantine(rejects_path)
    return summary_df


def _require_new_rejects_path(parsed: ParseResult, rejects_path: str | None) -> None:
    if rejects_path is not None:
        files.require_new_outputs(parsed.records.sparkSession, rejects=rejects_path)


def _log_rejects(name: str, parsed: ParseResult) -> None:
    if parsed.n_rejected:
        log.warning("%s: %d malformed records set aside", name, parsed.n_rejected)
