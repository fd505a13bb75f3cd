"""Jobs that extract revisions from XML history dumps and aggregate them into editor histories."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.jobs.intake import JobInputs, summarize_input
from linkloom.operators import editors
from linkloom.operators.editors import MAX_PAGES, MAX_REPEATS, MIN_BYTES, MIN_DATE
from linkloom.sources.histories import read_histories
from linkloom.sources.history_xml import read_revision_xml
from linkloom.sources.lines import Source
from linkloom.sources.revision_tsv import read_revision_tsv
from linkloom.storage.sinks import write_histories, write_revision_tsv
from linkloom.storage.stages import run_stage

log = logging.getLogger(__name__)

# Default revision date and size thresholds when building a dataset from dumps.
DATASET_MIN_DATE = "2015-01-01"
DATASET_MIN_BYTES = 100


class Histories(NamedTuple):
    """``(user_id, page_ids)`` output, with counts of qualifying revisions and dropped bots."""

    histories: DataFrame
    n_revisions: int
    n_heavy_editors: int


def extract_revisions(spark: SparkSession, *, source: Source, output: str) -> DataFrame:
    """Flatten XML history dumps into one line per article edit."""
    files.require_inputs(spark, source=source)
    files.require_new_outputs(spark, output=output)
    inputs = JobInputs(history=read_revision_xml(spark, source))
    log.info("%d revisions written", write_revision_tsv(inputs["history"], output))
    inputs.quarantine(output)
    return inputs["history"]


def build_histories(
    spark: SparkSession,
    *,
    revisions: Source,
    output: str,
    min_date: str | date = MIN_DATE,
    min_bytes: int = MIN_BYTES,
    minor: bool | None = False,
    unique: bool = False,
    max_editions: int = MAX_PAGES,
) -> Histories:
    """Write one JSON line per editor, listing their articles in order of first edit.

    Excludes anonymous users, bots identified by name and editors of more than ``max_editions``
    articles. ``unique`` also excludes editors with many repeat edits or whose title count differs
    from their page count.
    """
    files.require_inputs(spark, revisions=revisions)
    files.require_new_outputs(spark, output=output)
    predicate = editors.passes_revision_rules(min_date, min_bytes, minor)
    columns = ["user_id", "page_id", "ts", *(["page_title"] if unique else [])]
    inputs = JobInputs(
        revisions=read_revision_tsv(spark, revisions).narrowed(predicate, columns)
    )

    editor_pages = editors.EditorPages(inputs["revisions"])
    totals_df = editor_pages.activity().agg(
        F.coalesce(F.sum("n_revisions"), F.lit(0)),
        F.count_if(F.col("n_pages") > max_editions),
    )
    n_revisions, n_heavy_editors = totals_df.first()
    log.info(
        "%d revisions qualify; %d heavy editors dropped", n_revisions, n_heavy_editors
    )
    histories_df = editor_pages.histories(max_editions, MAX_REPEATS if unique else None)
    log.info("%d histories written", write_histories(histories_df, output))
    inputs.quarantine(output)
    return Histories(
        _read_written_histories(spark, output), n_revisions, n_heavy_editors
    )


def editor_statistics(
    spark: SparkSession,
    *,
    revisions: Source,
    min_date: str | date = MIN_DATE,
    min_bytes: int = MIN_BYTES,
    minor: bool | None = False,
    rejects: str | None = None,
) -> DataFrame:
    """Return a histogram of editors by number of articles edited, to help choose thresholds."""
    files.require_inputs(spark, revisions=revisions)
    predicate = editors.passes_revision_rules(min_date, min_bytes, minor)
    parsed = read_revision_tsv(spark, revisions).narrowed(
        predicate, ["user_id", "page_id", "ts"]
    )
    return summarize_input(
        "revisions", parsed, editors.editor_activity_histogram, rejects
    )


def histories_from_xml(
    spark: SparkSession,
    *,
    source: Source,
    output: str,
    min_date: str | date = DATASET_MIN_DATE,
    min_bytes: int = DATASET_MIN_BYTES,
) -> DataFrame:
    """Write ``revisions`` and then ``histories`` under ``output``. Reruns skip completed stages."""
    files.require_inputs(spark, source=source)
    revisions_dir = files.join_path(output, "revisions")
    histories_dir = files.join_path(output, "histories")
    thresholds = {"min_date": min_date, "min_bytes": min_bytes}
    run_stage(spark, extract_revisions, revisions_dir, {"source": source})
    run_stage(
        spark,
        build_histories,
        histories_dir,
        {"revisions": revisions_dir},
        **thresholds,
    )
    return _read_written_histories(spark, histories_dir)


def _read_written_histories(spark: SparkSession, output: str) -> DataFrame:
    return read_histories(spark, output).rows.drop("line_id")
