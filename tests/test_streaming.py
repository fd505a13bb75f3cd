"""Tests for streaming jobs with late-arriving data and failures between writes."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.storage.tables import StoredTable
from linkloom.streaming import first_edits
from linkloom.streaming.articles import LinkDegrees, ProjectActivity, TrendingArticles
from linkloom.streaming.base import read_parquet_stream, replay_table
from linkloom.streaming.editors import EditSessions, HeavyEditorMonitor, EditorHistories
from linkloom.streaming.ingest import RevisionIngest, SitelinkUpserts
from tests.support import at, make_revision, rows

SECONDS_PER_DAY = 86_400


def timestamp_at(seconds):
    return at("2016-01-01", seconds)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a job over batches, fail it after the last batch's first write, then restart it."""

    def run(job, batches, schema=schemas.REVISIONS):
        input_dir = str(tmp_path / "inbox")
        original_write = StoredTable.write
        for batch in batches:
            create_local_df(spark, batch, schema).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)

        def write_then_fail(table, changes, version=None, **kwargs):
            result = original_write(table, changes, version, **kwargs)
            if version == len(batches) - 1:
                raise InterruptedError("stopped by the test")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.catch_up(
                    read_parquet_stream(spark, input_dir, schema, files_per_batch=1)
                )
        return rows(
            job.catch_up(
                read_parquet_stream(spark, input_dir, schema, files_per_batch=1)
            )
        )

    return run


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_delivers_every_row_once_in_several_batches(
    spark, folder, tmp_path, n_files
):
    batches, table_path = [], str(tmp_path / "table")
    spark.range(0, 90, numPartitions=n_files).write.parquet(table_path)
    writer = replay_table(spark, table_path, "id bigint").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(rows(batch_df)))
    writer.option("checkpointLocation", folder).start().awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(n,) for n in range(90)]


def test_redelivered_revisions_are_deduplicated(spark, folder, feed, tmp_path):
    anonymous = make_revision(None, 1)
    prior_year = make_revision(1, 1, -1)
    null_ts = make_revision(1, 1, ts=None)
    job = RevisionIngest(spark, folder)
    daily_counts = feed(
        job,
        [
            [anonymous, anonymous],
            [anonymous, prior_year, make_revision(None, 1, comment=""), null_ts],
        ],
    )
    assert daily_counts == [
        (timestamp_at(-1).date(), 1, 0, 0),
        (timestamp_at(0).date(), 2, 2, 0),
    ]
    assert rows(job.rejects.read()) == [(*null_ts, "no_time")]
    assert {path.name for path in tmp_path.glob("job/revisions/*/year=*")} == {
        "year=2015",
        "year=2016",
    }


def test_files_read_per_batch_stay_bounded_as_table_grows(spark, folder, monkeypatch):
    job = RevisionIngest(spark, folder)
    original_read = StoredTable.read
    file_counts = []
    job.revisions = replace(job.revisions, compact_after=3, bucket_bytes=500)

    def counting_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        file_counts.append(sum("/revisions/" in path for path in df.inputFiles()))
        return df

    monkeypatch.setattr(StoredTable, "read", counting_read)
    late_duplicate = make_revision(1, 1)
    for day in range(24):
        batch_df = create_local_df(
            spark,
            [make_revision(2, day, day * SECONDS_PER_DAY), late_duplicate],
            schemas.REVISIONS,
        )
        job.apply(batch_df, day)
    assert job.revisions.read().count() == 25
    *batch_file_counts, full_scan_file_count = file_counts
    assert max(batch_file_counts) <= 6 and full_scan_file_count > 15


def make_spaced_edits(spark, ids, editor, slot):
    """Build one qualifying revision per ID in ``ids``, with time slots four hours apart."""
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        f"1 + {editor} AS user_id",
        "'Editor' AS user_name",
        "xxhash64(id) AS page_id",
        "false AS minor",
        "100L AS bytes",
        f"timestamp_seconds(1500001200 + ({slot}) * 14400 + id % 600) AS ts",
    )


def make_stateful_job(spark, folder, name):
    """Return a job with keyed state and a function that builds one input row per ID."""
    if name == "degrees":
        pages_df = create_local_df(
            spark, [(n, 0, str(n), False) for n in range(2200)], schemas.PAGES
        )
        job = LinkDegrees(
            spark, folder, pages_df, create_local_df(spark, [], schemas.REDIRECTS)
        )
        columns = (
            "id AS src",
            "0 AS target_ns",
            "string(id) AS target_title",
            "0 AS src_ns",
        )
    elif name == "sitelinks":
        job = SitelinkUpserts(spark, folder)
        columns = "id AS line_id", "to_json(struct('Q' || id AS id)) AS line"
    else:
        job = {"histories": EditorHistories, "heavy": HeavyEditorMonitor}[name](
            spark, folder
        )
        return job, lambda ids: make_spaced_edits(spark, ids, editor="id", slot="id")
    return job, lambda ids: spark.range(
        ids.start, ids.stop, numPartitions=1
    ).selectExpr(*columns)


@pytest.mark.parametrize("name", ["histories", "heavy", "degrees", "sitelinks"])
def test_state_lookups_per_batch_are_independent_of_state_size(
    spark, folder, tmp_path, monkeypatch, name
):
    (job, make_batch), input_dir = make_stateful_job(spark, folder, name), str(
        tmp_path / "inbox"
    )
    for ids in range(200), range(200, 2000), range(2000, 2200):
        make_batch(ids).write.mode("append").parquet(input_dir)
    monkeypatch.delattr(StoredTable, "read")
    query = job.start(
        read_parquet_stream(spark, input_dir, job.schema, files_per_batch=1)
    )
    query.awaitTermination()
    first_batch_ops, _, last_batch_ops = (
        progress.stateOperators for progress in query.recentProgress
    )
    for first_op, last_op in zip(first_batch_ops, last_batch_ops, strict=True):
        assert (first_op.numRowsTotal, last_op.numRowsTotal) == (200, 2200)
        assert (
            last_op.customMetrics["rocksdbGetCount"]
            == first_op.customMetrics["rocksdbGetCount"]
        )
        assert last_op.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_session_rows_read_stay_bounded_as_state_grows(spark, tmp_path, monkeypatch):
    original_read, rows_read = StoredTable.read, {}

    def counting_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        rows_read[n_slots] += spark.read.parquet(*df.inputFiles()).count()
        return df

    monkeypatch.setattr(StoredTable, "read", counting_read)
    for n_slots in 8, 80:
        job, rows_read[n_slots] = EditSessions(spark, str(tmp_path / str(n_slots))), 0
        edits_df = job.prepare(
            make_spaced_edits(spark, range(300 * n_slots), "id % 300", "id div 300")
        )
        edits_df = edits_df.selectExpr("*", "unix_seconds(ts) div 3600 AS period")
        sessions_df = edits_df.selectExpr(
            "*", "ts first_ts", "ts last_ts", "1 n_revisions", "1 n_pages"
        )
        for table_name, seed_df in ("edits", edits_df), ("sessions", sessions_df):
            table = replace(getattr(job, table_name), bucket_bytes=3000)
            table.write(seed_df, 0), table.write(seed_df.limit(0), 1), table.compact()
        # All 300 editors continue their latest session, and one edit arrives very late.
        batch_df = make_spaced_edits(
            spark, range(301), "id % 300", f"if(id < 300, {n_slots - 1}, 2)"
        )
        job.apply(job.prepare(batch_df), 2)
    assert rows_read[80] < 2 * rows_read[8] and rows_read[80] < 2 * 300 * 80 / 8


def test_preaggregation_shrinks_hot_key_without_changing_results(monkeypatch):
    monkeypatch.setattr(first_edits, "_ROWS_HELD", 100)
    rng = np.random.default_rng(1)
    edits_pdf = pd.DataFrame(
        {column: rng.integers(0, 900, 6000) for column in ("page_id", "time")}
    )
    edits_pdf = edits_pdf.assign(
        user_id=rng.zipf(2.5, 6000), latest=edits_pdf["time"], n_new=1
    )
    chunks = (edits_pdf[start : start + 50] for start in range(0, len(edits_pdf), 50))
    aggregated_pdf = pd.concat(first_edits._preaggregate_edits(chunks, limit=5))

    def summarize_by_user(pdf):
        return {
            user_id: (
                list(group["page_id"].unique()[:5]),
                group["latest"].max(),
                group["n_new"].sum(),
            )
            for user_id, group in pdf.sort_values(["time", "page_id"]).groupby(
                "user_id"
            )
        }

    assert summarize_by_user(aggregated_pdf) == summarize_by_user(edits_pdf)
    assert (aggregated_pdf["user_id"] == 1).sum() < (
        edits_pdf["user_id"] == 1
    ).sum() / 100


def test_late_edits_reorder_histories_and_heavy_editors_stay_excluded(
    spark, folder, feed
):
    batches = [
        [
            make_revision(1, 10, 5),
            make_revision(1, 20, 6),
            make_revision(2, 1),
            make_revision(2, 2),
        ],
        [make_revision(2, 3)],
        [make_revision(1, 20, 1), make_revision(2, 1)],
    ]
    assert feed(EditorHistories(spark, folder, max_pages=2), batches) == [
        (1, [20, 10], timestamp_at(6))
    ]


def test_one_alert_per_heavy_editor(spark, folder, feed):
    batches = [
        [
            make_revision(1, 1, 10),
            make_revision(1, 2, 20),
            make_revision(2, 1),
            make_revision(3, 1),
        ],
        [make_revision(1, 3, 30), make_revision(1, 4, 40), make_revision(3, 1)],
        [
            make_revision(1, 4, 5),
            make_revision(1, 5, 50),
            make_revision(2, 2),
            make_revision(2, 3),
        ],
    ]
    job = HeavyEditorMonitor(spark, folder, max_pages=2)
    assert feed(job, batches) == [
        (1, 5, timestamp_at(20)),
        (2, 3, timestamp_at(0)),
        (3, 1, None),
    ]
    assert rows(job.alerts.read()) == [
        (1, 4, timestamp_at(30)),
        (2, 3, timestamp_at(0)),
    ]


def test_late_edit_merges_two_sessions(spark, folder, feed):
    batches = [
        [
            make_revision(1, 1, 0),
            make_revision(1, 1, 7200),
            make_revision(1, 1, 10_801),
            make_revision(2, 1, 100),
        ],
        [make_revision(1, 2, 3600), make_revision(1, 2, 3600), make_revision(2, 1, 50)],
    ]
    assert feed(EditSessions(spark, folder), batches) == [
        (1, timestamp_at(0), timestamp_at(7200), 4, 2),
        (1, timestamp_at(10_801), timestamp_at(10_801), 1, 1),
        (2, timestamp_at(50), timestamp_at(100), 2, 1),
    ]


def test_late_edits_update_trending_ranking(spark, folder, feed):
    batches = [
        [
            make_revision(1, 10),
            make_revision(1, 10, SECONDS_PER_DAY),
            make_revision(1, 20),
        ],
        [make_revision(2, 20, SECONDS_PER_DAY), make_revision(1, 10)],
    ]
    assert feed(TrendingArticles(spark, folder, days=2, top=1), batches) == [
        (timestamp_at(-SECONDS_PER_DAY).date(), 1, 10, 1),
        (timestamp_at(0).date(), 1, 20, 2),
        (timestamp_at(SECONDS_PER_DAY).date(), 1, 10, 1),
    ]


def test_project_editors_count_once_per_month(spark, folder, feed):
    labels_df = create_local_df(spark, [(1, "A"), (1, "B")], schemas.CATEGORY_LINKS)
    batches = [
        [make_revision(1, 1), make_revision(1, 9)],
        [make_revision(1, 1), make_revision(2, 1, SECONDS_PER_DAY)],
    ]
    month = timestamp_at(0).date()
    expected = [(month, "(none)", 1, 1), (month, "A", 3, 2), (month, "B", 3, 2)]
    assert feed(ProjectActivity(spark, folder, labels_df), batches) == expected


def test_degrees_accumulate_across_batches(spark, folder, feed):
    pages_df = create_local_df(
        spark, [(1, 0, "A", False), (2, 0, "B", False)], schemas.PAGES
    )
    job = LinkDegrees(
        spark, folder, pages_df, create_local_df(spark, [], schemas.REDIRECTS)
    )
    batches = [[(1, 0, "B", 0), (1, 0, "Missing", 0)], [(3, 0, "A", 0)]]
    degrees = feed(job, batches, schemas.PAGE_LINKS)
    assert degrees == [(1, 1, 1, True), (2, 1, 0, False), (3, 0, 1, False)]
    assert rows(job.edges.read()) == [(1, 2), (3, 1)]


def test_stale_entity_version_does_not_restore_deleted_sitelinks(spark, folder, feed):
    def make_entity_line(
        entity_id, revision_id, sitelinks='{"enwiki":{"title":"Old"}}'
    ):
        return (
            f'{{"id":"{entity_id}","lastrevid":{revision_id},"sitelinks":{sitelinks}}},'
        )

    # The truncated JSON line is synthetic test data.
    batches = [
        [(1, make_entity_line("Q1", 9, "{}")), (2, make_entity_line("Q2", 1))],
        [
            (3, make_entity_line("Q1", 8)),
            (4, make_entity_line("Q2", 1, '{"nlwiki":{"title":"New"}}')),
            (5, '{"id'),
        ],
    ]
    job = SitelinkUpserts(spark, folder)
    assert feed(job, batches, schemas.LINES) == [("Q2", "nlwiki", "New", 1)]
    assert rows(job.rejects.read()) == [("malformed_json", '{"id')]
