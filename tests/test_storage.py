"""Tests for stored tables, scratch tables and restartable stages."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from linkloom.core import scratch
from linkloom.core.frames import create_local_df
from linkloom.storage.stages import run_stage, run_versioned_stage
from linkloom.storage.tables import StoredTable
from tests.support import rows

SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, key=["key"])


def upsert(table, records, version=None):
    changes = create_local_df(table.spark, records, SCHEMA)
    return table.write(changes, version, delete=F.col("value").isNull())


def get_data_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_upserts_deletes_and_time_travel(table):
    assert rows(table.read()) == []
    upsert(table, [(1, "a"), (2, "b")])
    upsert(table, [(1, None), (2, "c"), (3, "d")])
    assert rows(table.read()) == [(2, "c"), (3, "d")]
    assert rows(table.read(before=1)) == [(1, "a"), (2, "b")]
    assert rows(table.read(matching=table.spark.range(3).toDF("key"))) == [(2, "c")]


def test_duplicate_version_is_skipped(table):
    upsert(table, [(1, "a")], version=5)
    assert (
        rows(upsert(table, [(1, "b")], version=5)) == rows(table.read()) == [(1, "a")]
    )


def test_stream_restarting_from_version_zero_raises(table):
    upsert(table, [(1, "a")], version=0)
    upsert(table, [(2, "b")], version=1)
    with pytest.raises(ValueError, match="past version 0"):
        upsert(table, [(3, "c")], version=0)


def test_write_without_success_marker_is_ignored(table):
    upsert(table, [(1, "a")])
    uncommitted_dir = get_data_dir(upsert(table, [(1, "b")]))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert rows(table.read()) == [(1, "a")]
    upsert(table, [(1, "c")], version=1)
    assert rows(table.read()) == [(1, "c")]
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        uncommitted_dir.name
    ]


def test_compaction_preserves_rows_and_bounds_read_amplification(table):
    table = replace(table, compact_after=2)
    for key in range(6):
        upsert(table, [(key, "new"), (key - 2, None)])
    assert rows(table.read()) == [(4, "new"), (5, "new")]
    assert rows(table.read(before=5)) == [(3, "new"), (4, "new")]
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3


def test_bucketed_compaction_preserves_updates_and_deletes(table):
    table, expected = replace(table, compact_after=2, bucket_bytes=1000), {}
    for version in range(10):
        changes = {key: f"v{version}" for key in range(version, 40, version + 2)} | {
            version: None
        }
        upsert(table, list(changes.items()))
        expected |= changes
    live_rows = sorted(row for row in expected.items() if row[1])
    assert rows(table.read()) == live_rows
    lookup_keys = create_local_df(table.spark, [(4,), (20,)], "key int")
    assert rows(table.read(matching=lookup_keys)) == [(20, expected[20])]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    data_dir = get_data_dir(scratch.materialize(spark.range(3)))
    assert data_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = scratch.LoopState(spark.range(4), total=F.sum("id"))
    initial_dir = get_data_dir(state.rows)
    state.advance(state.rows.selectExpr("id * 2 AS id"))
    assert state.measured == {"total": 12}
    assert not initial_dir.exists()


def test_task_retry_does_not_duplicate_rows_or_counts(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    flaky_df = spark.range(0, 100, numPartitions=2).mapInArrow(fail_once, "id bigint")
    table, n_rows = scratch.materialize_with_count(flaky_df)
    assert n_rows == 100 and rows(table) == [(n,) for n in range(100)]


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        temp_dir = get_data_dir(scratch.materialize(retained_df))
    assert not temp_dir.exists() and retained_df.count() == 3


def test_stage_reruns_after_failure_and_is_reused_after_success(spark, tmp_path):
    attempts = []

    def job(spark, output, limit):
        attempts.append(limit)
        Path(output).mkdir()
        Path(output, f"part-{len(attempts)}").touch()
        if len(attempts) == 1:
            raise InterruptedError

    output = str(tmp_path / "stage")
    with pytest.raises(InterruptedError):
        run_stage(spark, job, output, limit=5)
    run_stage(spark, job, output, limit=5)
    run_stage(spark, job, output, limit=5)
    assert attempts == [5, 5]
    assert [part.name for part in Path(output).glob("part-*")] == ["part-2"]
    assert list(tmp_path.glob("_unfinished-stage-*/part-1"))
    with pytest.raises(FileExistsError, match="other inputs or options"):
        run_stage(spark, job, output, limit=6)


def test_stage_is_invalidated_when_input_files_change(spark, tmp_path):
    def job(spark, output, source):
        Path(output).mkdir(parents=True)

    inputs = {"source": f"{tmp_path}/*.xml"}
    versions = []
    for name, text in ("a", "1"), ("b", "2"), ("b", "22"):
        (tmp_path / f"{name}.xml").write_text(text)
        versions += [
            run_versioned_stage(spark, job, f"{tmp_path}/out", inputs) for _ in range(2)
        ]
    assert versions[::2] == versions[1::2] and len(set(versions)) == 3
    with pytest.raises(FileExistsError, match="other inputs or options"):
        run_stage(spark, job, versions[0], inputs)
