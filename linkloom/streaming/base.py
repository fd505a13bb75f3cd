"""Base class and source helpers for streaming jobs.

Wiki data can arrive years late and must still be processed, so jobs use no watermarks and never
evict state. Instead, they keep the data read per batch from growing with the total state size:

* State keyed by editor, vertex or entity lives in Spark's disk-backed state store, where a batch
  looks up only its own keys. These jobs write to their stored tables without reading them back.
* State queried by time lives in the stored tables themselves. A batch reads only the buckets for
  the affected hours or days, from the snapshot preceding that batch.

Writes use the batch ID as the table version, which makes them idempotent. If a job stops between
two writes, the retried batch computes the same rows, skips the committed write and runs the other.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkloom.core import files
from linkloom.core.scratch import materialize, new_scratch_path, temporary_tables
from linkloom.core.session import default_settings
from linkloom.storage.tables import StoredTable

_MIN_ROWS_PER_FILE = 25_000
# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    Restarting the job with the same folder resumes from the checkpoint.
    """

    # Schema of the input stream.
    schema: ClassVar[str]
    # Whether ``prepare`` uses the state store and therefore emits the rows updated by each batch.
    is_stateful: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. Safe to call while the job is running."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. Without a ``trigger``, it processes all available data and stops."""

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                # Materialize stateful batches so state is committed even if the writes are skipped.
                self.apply(materialize(batch) if self.is_stateful else batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(apply_batch)
        )
        writer = writer.option(
            "checkpointLocation", files.join_path(self.folder, "checkpoint")
        )
        with default_settings(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, **options) -> StoredTable:
        """Return the stored table ``name`` under the job's folder."""
        return StoredTable(
            self.spark, files.join_path(self.folder, name), schema, **options
        )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``n_batches`` micro-batches for a backfill.

    Micro-batches consist of whole files, so a table with too few files is first copied to a
    scratch folder as smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = new_scratch_path(spark, "inbox")
        rows_per_batch = math.ceil(df.count() / n_batches)
        n_tasks = min(
            rows_per_batch // _MIN_ROWS_PER_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / n_tasks)
        ).parquet(path)
        n_files = len(files.glob_in_folder(spark, path, "*.parquet"))
    return read_parquet_stream(spark, path, schema, math.ceil(n_files / n_batches))
