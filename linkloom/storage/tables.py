"""Versioned Parquet tables with atomic commits for incremental and streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.core import files
from linkloom.core.frames import create_local_df
from linkloom.core.partitions import estimate_input_bytes
from linkloom.core.skew import materialize_if_expensive, skew_join

_FULL = "full"
_CHANGES = "changes"
_MERGED = "merged"
_MAX_BUCKETS = 1 << 14


class _Commit(NamedTuple):
    """A completed write that covers versions ``since`` through ``version``, inclusive."""

    version: int
    kind: str
    folder: str
    since: int
    n_buckets: int

    @classmethod
    def at(cls, folder: str) -> _Commit:
        version, kind, _, *merge_info = folder.rpartition("=")[2].split("-")
        since, n_buckets = merge_info or (0 if kind == _FULL else version, 1)
        return cls(int(version), kind, folder, int(since), int(n_buckets))


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as one Parquet subfolder per commit.

    A commit becomes visible once Spark writes its success marker, so an interrupted write leaves
    the previous version intact. Rewriting the latest version is a no-op, which makes batch retries
    idempotent. Each commit contains only changed rows; if the table has a ``key``, readers get the
    latest row per key. Files are never deleted: see :meth:`obsolete_folders`.

    When there are more than ``compact_after`` active commits, the newer ones are compacted into
    one. The output is split into buckets of about ``bucket_bytes`` by a hash of ``bucket_by``, a
    SQL expression that defaults to the first column. Lookups scan only the matching buckets,
    regardless of the age of the rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_after: int = 8
    bucket_by: str | None = None
    bucket_bytes: int = 32 << 20

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        return max((commit.version + 1 for commit in self._commits()), default=0)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``where`` is a filter predicate and ``matching`` is a DataFrame of lookup values to
        semi-join on. Both are applied before deduplication by key, so in a keyed table they must
        not match an old row while excluding its replacement. ``matching`` must include the
        table's bucketing columns.
        """
        commits = self._commits(before)
        df = self._scan(commits, matching)
        if where is not None:
            df = df.filter(where)
        if matching is not None and commits:
            df = skew_join(df, matching, matching.columns, "left_semi")
        return self._live(self._newest(df) if len(commits) > 1 else df)

    def write(
        self, df: DataFrame, version: int | None = None, delete: Column | None = None
    ) -> DataFrame:
        """Append rows, or upsert them if the table has a key, and return them as stored.

        Rows matching ``delete`` are written as tombstones that delete their key.
        """
        if len(commits := self._commits(version)) > self.compact_after:
            self._merge(_select_commits_to_compact(commits))
        return self._live(self._scan([self._commit(df, _CHANGES, version, delete)]))

    def add_new(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Insert and return the distinct rows not yet stored. ``df`` must not contain nulls."""
        df = materialize_if_expensive(df.distinct())
        existing_df = self.read(before=version, matching=df)
        return self.write(df.join(existing_df, df.columns, "left_anti"), version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        self._commit(df, _FULL, version)

    def compact(self, before: int | None = None) -> None:
        """Compact the current snapshot, or the one preceding ``before``, into a single commit."""
        if len(commits := self._commits(before)) > 1:
            self._merge(commits)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted subfolders for a retention job to delete.

        Delete them only while no writer is running. The previous version is retained because a
        retried batch reads it.
        """
        latest_version = self.next_version() - 1
        retained = self._commits(before=latest_version)
        retained += [
            commit for commit in self._finished() if commit.version == latest_version
        ]
        folders = files.glob_in_folder(self.spark, self.path, "commit=*")
        return sorted(set(folders) - {commit.folder for commit in retained})

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _finished(self) -> list[_Commit]:
        """List completed commits by version, each write before compactions at the same version."""
        markers = files.glob_in_folder(self.spark, self.path, "commit=*/_SUCCESS")
        commits = (_Commit.at(marker.rpartition("/")[0]) for marker in markers)
        return sorted(commits, key=lambda commit: (commit.version, -commit.since))

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List completed commits that have not been superseded, oldest first."""
        commits: list[_Commit] = []
        for commit in self._finished():
            if before is None or commit.version < before:
                commits = [
                    older for older in commits if older.version < commit.since
                ] + [commit]
        return commits

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        delete: Column | None = None,
    ) -> _Commit:
        next_version = self.next_version()
        if version is None or version >= next_version:
            is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
            folder = self._new_folder(
                next_version if version is None else version, kind
            )
            return self._store(
                df.withColumn("_deleted", is_deleted), _Commit.at(folder)
            )
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is past version {version}; was its checkpoint lost?"
            )
        return next(commit for commit in self._finished() if commit.version == version)

    def _merge(self, commits: Sequence[_Commit]) -> None:
        df, since = self._scan(commits), commits[0].since
        n_buckets = min(
            1 << (estimate_input_bytes(df) // self.bucket_bytes).bit_length(),
            _MAX_BUCKETS,
        )
        folder = f"{self._new_folder(commits[-1].version, _MERGED)}-{since}-{n_buckets}"
        df = self._newest(df)
        if not self._commits(before=since):
            df = df.filter("NOT _deleted")
        self._store(df, _Commit.at(folder))

    def _new_folder(self, version: int, kind: str) -> str:
        return files.join_path(
            self.path, f"commit={version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        )

    def _store(self, df: DataFrame, commit: _Commit) -> _Commit:
        columns = [F.col(field.name).cast(field.dataType) for field in self._fields]
        df = df.select(*columns, "_deleted")
        partition_cols = list(self.partition_by)
        if commit.n_buckets > 1:
            df = df.withColumn("_bucket", self._bucket(commit.n_buckets))
            partition_cols.insert(0, "_bucket")
        if commit.kind == _MERGED:
            df = df.hint("rebalance", *partition_cols)
        writer = df.write.option(files.SUCCESS_MARKER_OPTION, "true")
        writer.partitionBy(*partition_cols).parquet(commit.folder)
        return commit

    def _bucket(self, n_buckets: int) -> Column:
        # Cast to string so that equal values of different types get the same hash.
        bucket_key = F.expr(self.bucket_by or self._fields.names[0]).cast("string")
        return F.pmod(F.xxhash64(bucket_key), F.lit(n_buckets))

    def _scan(
        self, commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        unbucketed_paths = [
            commit.folder for commit in commits if commit.n_buckets == 1
        ]
        bucketed_commits = [commit for commit in commits if commit.n_buckets > 1]
        schema = f"{self.schema}, _deleted boolean, commit string"
        empty_df = create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        path_groups = filter(
            None, [unbucketed_paths, self._touched_buckets(bucketed_commits, matching)]
        )
        scans = [
            reader.parquet(*paths).select(empty_df.columns) for paths in path_groups
        ]
        return reduce(DataFrame.union, scans or [empty_df])

    def _touched_buckets(
        self, commits: list[_Commit], matching: DataFrame | None
    ) -> list[str]:
        if matching is None or not commits:
            return [commit.folder for commit in commits]
        # Bucket counts are powers of two, so IDs for the largest count map to the others by modulo.
        bucket_col = self._bucket(max(commit.n_buckets for commit in commits))
        bucket_ids = [
            bucket for (bucket,) in matching.select(bucket_col).distinct().collect()
        ]
        folders = []
        for commit in commits:
            target_ids = {str(bucket % commit.n_buckets) for bucket in bucket_ids}
            bucket_paths = files.glob_in_folder(self.spark, commit.folder, "_bucket=*")
            folders += [
                path for path in bucket_paths if path.rpartition("=")[2] in target_ids
            ]
        return folders

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        latest_first = Window.partitionBy(*self.key).orderBy(F.desc("commit"))
        return df.withColumn("_age", F.row_number().over(latest_first)).filter(
            "_age = 1"
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").select(self._fields.names)


def _select_commits_to_compact(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    """Select commits starting at the first that spans no more versions than all later ones combined.

    Each compaction then roughly doubles the span of the commit containing a row, which keeps write
    amplification low.
    """
    for index, commit in enumerate(commits):
        if commit.version - commit.since < commits[-1].version - commit.version:
            return commits[index:]
    return commits[-2:]
