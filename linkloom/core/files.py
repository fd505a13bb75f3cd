"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Writer option that controls whether a successful write creates a ``_SUCCESS`` file.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_statuses(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of data files under a path or glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or [])
    file_statuses = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                child for child in children if child.getPath().getName()[0] not in "_."
            ]
        else:
            file_path = status.getPath().toString()
            file_statuses.append(
                (file_path, status.getLen(), status.getModificationTime())
            )
    return sorted(file_statuses)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_in_folder(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    return expand_glob(spark, join_path(escape_glob(folder), pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def require_inputs(spark: SparkSession, **patterns: str | DataFrame | None) -> None:
    """Validate that each input is a DataFrame, an existing path or a glob with matches."""
    for name, pattern in patterns.items():
        if isinstance(pattern, DataFrame):
            continue
        if not pattern:
            raise ValueError(f"{name} is required")
        fs, hadoop_path = get_fs_and_path(spark, pattern)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"{name}: nothing found at {pattern}")


def require_new_outputs(spark: SparkSession, **paths: str | None) -> None:
    """Validate that each output path is set and does not exist, since jobs never overwrite."""
    for name, path in paths.items():
        if not path:
            raise ValueError(f"{name} is required")
        if exists(spark, path):
            raise FileExistsError(f"{name}: {path} already exists")
