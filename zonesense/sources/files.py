"""File utilities for any Hadoop-compatible file system. These functions never delete or overwrite data."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

from zonesense.cluster.checkpoints import hadoop_path

SUCCESS_MARKER = "_SUCCESS"


class UnfinishedOutputError(FileNotFoundError):
    """Raised when an output is missing or was not committed by the job that wrote it."""


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.isFile(fs_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, fs_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(fs_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden. A missing folder gives ``[]``."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(fs_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_committed(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, raising ``UnfinishedOutputError`` if it is missing or uncommitted."""
    if not is_committed(spark, folder):
        raise UnfinishedOutputError(f"{folder} is absent or was not written to the end")
    return folder


def require_absent(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileExistsError`` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")
    return path


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, failing if it exists, and return its fully qualified URI."""
    fs, fs_path = hadoop_path(spark, require_absent(spark, folder))
    fs.mkdirs(fs_path)
    return fs.makeQualified(fs_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, fs_path = hadoop_path(spark, path)
    fs.create(fs_path, False).close()


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker for a folder with multiple outputs. Call this only after all are written."""
    touch(spark, f"{folder}/{SUCCESS_MARKER}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Move any partial output from a failed attempt to a hidden sibling path, freeing ``path`` for a retry."""
    if exists(spark, path):
        _rename(spark, path, _hidden_sibling_path(path, "unfinished"))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON document, such as a fitted model, by renaming a temporary file."""
    temp_path = _hidden_sibling_path(require_absent(spark, path), "draft")
    fs, fs_path = hadoop_path(spark, temp_path)
    stream = fs.create(fs_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    _rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _hidden_sibling_path(path: str, prefix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    # Spark treats any name containing '=' as a partition folder, even if it starts with an underscore.
    return posixpath.join(
        parent, f"_{prefix}-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, fs_path = hadoop_path(spark, source)
    if not fs.rename(fs_path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
