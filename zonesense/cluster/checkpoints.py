"""Intermediate results that outlive an executor, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_STEPS_PER_PARQUET_WRITE = 4
_EVENT_WAIT_MILLISECONDS = 2_000
_RUN_NAME = f"zonesense-{uuid.uuid4().hex}"
_config_lock = threading.Lock()
_work_folders: set[str] = set()


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _config_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="zonesense-")
        if not current_checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def allocate_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder. Its contents are deleted when the application exits."""
    run_folder = f"{get_shared_folder(spark)}/{_RUN_NAME}"
    with _config_lock:
        if run_folder not in _work_folders:
            fs, jvm_path = hadoop_path(spark, run_folder)
            fs.mkdirs(jvm_path)
            fs.deleteOnExit(jvm_path)
        folder = f"{run_folder}/{prefix}-{uuid.uuid4().hex}"
        _work_folders.update((run_folder, folder))
    return folder


def remove_work_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``allocate_work_folder`` in this process.

    Call this only once nothing reads from the folder. Any other path raises ``ValueError``.
    """
    if folder not in _work_folders:
        raise ValueError(f"{folder} is not a work folder of this run")
    fs, jvm_path = hadoop_path(spark, folder)
    fs.delete(jvm_path, True)
    _work_folders.discard(folder)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger a driver JVM garbage collection so that Spark deletes the shuffle files of completed steps.

    Spark only detects unused shuffles during garbage collection, which it otherwise forces every 30 minutes.
    Pending listener events still reference a completed step's plan, so wait briefly for the listener bus to drain.
    """
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty(_EVENT_WAIT_MILLISECONDS)
    spark._jvm.System.gc()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so the optimizer gets accurate size statistics and column pruning."""
    path = allocate_work_folder(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the files on block exit so long-running jobs do not accumulate them."""
    path = allocate_work_folder(rows.sparkSession, "intermediate")
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        remove_work_folder(rows.sparkSession, path)


def materialize_step(rows: DataFrame, step: int) -> DataFrame:
    """Truncate the lineage of an iterative algorithm's state after iteration ``step``.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies until query planning becomes
    slow. Periodically writing to Parquet resets the estimate to the actual size.
    """
    return (
        materialize(rows)
        if (step + 1) % _STEPS_PER_PARQUET_WRITE
        else materialize_as_parquet(rows)
    )
