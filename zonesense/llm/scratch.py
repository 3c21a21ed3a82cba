"""Temporary Parquet tables that survive executor loss and are deleted when an operator finishes."""

from __future__ import annotations

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import (
    trigger_shuffle_cleanup,
    remove_work_folder,
    allocate_work_folder,
)


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir`` that lasts for one ``with`` block.

    Nothing that reads its tables may leave the block; write the result with ``checkpoints.stored`` first.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = allocate_work_folder(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        remove_work_folder(self._spark, self._folder)
        trigger_shuffle_cleanup(self._spark)

    def store(self, df: DataFrame, *, large: bool = False) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. If ``large``, trigger shuffle file cleanup right after the write."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path, compression="zstd")
        if large:
            trigger_shuffle_cleanup(self._spark)
        return self._spark.read.schema(df.schema).parquet(path)
