"""Streaming file source for voice records, with helpers for running queries on it."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from zonesense.sources import files
from zonesense.sources.schemas import LANDED_RECORDS


@dataclass(frozen=True)
class Landing:
    """A streaming source over a directory, or a single file, of Parquet voice records.

    By default a job processes all available files and stops, which suits scheduled runs. Set ``every`` to a trigger
    interval, such as ``"10 minutes"``, to keep it running. ``files_per_batch`` limits the size of each micro-batch.
    """

    voice_records: str
    files_per_batch: int | None = None
    every: str | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the voice records as a streaming DataFrame."""
        reader = spark.readStream.schema(LANDED_RECORDS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Spark would otherwise ignore a late file whose modification time is a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        if files.is_file(spark, self.voice_records):
            # The file source requires a directory or a glob, so match a single file with the glob {filename}.
            directory, filename = posixpath.split(self.voice_records)
            return reader.parquet(posixpath.join(directory, f"{{{filename}}}"))
        return reader.parquet(self.voice_records)

    def run(self, spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
        """Run a streaming query, checkpointing under ``output`` so batch IDs stay in sync with the stored tables."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def deliver(
        self,
        stream: DataFrame,
        process_batch: Callable[[int, DataFrame], object],
        output: str,
    ) -> None:
        """Call ``process_batch`` with each micro-batch's ID and rows. The last batch may be replayed after a restart."""
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_id, batch_df)
        )
        self.run(stream.sparkSession, writer, output)


def drain(batch_df: DataFrame) -> None:
    """Consume a replayed batch that is already stored, since Spark commits its state only after all rows are read."""
    batch_df.write.format("noop").mode("append").save()
