"""Parquet tables that ingest numbered batches (deliveries) with exactly-once semantics.

Each delivery writes to new folders and then commits. Readers only see committed folders, so a failed job leaves the
table unchanged and the delivery can be safely retried. Each table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, create_small_dataframe, union_by_name
from zonesense.sources import files
from zonesense.sources.tables import write_parquet

COMPACT_EVERY = 16
# If partial aggregates have this column, each file is sorted by it so that readers can skip most Parquet pages.
BUCKET_COLUMN = "bucket"


class AppendOnlyTable:
    """An append-only table partitioned by ``delivery=<number>`` and, optionally, by the ``day`` column.

    A delivery commits by writing a new manifest that lists all committed deliveries and their day partitions, so
    readers open only one small metadata file regardless of the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        day: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.day = day

    def has(self, delivery_id: int) -> bool:
        """Return whether the delivery has been committed."""
        return str(delivery_id) in self._manifest()

    def is_empty(self) -> bool:
        """Return True if no delivery has been committed."""
        return not self._manifest()

    def append(self, delivery_id: int, rows: DataFrame) -> bool:
        """Append a delivery's rows. Return False without evaluating them if the delivery is already committed."""
        manifest = self._manifest()
        path = f"{self.folder}/delivery={delivery_id}"
        if str(delivery_id) in manifest:
            return False
        files.set_aside(self.spark, path)
        write_parquet(
            rows.select(self.schema.names), path, [self.day] if self.day else []
        )
        manifest[str(delivery_id)] = (
            files.list_names(self.spark, path) if self.day else [""]
        )
        files.write_json(self.spark, self._manifest_path(len(manifest)), manifest)
        return True

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows with their ``delivery`` column, optionally pruning partitions to ``days``."""
        schema = StructType([*self.schema, StructField("delivery", IntegerType())])
        day_filter = None if days is None else {f"{self.day}={day}" for day in days}
        partitions = [
            (delivery_id, day)
            for delivery_id, day in self._current_parts()
            if day_filter is None or day in day_filter
        ]
        if not partitions:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        paths = [
            f"{self.folder}/delivery={delivery_id}/{day}"
            for delivery_id, day in partitions
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .select(schema.names)
        )

    def _current_parts(self) -> list[tuple[int, str]]:
        return sorted(
            (int(delivery_id), day)
            for delivery_id, days in self._manifest().items()
            for day in days
        )

    def _manifest(self) -> dict[str, list[str]]:
        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            files.read_json(self.spark, self._manifest_path(latest)) if latest else {}
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.folder}/_manifests/{number:08d}.json"


class DailyAggregateTable(AppendOnlyTable):
    """A table of sums per key, partitioned by ``day``. Each delivery rewrites only the partitions that it affects.

    Deliveries must be applied in ascending order, because each day is read from the highest-numbered one containing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
    ) -> None:
        super().__init__(spark, folder, schema, day)
        self.keys = keys

    def add(self, delivery_id: int, sums_df: DataFrame) -> None:
        """Merge a delivery's sums into the existing totals. Do nothing if the delivery is already committed."""
        if not self.has(delivery_id) and not self.is_empty():
            sums_df = materialize(sums_df)
            existing_df = self.read(
                sums_df.selectExpr(f"collect_set({self.day})").first()[0]
            ).drop("delivery")
            sums_df = add_up(
                union_by_name([sums_df, existing_df]), [*self.keys, self.day]
            )
        self.append(delivery_id, sums_df)

    def _current_parts(self) -> list[tuple[int, str]]:
        return list(
            {
                day: (delivery_id, day) for delivery_id, day in super()._current_parts()
            }.values()
        )


class VersionedTable:
    """A mutable table in which each delivery commits a version, as a full snapshot or as partial aggregates."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def versions(self) -> list[str]:
        """List the committed versions, oldest first, each named ``<position>_<delivery_id>``."""
        return files.list_names(self.spark, f"{self.folder}/commits")

    def version_of(self, delivery_id: int) -> str | None:
        """Return the version committed by a delivery, or ``None`` if the delivery has not been applied."""
        return next(
            (
                version
                for version in self.versions()
                if version.endswith(f"_{delivery_id}")
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if no version has been committed."""
        versions = self.versions()
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/rows/{versions[-1]}"
        )

    def parts(
        self, name: str, schema: StructType, versions: Sequence[str]
    ) -> DataFrame:
        """Read the partial aggregates that ``PendingVersion.accumulate`` wrote under ``name`` for ``versions``.

        Versions before the latest compaction are read from the compacted output.
        """
        if not versions:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        compaction_index = _last_compaction_index(versions)
        paths = [
            f"{self.folder}/{name}/{version}" for version in versions[compaction_index:]
        ]
        if compaction_index:
            paths.append(f"{self.folder}/{name}_before/{versions[compaction_index]}")
        return self.spark.read.schema(schema).parquet(*paths)

    def begin(self, delivery_id: int) -> PendingVersion | None:
        """Start the next version, or return ``None`` if the delivery has already been applied."""
        if self.version_of(delivery_id):
            return None
        versions = self.versions()
        return PendingVersion(self, versions, f"{len(versions):08d}_{delivery_id}")

    def superseded(self) -> list[str]:
        """List the obsolete folders that a retention job can delete once their readers have finished.

        These hold old snapshots and already compacted partial aggregates, which no later delivery needs.
        """
        versions = self.versions()
        names = files.list_names(self.spark, self.folder)
        compacted_versions = versions[: _last_compaction_index(versions)]
        obsolete_by_name = {"rows": versions[:-1]}
        for name in names:
            if f"{name}_before" in names:
                obsolete_by_name |= {
                    name: compacted_versions,
                    f"{name}_before": compacted_versions,
                }
        return [
            f"{self.folder}/{name}/{version}"
            for name, obsolete_versions in obsolete_by_name.items()
            for version in sorted(
                set(obsolete_versions)
                & set(files.list_names(self.spark, f"{self.folder}/{name}"))
            )
        ]


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted table version. Its writes are not visible to readers until ``commit`` is called."""

    table: VersionedTable
    earlier: list[str]
    version: str

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` under ``name`` for this version and read them back."""
        path = f"{self.table.folder}/{name}/{self.version}"
        files.set_aside(self.table.spark, path)
        return write_parquet(
            rows,
            path,
            indexed_by=BUCKET_COLUMN if BUCKET_COLUMN in rows.columns else None,
        )

    def accumulate(
        self, name: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Write this delivery's ``rows`` and return them along with the partial aggregates of all deliveries so far.

        Applying ``combine`` to the partial aggregates gives the cumulative result. Each delivery writes only its own
        rows, but every ``COMPACT_EVERY`` deliveries the earlier partial aggregates are compacted, so the read cost
        scales with the number of keys rather than the length of the history.
        """
        new_df = self.store(name, rows)
        version_index = len(self.earlier)
        if version_index and version_index % COMPACT_EVERY == 0:
            self.store(
                f"{name}_before",
                combine(self.table.parts(name, new_df.schema, self.earlier)),
            )
        return new_df, self.table.parts(
            name, new_df.schema, [*self.earlier, self.version]
        )

    def commit(self, rows: DataFrame | None = None) -> None:
        """Commit the version. Pass ``rows`` as the full snapshot unless the table is read from partial aggregates."""
        if rows is not None:
            self.store("rows", rows.select(self.table.schema.names))
        files.touch(self.table.spark, f"{self.table.folder}/commits/{self.version}")


def add_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, or deduplicate if there are no other columns."""
    sum_exprs = [f"sum({name}) AS {name}" for name in parts.columns if name not in keys]
    return aggregate_by(parts, keys, *sum_exprs) if sum_exprs else parts.distinct()


def _last_compaction_index(versions: Sequence[str]) -> int:
    """Return the index of the latest version that compacted its predecessors, or 0 if there is none."""
    return max(len(versions) - 1, 0) // COMPACT_EVERY * COMPACT_EVERY
