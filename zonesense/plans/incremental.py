"""Tables that are updated incrementally with each delivery of records, without reprocessing earlier deliveries.

Every class here has ``read`` and an idempotent ``apply(delivery, ...)``, which skips delivery numbers already applied.
Late-arriving records need no special handling: they are simply part of a later delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from zonesense.cluster.checkpoints import materialize, stored_meanwhile
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import apply_by_group, split_by_skew, lookup
from zonesense.columns import MOBILE_FEATURES
from zonesense.operators import areal, subscribers, towers
from zonesense.operators.calls import filter_night, filter_identified, prepare_calls
from zonesense.operators.homes import homes_with_margin
from zonesense.operators.subscribers import CONTACT_KEYS, TOTAL_KEYS
from zonesense.period import Period
from zonesense.sources import schemas
from zonesense.sources.deliveries import (
    BUCKET_COLUMN,
    AppendOnlyTable,
    VersionedTable,
    PendingVersion,
    add_up,
)
from zonesense.sources.tables import read_input

SUBSCRIBER_BUCKETS = 4096

_BUCKET_SQL = (
    f"int(pmod(xxhash64(subscriber_id), {SUBSCRIBER_BUCKETS})) AS {BUCKET_COLUMN}"
)


class DistinctRecordTable:
    """Deduplicated voice records, stored under ``records`` and partitioned by call date (0 for malformed times)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType(
            [*schemas.LANDED_RECORDS, StructField("call_day", IntegerType())]
        )
        self._records = AppendOnlyTable(spark, f"{folder}/records", schema, "call_day")
        self._corrections = AppendOnlyTable(
            spark, f"{folder}/earlier_copies", schema, "call_day"
        )

    def apply(self, delivery: int, records: DataFrame) -> None:
        """Append new records, and store a correction for each duplicate loaded earlier than the existing record."""
        if self._records.has(delivery):
            return
        date_sql = "CASE WHEN call_time RLIKE '^[0-9]{8}' THEN try_to_date(left(call_time, 8), 'yyyyMMdd') END"
        deduped = aggregate_by(
            records, schemas.CALL_RECORDS.names, "min(loaded_at) AS loaded_at"
        )
        deduped = deduped.selectExpr(
            "*", f"coalesce(int(date_format({date_sql}, 'yyyyMMdd')), 0) AS call_day"
        )
        if self._records.is_empty():
            self._records.append(delivery, deduped)
            return
        deduped = materialize(deduped)
        existing = self._records.read(
            deduped.selectExpr("collect_set(call_day)").first()[0]
        )
        joined = materialize(self._beside(deduped, existing))
        self._corrections.append(
            delivery,
            joined.filter("found AND NOT least(loaded_at, other_at) <=> other_at"),
        )
        self._records.append(delivery, joined.filter("found IS NULL"))

    def read(self) -> DataFrame:
        """Return the records, each with the earliest ``loaded_at`` among its duplicates."""
        fields = schemas.CALL_RECORDS.names
        corrections = aggregate_by(
            self._corrections.read(), fields, "min(loaded_at) AS loaded_at"
        )
        joined = self._beside(self._records.read(), corrections)
        return joined.selectExpr(*fields, "least(loaded_at, other_at) AS loaded_at")

    @staticmethod
    def _beside(records: DataFrame, others: DataFrame) -> DataFrame:
        """Left join ``others`` on all record fields to add ``found`` and ``other_at``. The struct key is null-safe."""
        join_key = f"struct({', '.join(schemas.CALL_RECORDS.names)}) AS record"
        others = others.selectExpr(join_key, "true AS found", "loaded_at AS other_at")
        return records.selectExpr("*", join_key).join(others, "record", "left")


class CallTable(AppendOnlyTable):
    """All calls delivered so far, partitioned by delivery and call date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.CALLS, day="call_date_yyyymmdd")

    def apply(self, delivery: int, calls: DataFrame) -> None:
        """Append the calls to their date partitions, keeping existing rows."""
        self.append(delivery, calls)

    def daily_totals(self) -> DataFrame:
        """Return the call count, distinct subscriber count and total duration per call date and delivery."""
        return aggregate_by(
            self.read(),
            ["call_date_yyyymmdd", "delivery"],
            "count(*) AS call_count",
            "count(DISTINCT subscriber_id) AS subscriber_count",
            "try_sum(call_duration) AS total_duration",
        )


class SubscriberTable(VersionedTable):
    """One current row per subscriber. A delivery recomputes and writes only the subscribers who have calls in it.

    Rows and totals are stored sorted by subscriber hash bucket, so a small delivery also skips most stored data.
    """

    def read(self) -> DataFrame:
        """Return the latest row for each subscriber."""
        versions = self.versions()
        updates = self._updates(versions)
        return (self._latest(updates) if len(versions) > 1 else updates).select(
            self.schema.names
        )

    def upsert(self, revision: PendingVersion, changed_rows: DataFrame) -> None:
        """Commit ``changed_rows``, superseding any earlier rows for the same subscribers."""
        updates = changed_rows.selectExpr(
            *self.schema.names, _BUCKET_SQL, f"{len(revision.earlier)} AS position"
        )
        revision.accumulate("updates", updates, self._latest)
        revision.commit()

    def replacements(self, delivery: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows that an applied delivery replaced and the rows that it wrote."""
        versions = self.versions()
        position = versions.index(self.version_of(delivery))
        updates = self._updates(versions[: position + 1])
        new_rows = updates.filter(f"position = {position}")
        old_rows = updates.filter(f"position < {position}")
        return (
            self._latest(self._of_active(old_rows, new_rows))
            if position
            else new_rows.limit(0)
        ), new_rows

    def _updates(self, versions: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *(
                    StructField(name, IntegerType())
                    for name in (BUCKET_COLUMN, "position")
                ),
            ]
        )
        return self.parts("updates", schema, versions)

    def _latest(self, updates: DataFrame) -> DataFrame:
        aggregates = (
            f"{self._merged(name)} AS {name}" for name in self.schema.names[1:]
        )
        return aggregate_by(
            updates,
            ["subscriber_id", BUCKET_COLUMN],
            *aggregates,
            "max(position) AS position",
        )

    def _merged(self, column: str) -> str:
        return f"max_by({column}, position)"

    def _totals_of_active(
        self,
        revision: PendingVersion,
        name: str,
        totals: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Store a delivery's totals, and return the cumulative totals of the subscribers who appear in it."""
        sum_by_key = partial(add_up, keys=[*keys, BUCKET_COLUMN])
        delta, all_parts = revision.accumulate(
            name, totals.selectExpr("*", _BUCKET_SQL), sum_by_key
        )
        return (
            sum_by_key(self._of_active(all_parts, delta)) if revision.earlier else delta
        )

    @staticmethod
    def _of_active(stored: DataFrame, active: DataFrame) -> DataFrame:
        """Filter ``stored`` to the subscribers in ``active``. Bucket pruning only pays off if most can be skipped."""
        buckets = active.selectExpr(f"collect_set({BUCKET_COLUMN})").first()[0]
        if len(buckets) <= SUBSCRIBER_BUCKETS // 4:
            stored = stored.filter(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
            )
        return lookup(
            stored,
            active.select("subscriber_id").distinct(),
            ["subscriber_id"],
            "left_semi",
        )


class HomeTable(SubscriberTable):
    """Each subscriber's home tower and its margin over the second-ranked tower."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.HOMES)

    def apply(self, delivery: int, calls: DataFrame) -> None:
        """Update home towers from night calls. Dates are deduplicated per subscriber and tower across deliveries."""
        if revision := self.begin(delivery):
            keys = ["subscriber_id", "tower_id", "call_date_yyyymmdd"]
            new_nights = filter_night(filter_identified(calls)).select(keys).distinct()
            all_nights = self._totals_of_active(revision, "nights", new_nights, keys)
            tower_days = aggregate_by(
                all_nights,
                ["subscriber_id", "tower_id"],
                "count(call_date_yyyymmdd) AS tower_days",
            )
            self.upsert(revision, homes_with_margin(tower_days))


class SocialTable(SubscriberTable):
    """Each subscriber's four contact-network features."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.SOCIAL)

    def apply(self, delivery: int, calls: DataFrame) -> None:
        """Add the calls to the per-contact totals. Each contact is a row, so a hot key never builds one large value."""
        if revision := self.begin(delivery):
            new_totals = subscribers.contact_totals(filter_identified(calls)).select(
                *CONTACT_KEYS, "calls", "seconds"
            )
            contacts = self._totals_of_active(
                revision, "contacts", new_totals, CONTACT_KEYS
            )
            self.upsert(revision, subscribers.social_from_totals(contacts))


class FeatureTable(SubscriberTable):
    """Each subscriber's home tower and 13 features, and the first and last delivery containing their calls."""

    def __init__(self, spark: SparkSession, folder: str, positions: DataFrame) -> None:
        super().__init__(spark, folder, schemas.CURRENT_SUBSCRIBERS)
        self.positions = positions

    def apply(self, delivery: int, calls: DataFrame) -> None:
        """Add the calls to the per-tower and per-contact totals, and recompute the affected subscribers."""
        if not (revision := self.begin(delivery)):
            return
        keys = ["subscriber_id"]
        sum_by_key = partial(add_up, keys=[*TOTAL_KEYS, BUCKET_COLUMN])
        with stored_meanwhile(
            subscribers.select_flagged_calls(filter_identified(calls))
        ) as flagged_calls:
            new_totals = apply_by_group(flagged_calls, keys, subscribers.call_totals)
            delta, all_parts = revision.accumulate(
                "totals", new_totals.selectExpr("*", _BUCKET_SQL), sum_by_key
            )
        with (
            stored_meanwhile(self._of_active(all_parts, delta))
            if revision.earlier
            else nullcontext(delta)
        ) as totals:
            features = union_by_name(
                subscribers.features_from_totals(
                    sum_by_key(repartition(df)), self.positions, gather=repartition
                )
                for df, repartition in split_by_skew(totals, keys)
            )
            updates = features.selectExpr(
                "*", f"{delivery} AS first_delivery", f"{delivery} AS last_delivery"
            )
            self.upsert(revision, updates)

    def _merged(self, column: str) -> str:
        agg_function = {"first_delivery": "min", "last_delivery": "max"}.get(column)
        return f"{agg_function}({column})" if agg_function else super()._merged(column)


class ZoneTable(VersionedTable):
    """The 13 zone features, kept up to date as subscribers' home towers change."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: FeatureTable,
        overlaps: DataFrame,
        zone_areas: DataFrame,
    ) -> None:
        super().__init__(spark, folder, schemas.ZONE_FEATURES)
        self.features = features
        self.overlaps = overlaps
        self.zone_areas = zone_areas

    def apply(self, delivery: int, calls: DataFrame) -> None:
        """Update the subscribers, then the zones. If interrupted between the two, a retry updates only the zones.

        Per-tower sums of resident features are stored as decimals, so retracting a row leaves no rounding error.
        """
        self.features.apply(delivery, calls)
        if revision := self.begin(delivery):
            old_rows, new_rows = self.features.replacements(delivery)
            sum_by_key = partial(add_up, keys=["home_tower_id"])
            _, all_parts = revision.accumulate(
                "towers",
                sum_by_key(
                    union_by_name(
                        [
                            _signed_contributions(old_rows, "-"),
                            _signed_contributions(new_rows, "+"),
                        ]
                    )
                ),
                sum_by_key,
            )
            means = (
                f"double({name}) / residents AS {name}" for name in MOBILE_FEATURES
            )
            profile = (
                sum_by_key(all_parts)
                .filter("residents > 0")
                .selectExpr("home_tower_id", *means)
            )
            revision.commit(
                areal.zone_features(profile, self.overlaps, self.zone_areas)
            )


class ProfileTable(VersionedTable):
    """A published tower profile, with a change log for each revision."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.TOWER_PROFILE_WITH_COUNTS)

    def apply(self, delivery: int, profile: DataFrame) -> None:
        """Insert, update and delete towers so that the table equals ``profile``."""
        if revision := self.begin(delivery):
            changes = revision.store(
                "changes", towers.profile_changes(self.read(), profile)
            )
            revision.commit(
                changes.filter("change != 'deleted'").withColumnRenamed(
                    "residents_after", "resident_count"
                )
            )

    def changes(self, delivery: int) -> DataFrame:
        """Return the ``profile_changes`` recorded for an applied delivery."""
        return self.spark.read.parquet(
            f"{self.folder}/changes/{self.version_of(delivery)}"
        )


def load_call_delivery(
    spark: SparkSession,
    voice_records: str,
    cell_map: str,
    table: str,
    delivery: int,
    start: str,
    end: str,
) -> DataFrame:
    """Append one delivery of voice records to the stored call table."""
    call_table = CallTable(spark, table)
    call_table.apply(
        delivery, _read_calls(spark, voice_records, cell_map, Period(start, end))
    )
    return call_table.read()


def upsert_subscriber_features(
    spark: SparkSession,
    voice_records: str,
    cell_map: str,
    tower_locations: str,
    table: str,
    delivery: int,
    start: str,
    end: str,
) -> DataFrame:
    """Update the stored subscriber features with one delivery of voice records."""
    feature_table = FeatureTable(spark, table, read_positions(spark, tower_locations))
    feature_table.apply(
        delivery, _read_calls(spark, voice_records, cell_map, Period(start, end))
    )
    return feature_table.read()


def merge_tower_features(
    spark: SparkSession,
    voice_records: str,
    cell_map: str,
    tower_locations: str,
    table: str,
    revision: int,
    start: str,
    end: str,
) -> DataFrame:
    """Recompute the published tower profile from all of the period's records so far, and return the changes."""
    calls = _read_calls(spark, voice_records, cell_map, Period(start, end))
    features = subscribers.subscriber_features(
        calls, read_positions(spark, tower_locations)
    )
    profile_table = ProfileTable(spark, table)
    profile_table.apply(revision, towers.tower_profile(features))
    return profile_table.changes(revision)


def read_positions(spark: SparkSession, tower_locations: str) -> DataFrame:
    """Read tower positions from the operator's location file."""
    return towers.tower_positions(
        read_input(spark, tower_locations, schemas.TOWER_LOCATIONS)
    )


def _signed_contributions(features: DataFrame, sign: str) -> DataFrame:
    values = (
        f"CAST({sign}{name} AS DECIMAL(38, 14)) AS {name}" for name in MOBILE_FEATURES
    )
    return features.filter("home_tower_id IS NOT NULL").selectExpr(
        "home_tower_id", f"{sign}1L AS residents", *values
    )


def _read_calls(
    spark: SparkSession, voice_records: str, cell_map: str, period: Period
) -> DataFrame:
    records = read_input(spark, voice_records, schemas.CALL_RECORDS, period)
    return prepare_calls(records, read_input(spark, cell_map, schemas.CELL_MAP), period)
