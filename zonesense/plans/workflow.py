"""Runs that span several stored outputs and pick up where an earlier attempt stopped."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import create_small_dataframe, union_by_name
from zonesense.columns import ZoneColumns
from zonesense.operators.calls import calls_by_period
from zonesense.operators.subscribers import subscriber_features
from zonesense.operators.towers import tower_positions, tower_profile
from zonesense.period import Period
from zonesense.plans import stages
from zonesense.plans.ingest import read_zone_layer
from zonesense.sources import files, schemas
from zonesense.sources.tables import read_input, read_typed_csv, write_csv
from zonesense.sources.zone_files import read_census, read_satellite

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A job, the folder that it writes, and how to read that folder back."""

    name: str
    output: str
    run: Callable[[], object]
    read: Callable[[SparkSession, str], DataFrame]


class Inputs(NamedTuple):
    """The paths of the tables that a whole run reads."""

    voice_records: str
    cell_map: str
    tower_locations: str
    intersection_areas: str
    gnd_areas: str
    census_features: str
    satellite_features: str
    zone_polygons: str

    def check(self, spark: SparkSession, columns: ZoneColumns) -> None:
        """Fail if a table is absent or lacks a required column."""
        lookups = "cell_map", "tower_locations", "intersection_areas", "gnd_areas"
        run_concurrently(
            spark,
            partial(read_input, spark, self.voice_records, schemas.CALL_RECORDS),
            partial(read_census, spark, self.census_features, columns),
            partial(read_satellite, spark, self.satellite_features, columns),
            partial(read_zone_layer, spark, self.zone_polygons),
            *(
                partial(
                    read_input, spark, getattr(self, name), schemas.INPUT_TABLES[name]
                )
                for name in lookups
            ),
        )


def run_all_stages(
    spark: SparkSession,
    inputs: Inputs,
    output_root: str,
    start: str,
    end: str,
    columns: ZoneColumns = ZoneColumns(),
) -> DataFrame:
    """Run all nine jobs for a period, keeping whatever an earlier attempt finished.

    Dates and input columns are checked before anything is written. The result lists each stage, whether its output was
    ``reused``, and the number of rows in it.
    """
    plan = plan_stages(spark, inputs, output_root, start, end, columns)
    inputs.check(spark, columns)
    return run_stages(spark, plan)


def plan_stages(
    spark: SparkSession,
    inputs: Inputs,
    output_root: str,
    start: str,
    end: str,
    columns: ZoneColumns = ZoneColumns(),
) -> list[Stage]:
    """The nine jobs in order, each wired to the outputs of those before it."""
    folder = partial(stages.period_folder, output_root, start=start, end=end)

    def in_root(job: Callable, name: str, schema: StructType, *paths: str) -> Stage:
        run = partial(job, spark, *paths, output_root, start, end)
        return Stage(
            job.__name__, folder(name), run, partial(read_input, schema=schema)
        )

    def by_path(
        job: Callable, read: Callable, *paths: str, **options: ZoneColumns
    ) -> Stage:
        output = folder(job.__name__)
        return Stage(
            job.__name__, output, partial(job, spark, *paths, output, **options), read
        )

    profile = folder(stages.TOWER_PROFILE)
    predictors = folder("zone_features"), inputs.satellite_features
    census_index = f"{folder('zone_indices')}/pca_census"
    model_data = folder("prepare_model_data")
    read_zones = partial(read_typed_csv, schema=schemas.ZONE_FEATURES)
    return [
        in_root(
            stages.prepare_calls,
            stages.CALLS,
            schemas.CALLS,
            inputs.voice_records,
            inputs.cell_map,
        ),
        in_root(stages.usage_features, stages.USAGE, schemas.USAGE),
        in_root(
            stages.mobility_features,
            stages.MOBILITY,
            schemas.MOBILITY,
            inputs.tower_locations,
        ),
        in_root(stages.social_features, stages.SOCIAL, schemas.SOCIAL),
        in_root(stages.tower_features, stages.TOWER_PROFILE, schemas.TOWER_PROFILE),
        by_path(
            stages.zone_features,
            read_zones,
            profile,
            inputs.intersection_areas,
            inputs.gnd_areas,
        ),
        by_path(
            stages.zone_indices,
            stages.read_zone_indices,
            inputs.census_features,
            *predictors,
            columns=columns,
        ),
        by_path(
            stages.prepare_model_data,
            stages.read_model_data,
            *predictors,
            census_index,
            columns=columns,
        ),
        by_path(
            stages.estimate_zones,
            stages.read_estimates,
            model_data,
            inputs.zone_polygons,
        ),
    ]


def run_stages(spark: SparkSession, plan: Sequence[Stage]) -> DataFrame:
    """Run, in order, the stages whose output is absent or unfinished, and report on all of them."""
    outcomes = []
    for position, stage in enumerate(plan, 1):
        reused = files.is_committed(spark, stage.output)
        log.info(
            "%s %s in %s", "keeping" if reused else "running", stage.name, stage.output
        )
        if not reused:
            files.set_aside(spark, stage.output)
            stage.run()
        outcomes.append((stage.name, position, reused))
    counts = run_concurrently(
        spark,
        *(
            lambda stage=stage: stage.read(spark, stage.output).count()
            for stage in plan
        ),
    )
    rows = [(*outcome, count) for outcome, count in zip(outcomes, counts)]
    return create_small_dataframe(
        spark, rows, "stage string, position int, reused boolean, row_count bigint"
    )


def backfill_tower_features(
    spark: SparkSession,
    voice_records: str,
    cell_map: str,
    tower_locations: str,
    output_root: str,
    periods: Sequence[Period],
) -> DataFrame:
    """Store the tower profile, with ``resident_count``, of every period that has no finished one yet.

    The missing periods are computed together, so their number does not multiply the scans of the records. Where
    ``tower_features`` has already stored a period's profile, which has no counts, the counted one goes beside it.
    """
    if not periods:
        raise ValueError("a backfill needs at least one period")
    folders = {
        period: _backfill_folder(spark, output_root, period) for period in periods
    }
    missing = [
        period
        for period, folder in folders.items()
        if not files.is_committed(spark, folder)
    ]
    if missing:
        span = Period(
            min(period.start for period in missing),
            max(period.end for period in missing),
        )
        records = read_input(spark, voice_records, schemas.CALL_RECORDS, span)
        calls = calls_by_period(
            records, read_input(spark, cell_map, schemas.CELL_MAP), missing
        )
        positions = tower_positions(
            read_input(spark, tower_locations, schemas.TOWER_LOCATIONS)
        )
        profiles = materialize(
            tower_profile(
                subscriber_features(calls, positions, ["period_no"]), ["period_no"]
            )
        )

        def store(period_no: int, period: Period) -> None:
            files.set_aside(spark, folders[period])
            write_csv(
                profiles.filter(f"period_no = {period_no}").drop("period_no"),
                folders[period],
            )

        run_concurrently(
            spark, *(partial(store, *entry) for entry in enumerate(missing))
        )
    return union_by_name(
        read_typed_csv(spark, folder, schemas.TOWER_PROFILE_WITH_COUNTS).selectExpr(
            f"{period.start} AS period_start", "*"
        )
        for period, folder in folders.items()
    )


def _backfill_folder(spark: SparkSession, output_root: str, period: Period) -> str:
    folder = stages.period_folder(
        output_root, stages.TOWER_PROFILE, period.start, period.end
    )
    uncounted = (
        files.is_committed(spark, folder)
        and "resident_count" not in spark.read.csv(folder, header=True).columns
    )
    return f"{folder}_counted" if uncounted else folder
