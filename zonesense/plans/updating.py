"""Update the zone estimates between censuses using a model fitted on an earlier period."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.graph.neighbours import queen_neighbours
from zonesense.models.predictors import predictor_table
from zonesense.models.saved import SavedModel
from zonesense.operators.areal import zone_features
from zonesense.operators.calls import prepare_calls
from zonesense.operators.subscribers import subscriber_features
from zonesense.operators.towers import tower_positions, tower_profile
from zonesense.period import Period
from zonesense.plans.ingest import read_zone_layer
from zonesense.plans.stages import period_folder
from zonesense.sources import files, schemas
from zonesense.sources.tables import read_input, write_csv
from zonesense.sources.zone_files import read_satellite

PERIOD_ESTIMATES = "period_estimates"


class PeriodInputs(NamedTuple):
    """Input table paths for estimating a later period. No census table is required."""

    voice_records: str
    cell_map: str
    tower_locations: str
    intersection_areas: str
    gnd_areas: str
    satellite_features: str
    zone_polygons: str


def estimate_period(
    spark: SparkSession,
    model: str,
    inputs: PeriodInputs,
    output_root: str,
    start: str,
    end: str,
) -> DataFrame:
    """Estimate every zone from a period's raw records and a saved model, and write the result as CSV.

    ``model`` is an output folder of ``estimate_zones``. Its log transforms, scaling and coefficients are applied
    unchanged. Call counts are not rescaled either, so the period should be the same length as the training period. A
    zone with a missing predictor in this period has a null ``neighbour_count`` and ``estimate``.
    """
    period = Period(start, end)
    saved_model = SavedModel.load(spark, model)
    output = files.require_absent(
        spark, period_folder(output_root, PERIOD_ESTIMATES, start, end)
    )

    def read_table(name: str) -> DataFrame:
        return read_input(spark, getattr(inputs, name), schemas.INPUT_TABLES[name])

    records = read_input(spark, inputs.voice_records, schemas.CALL_RECORDS, period)
    calls = prepare_calls(records, read_table("cell_map"), period)
    profile = tower_profile(
        subscriber_features(calls, tower_positions(read_table("tower_locations")))
    )
    mobile = zone_features(
        profile, read_table("intersection_areas"), read_table("gnd_areas")
    )
    zones = predictor_table(
        mobile,
        read_satellite(spark, inputs.satellite_features, saved_model.columns),
        saved_model.columns,
    )
    edges = queen_neighbours(read_zone_layer(spark, inputs.zone_polygons))
    return write_csv(saved_model.estimates(materialize(zones), edges), output)
