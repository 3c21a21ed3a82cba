"""The nine batch jobs that transform voice records into zone estimates.

Each job reads the outputs of upstream jobs, fails if its output already exists, and returns its output read back from
storage. Dates are ``yyyyMMdd``, and the end date is exclusive. Inputs may be Parquet or CSV with a header.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import union_by_name
from zonesense.columns import TARGET_COLUMN, ZoneColumns
from zonesense.graph.blocks import BlockedGraph
from zonesense.graph.neighbours import queen_neighbours_with_place, queen_neighbours
from zonesense.models import diagnostics
from zonesense.models.indices import BLOCKS, Index, index_blocks, stack_scores
from zonesense.models.intervals import prediction_intervals
from zonesense.models.prediction import IS_FITTED, map_estimates
from zonesense.models.predictors import (
    SPLIT_SEED,
    TRAIN_SHARE,
    attach_target,
    predictor_table,
    stratified_split,
)
from zonesense.models.preprocessing import Preprocessing, complete_cases
from zonesense.models.regression import MODEL_KINDS, Regression
from zonesense.models.saved import SavedModel, load_preparation, save_preparation
from zonesense.operators import areal, calls, subscribers, towers
from zonesense.period import Period
from zonesense.plans.ingest import read_zone_layer
from zonesense.sources import files, schemas
from zonesense.sources.tables import (
    read_input,
    read_parquet,
    read_typed_csv,
    write_csv,
    write_parquet,
)
from zonesense.sources.zone_files import read_census, read_satellite

# Folder name prefixes under the output root. The period label is appended to each.
CALLS = "filtered_data"
USAGE = "usage_features"
MOBILITY = "mobility_features"
SOCIAL = "social_features"
TOWER_PROFILE = "all_features"


def period_folder(output_root: str, name: str, start: str, end: str) -> str:
    """Return the path of the named output for a period."""
    return f"{output_root.rstrip('/')}/{name}_{Period(start, end).label}"


def prepare_calls(
    spark: SparkSession,
    voice_records: str,
    cell_map: str,
    output_root: str,
    start: str,
    end: str,
) -> DataFrame:
    """Write the period's calls, normalised to the subscriber's perspective and enriched with the serving tower."""
    output = period_folder(output_root, CALLS, start, end)
    records = read_input(spark, voice_records, schemas.CALL_RECORDS, Period(start, end))
    cells = read_input(spark, cell_map, schemas.CELL_MAP)
    return write_parquet(
        calls.prepare_calls(records, cells, Period(start, end)), output
    )


def usage_features(
    spark: SparkSession, output_root: str, start: str, end: str
) -> DataFrame:
    """Write the call usage features for each subscriber."""
    prepared_calls = _read_stage_output(
        spark, period_folder(output_root, CALLS, start, end), schemas.CALLS
    )
    return write_parquet(
        subscribers.usage_features(prepared_calls),
        period_folder(output_root, USAGE, start, end),
    )


def mobility_features(
    spark: SparkSession, tower_locations: str, output_root: str, start: str, end: str
) -> DataFrame:
    """Write the home tower and mobility features for each subscriber."""
    prepared_calls = _read_stage_output(
        spark, period_folder(output_root, CALLS, start, end), schemas.CALLS
    )
    positions = towers.tower_positions(
        read_input(spark, tower_locations, schemas.TOWER_LOCATIONS)
    )
    features = subscribers.mobility_features(prepared_calls, positions)
    return write_parquet(features, period_folder(output_root, MOBILITY, start, end))


def social_features(
    spark: SparkSession, output_root: str, start: str, end: str
) -> DataFrame:
    """Write the size and evenness of each subscriber's contact network."""
    prepared_calls = _read_stage_output(
        spark, period_folder(output_root, CALLS, start, end), schemas.CALLS
    )
    return write_parquet(
        subscribers.social_features(prepared_calls),
        period_folder(output_root, SOCIAL, start, end),
    )


def tower_features(
    spark: SparkSession, output_root: str, start: str, end: str
) -> DataFrame:
    """Average all 13 subscriber features by home tower and write the result as CSV."""
    feature_tables = (
        _read_stage_output(spark, period_folder(output_root, name, start, end), schema)
        for name, schema in (
            (USAGE, schemas.USAGE),
            (MOBILITY, schemas.MOBILITY),
            (SOCIAL, schemas.SOCIAL),
        )
    )
    profile = towers.tower_profile(subscribers.merge_feature_tables(*feature_tables))
    return write_csv(
        profile.select(schemas.TOWER_PROFILE.names),
        period_folder(output_root, TOWER_PROFILE, start, end),
    )


def zone_features(
    spark: SparkSession,
    tower_profile: str,
    intersection_areas: str,
    gnd_areas: str,
    output: str,
) -> DataFrame:
    """Interpolate the tower profile to zones using area weights and write the result as CSV."""
    profile = read_input(spark, tower_profile, schemas.TOWER_PROFILE)
    overlaps = read_input(spark, intersection_areas, schemas.OVERLAPS)
    return write_csv(
        areal.zone_features(
            profile, overlaps, read_input(spark, gnd_areas, schemas.ZONE_AREAS)
        ),
        output,
    )


def zone_indices(
    spark: SparkSession,
    census_features: str,
    mobile_features: str,
    satellite_features: str,
    output: str,
    columns: ZoneColumns = ZoneColumns(),
) -> DataFrame:
    """Write the census, mobile, satellite and combined index of each zone to the CSV folders ``pca_<block>``.

    All census and satellite columns in the files are used, unless ``columns`` specifies which to use.
    """
    files.require_absent(spark, output)
    census = read_census(spark, census_features, columns)
    mobile = read_input(spark, mobile_features, schemas.ZONE_FEATURES)
    satellite = read_satellite(spark, satellite_features, columns)

    def write_index(name: str, block: DataFrame) -> None:
        # Each block is read for both fitting and scoring. Materialise only this one, as it alone requires a join.
        block = materialize(block) if name == "mobile_satellite" else block
        index = Index.fit(block)
        index.save(spark, f"{output}/pca_{name}.json")
        write_csv(index.score(block), f"{output}/pca_{name}")

    run_concurrently(
        spark,
        *(
            partial(write_index, *item)
            for item in index_blocks(census, mobile, satellite).items()
        ),
    )
    files.mark_committed(spark, output)
    return read_zone_indices(spark, output)


def read_zone_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``zone_indices`` as ``(block, gnd_id, pc_1)`` rows."""
    files.require_committed(spark, folder)
    return stack_scores(
        {
            name: read_typed_csv(spark, f"{folder}/pca_{name}", schemas.ZONE_INDEX)
            for name in BLOCKS
        }
    )


def prepare_model_data(
    spark: SparkSession,
    mobile_features: str,
    satellite_features: str,
    census_index: str,
    output: str,
    train_share: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
    columns: ZoneColumns = ZoneColumns(),
) -> DataFrame:
    """Write the ``train`` and ``test`` zones with the selected, standardised predictors and the target."""
    files.require_absent(spark, output)
    mobile = read_input(spark, mobile_features, schemas.ZONE_FEATURES)
    satellite = read_satellite(spark, satellite_features, columns)
    columns = replace(columns, satellite_columns=satellite.columns[1:])
    predictors = predictor_table(mobile, satellite, columns)
    zones = attach_target(
        predictors, read_input(spark, census_index, schemas.ZONE_INDEX)
    )
    zones = materialize(
        zones.join(
            stratified_split(predictors, train_share, seed).drop("province"), "gnd_id"
        )
    )
    preprocessing = Preprocessing.fit(zones.filter("is_train"), predictors.columns[1:])
    save_preparation(spark, output, columns, preprocessing)
    run_concurrently(
        spark,
        lambda: write_parquet(
            preprocessing.apply(zones.filter("is_train"), [TARGET_COLUMN]),
            f"{output}/train",
        ),
        lambda: write_parquet(
            preprocessing.apply(zones.filter("NOT is_train"), [TARGET_COLUMN]),
            f"{output}/test",
        ),
    )
    files.mark_committed(spark, output)
    return read_model_data(spark, output)


def read_model_data(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the train and test tables written by ``prepare_model_data``, adding an ``is_train`` flag."""
    _, preprocessing = load_preparation(spark, folder)
    return union_by_name(
        read_parquet(
            spark,
            f"{folder}/{name}",
            schemas.build_zone_schema(*preprocessing.predictors, TARGET_COLUMN),
        ).selectExpr("*", f"{name == 'train'} AS is_train")
        for name in ("train", "test")
    )


def estimate_zones(
    spark: SparkSession, model_data: str, zone_polygons: str, output: str
) -> DataFrame:
    """Fit the four models, run diagnostics, and write the spatial Durbin error model's estimate for every zone.

    The output contains the CSV folders ``estimates``, ``coefficients``, ``fit_statistics``, ``lm_tests``, ``lr_tests``
    and ``breusch_pagan``, plus the fitted model and its preprocessing for downstream scoring jobs.
    """
    files.require_absent(spark, output)
    zones = read_model_data(spark, model_data)
    zone_layer = read_zone_layer(spark, zone_polygons)
    columns, preprocessing = load_preparation(spark, model_data)
    scorable = complete_cases(zones, preprocessing.predictors)
    edges = materialize(queen_neighbours_with_place(zone_layer))
    return publish_estimates(
        scorable, columns, preprocessing, zone_layer, BlockedGraph(edges), output
    )


def publish_estimates(
    scorable: DataFrame,
    columns: ZoneColumns,
    preprocessing: Preprocessing,
    zone_layer: DataFrame,
    graph: BlockedGraph,
    output: str,
) -> DataFrame:
    """Fit the models and write the ``estimate_zones`` outputs from already loaded inputs."""
    spark = scorable.sparkSession
    regression = Regression(
        scorable.filter(IS_FITTED), preprocessing.predictors, graph, keep_design=True
    )
    *nested_models, selected_model = models = [
        regression.fit(kind) for kind in MODEL_KINDS
    ]
    builders = {
        "estimates": lambda: map_estimates(
            zone_layer, scorable, graph, selected_model
        ).drop(TARGET_COLUMN),
        "fit_statistics": lambda: diagnostics.fit_statistics(regression, models),
        "breusch_pagan": lambda: diagnostics.breusch_pagan(regression, selected_model),
        "lm_tests": lambda: diagnostics.lm_tests(regression),
        "lr_tests": lambda: diagnostics.lr_tests(spark, selected_model, nested_models),
        "coefficients": lambda: diagnostics.coefficient_table(
            spark, regression.with_lambda_error(selected_model)
        ),
    }
    run_concurrently(
        spark,
        *(
            lambda name=name: write_csv(builders[name](), f"{output}/{name}")
            for name in builders
        ),
    )
    SavedModel(columns, preprocessing, selected_model).save(spark, output)
    return read_estimates(spark, output)


def read_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zone estimates written by ``estimate_zones``."""
    return read_typed_csv(
        spark, f"{files.require_committed(spark, folder)}/estimates", schemas.ESTIMATES
    )


def estimate_intervals(
    spark: SparkSession, model: str, model_data: str, zone_polygons: str, output: str
) -> DataFrame:
    """Write the standard error and 95% prediction interval for each held-out or unlabelled zone as CSV.

    ``model`` must be the output of ``estimate_zones`` for the same ``model_data``.
    """
    files.require_absent(spark, output)
    saved_model = SavedModel.load(spark, model)
    if (saved_model.columns, saved_model.preprocessing) != load_preparation(
        spark, model_data
    ):
        raise ValueError(f"the model in {model} was not fitted to {model_data}")
    scorable = complete_cases(
        read_model_data(spark, model_data), saved_model.preprocessing.predictors
    )
    graph = BlockedGraph(
        materialize(queen_neighbours_with_place(read_zone_layer(spark, zone_polygons)))
    )
    return write_csv(prediction_intervals(scorable, graph, saved_model.model), output)


def score_zones(
    spark: SparkSession,
    model: str,
    mobile_features: str,
    satellite_features: str,
    census_index: str,
    zone_polygons: str,
    output: str,
) -> DataFrame:
    """Apply a saved model to the zones that have predictors but no census index, and write the estimates as CSV."""
    files.require_absent(spark, output)
    saved_model = SavedModel.load(spark, model)
    mobile = read_input(spark, mobile_features, schemas.ZONE_FEATURES)
    predictors = predictor_table(
        mobile,
        read_satellite(spark, satellite_features, saved_model.columns),
        saved_model.columns,
    )
    zones = materialize(
        attach_target(predictors, read_input(spark, census_index, schemas.ZONE_INDEX))
    )
    return write_csv(
        saved_model.unindexed_estimates(
            zones, queen_neighbours(read_zone_layer(spark, zone_polygons))
        ),
        output,
    )


def _read_stage_output(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    return read_parquet(spark, files.require_committed(spark, folder), schema)
