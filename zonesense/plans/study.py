"""The end-to-end pipeline for one folder of input tables, run in a single session without writing stage outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import aggregate_by
from zonesense.columns import TARGET_COLUMN
from zonesense.functions.zones import is_valid_zone
from zonesense.graph.blocks import BlockedGraph
from zonesense.graph.neighbours import queen_neighbours_with_place, queen_neighbours
from zonesense.models.indices import Index, index_blocks
from zonesense.models.prediction import IS_FITTED
from zonesense.models.predictors import (
    PREDICTORS,
    attach_target,
    predictor_table,
    stratified_split,
)
from zonesense.models.preprocessing import Preprocessing, complete_cases
from zonesense.models.regression import MODEL_KINDS, Model, Regression
from zonesense.operators import areal, subscribers, towers
from zonesense.operators.calls import prepare_calls
from zonesense.operators.census import census_shares
from zonesense.period import Period
from zonesense.sources.schemas import INPUT_TABLES
from zonesense.sources.tables import read_parquet

# Four full weeks, Monday to Sunday.
STUDY_PERIOD = Period("20240205", "20240304")


class Study:
    """Results derived from the tables ``<folder>/<name>.parquet``, each built on first access.

    DataFrames stay lazy so that Spark can optimise across them. Call ``keep`` to materialise any that will be reused.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.period = period
        self._kept: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_parquet(self.spark, self.path(name), INPUT_TABLES[name])

    def keep(self, *names: str) -> Study:
        """Compute the named results eagerly and concurrently, checkpointing those that are DataFrames.

        The results should not share an unmaterialised dependency, or it would be computed twice.
        """

        def materialize_result(name: str) -> None:
            if isinstance(result := getattr(self, name), DataFrame):
                setattr(self, name, materialize(result))
            self._kept.add(name)

        run_concurrently(
            self.spark,
            *(
                partial(materialize_result, name)
                for name in names
                if name not in self._kept
            ),
        )
        return self

    def calls_from(self, records: DataFrame) -> DataFrame:
        """Prepare the period's calls from the given voice records."""
        return prepare_calls(records, self.table("cell_map"), self.period)

    @cached_property
    def calls(self) -> DataFrame:
        """All calls in the period."""
        return self.calls_from(self.table("voice_records"))

    @cached_property
    def positions(self) -> DataFrame:
        """The coordinates of the operator's towers."""
        return towers.tower_positions(self.table("tower_locations"))

    @cached_property
    def subscribers(self) -> DataFrame:
        """The home tower and features of each subscriber."""
        return subscribers.subscriber_features(self.calls, self.positions)

    @cached_property
    def tower_profile(self) -> DataFrame:
        """The subscriber features averaged by home tower."""
        return towers.tower_profile(self.subscribers)

    def zone_features_from(self, profile: DataFrame) -> DataFrame:
        """Interpolate a tower profile to zones using area weights."""
        return areal.zone_features(
            profile, self.table("intersection_areas"), self.table("gnd_areas")
        )

    @cached_property
    def zone_features(self) -> DataFrame:
        """The mobile features per zone."""
        return self.zone_features_from(self.tower_profile)

    @cached_property
    def mapped_zones(self) -> DataFrame:
        """The ``gnd_id`` of every zone in the boundary layer."""
        return self.table("zone_polygons").selectExpr("code_7 AS gnd_id")

    @cached_property
    def edges(self) -> DataFrame:
        """The edge list of the neighbour graph over all zones."""
        return queen_neighbours(self.table("zone_polygons"))

    @cached_property
    def graph(self) -> BlockedGraph:
        """The neighbour graph partitioned into compact blocks. Building it also materialises ``edges``."""
        graph = BlockedGraph(
            materialize(queen_neighbours_with_place(self.table("zone_polygons")))
        )
        self.edges = graph.edges
        self._kept.add("edges")
        return graph

    @cached_property
    def census_index(self) -> DataFrame:
        """The census index per zone, used as the target variable."""
        shares = census_shares(self.table("census_features"))
        return Index.fit(shares).score(shares)

    @cached_property
    def blocks(self) -> dict[str, DataFrame]:
        """The input feature blocks of the four indices."""
        self.keep("zone_features")
        return index_blocks(
            self.table("census_features"),
            self.zone_features,
            self.table("satellite_features"),
        )

    @cached_property
    def indices(self) -> dict[str, Index]:
        """The four fitted indices."""
        fitted = run_concurrently(
            self.spark, *(partial(Index.fit, block) for block in self.blocks.values())
        )
        return dict(zip(self.blocks, fitted))

    @cached_property
    def split(self) -> DataFrame:
        """The train/test assignment for every zone in the predictor table. It does not depend on the call data."""
        covered_zones = (
            self.table("intersection_areas")
            .filter(is_valid_zone())
            .select("gnd_id")
            .distinct()
        )
        return stratified_split(
            covered_zones.join(self.table("satellite_features"), "gnd_id", "left_semi")
        )

    @cached_property
    def predictors(self) -> DataFrame:
        """The unscaled predictors and ``is_train`` per zone."""
        zone_predictors = predictor_table(
            self.zone_features, self.table("satellite_features")
        )
        return zone_predictors.join(self.split.drop("province"), "gnd_id")

    @cached_property
    def preprocessing(self) -> Preprocessing:
        """The predictor selection and scaling, fitted on the training zones."""
        return Preprocessing.fit(
            self.keep("predictors").predictors.filter("is_train"), PREDICTORS
        )

    @cached_property
    def scorable(self) -> DataFrame:
        """The zones that have all selected predictors, standardised, with ``is_train`` and the target."""
        run_concurrently(
            self.spark, lambda: self.predictors, partial(self.keep, "census_index")
        )
        # Join before checkpointing: a checkpoint loses the partitioning by zone, so a later join would reshuffle all predictors.
        # Hold the targets in an array until the scaling is fitted, so that duplicate census rows cannot bias it.
        targets = aggregate_by(
            self.census_index,
            ["gnd_id"],
            f"collect_list(struct({TARGET_COLUMN})) AS {TARGET_COLUMN}",
        )
        zones = attach_target(self.predictors, targets)
        zones = materialize(
            self.graph.placed(zones) if "graph" in self._kept else zones
        )
        self.predictors = zones.select(self.predictors.columns)
        self._kept.add("predictors")
        passthrough_columns = [
            name for name in zones.columns if name not in ("gnd_id", *PREDICTORS)
        ]
        scaled = self.preprocessing.apply(
            complete_cases(zones, self.preprocessing.predictors), passthrough_columns
        )
        return scaled.selectExpr(
            *scaled.drop(TARGET_COLUMN).columns, f"inline_outer({TARGET_COLUMN})"
        )

    def with_graph(self) -> Study:
        """Materialise ``graph`` and then ``scorable``, so that ``scorable`` includes each zone's block assignments."""
        run_concurrently(
            self.spark,
            lambda: self.predictors,
            partial(self.keep, "census_index", "graph"),
        )
        return self.keep("scorable")

    def regression(
        self, kinds: Sequence[str] = MODEL_KINDS, keep_design: bool = False
    ) -> Regression:
        """Build a ``Regression`` on the training zones for the given model kinds."""
        graph = None if set(kinds) == {"ols"} else self.with_graph().graph
        return Regression(
            self.scorable.filter(IS_FITTED),
            self.preprocessing.predictors,
            graph,
            kinds,
            keep_design,
        )

    def fit(self, kind: str) -> Model:
        """Fit a single model of the given kind."""
        return self.regression([kind]).fit(kind)
