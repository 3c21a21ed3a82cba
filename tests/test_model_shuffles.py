"""Check the shuffles and partition sizes of the model queries, from call records through to zone estimates."""

from __future__ import annotations

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_edges_df,
    final_plan,
    build_lattice_pairs,
    settings,
    make_square,
)
from zonesense.cluster import skew
from zonesense.graph import blocks, neighbours
from zonesense.models import diagnostics, evaluation, prediction, predictors
from zonesense.models.regression import MODEL_KINDS, Regression
from zonesense.plans.study import Study
from zonesense.queries import models, stages
from zonesense.queries.catalog import all_queries
from zonesense.sources.schemas import INPUT_TABLES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
QUERIES_WITH_NEIGHBOUR_JOINS = [
    "predict_with_neighbour_residuals",
    "estimate_zones",
    "lowest_decile_zones",
    "feature_block_comparison",
    "province_estimates",
    "complete_index_map",
    "residual_morans_i",
    "targeting_accuracy",
    "holdout_accuracy",
]


@pytest.fixture(scope="module")
def study(spark, tables) -> Study:
    return Study(spark, tables)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"[+:]- Exchange (\w+\(\w+)", plan)


def test_blocked_graph_join_matches_edge_join_without_reshuffling_edges(spark):
    edges = create_edges_df(
        spark, [*build_lattice_pairs(8), *((zone, 70) for zone in range(64))]
    )
    graph = blocks.BlockedGraph(edges)
    zones = spark.range(5, 90).selectExpr(
        "nullif(id % 75, 9) AS gnd_id", "nullif(id % 7, 0) AS x"
    )
    endpoints = {"src": zones, "dst": zones.toDF("gnd_id", "y")}
    with settings(spark, NO_BROADCAST):
        edge_join, block_join = (
            neighbours.join_edges_to_endpoints(source, **endpoints)
            for source in (edges, graph)
        )
        assert_same_rows(block_join.select(edge_join.columns), edge_join)
        assert_same_rows(
            neighbours.with_spatial_lags(zones, graph, ["x"]),
            neighbours.with_spatial_lags(zones, edges, ["x"]),
        )
        hash_shuffles = {
            shuffle
            for shuffle in find_shuffles(final_plan(block_join))
            if shuffle.startswith("hash")
        }
    assert hash_shuffles == {"hashpartitioning(gnd_id"}


@pytest.mark.parametrize("name", QUERIES_WITH_NEIGHBOUR_JOINS)
def test_neighbour_joins_run_within_blocks(spark, tables, study, monkeypatch, name):
    for module in (models, stages):
        monkeypatch.setattr(module, "Study", lambda *_: study)
    monkeypatch.setattr(
        neighbours,
        "lookup",
        lambda *_: pytest.fail("all edges are shuffled by a zone's id"),
    )
    assert all_queries()[name](spark, tables).collect()


def test_blocks_share_few_boundary_zones_on_wide_row_major_grid(spark, tmp_path):
    polygons = [
        (i + 1, [[make_square(i % 128 * 1024, i // 128 * 1024, 1024)]])
        for i in range(3 * 128)
    ]
    pq.write_table(
        create_arrow_table(polygons, INPUT_TABLES["zone_polygons"]),
        tmp_path / "zone_polygons.parquet",
    )
    graph = Study(spark, tmp_path).graph
    assert graph._count == 4 and graph.zones.count() == len(polygons)
    assert graph._holders.where("size(holders) > 1").count() < len(polygons) / 10


def test_predictors_are_shuffled_only_by_block(spark, tables):
    with settings(spark, NO_BROADCAST):
        fresh_study = Study(spark, tables)
        design = fresh_study.regression(["slx"]).design
        assert "hashpartitioning" not in final_plan(design) and not find_shuffles(
            final_plan(fresh_study.scorable)
        )


def test_duplicate_census_rows_duplicate_zones_without_affecting_scaling(
    spark, tables, study, tmp_path
):
    shutil.copytree(tables, tmp_path, copy_function=shutil.copyfile, dirs_exist_ok=True)
    census = pq.read_table(study.path("census_features"))
    pq.write_table(
        pa.concat_tables([census, census[:50]]), tmp_path / "census_features.parquet"
    )
    dup_study = Study(spark, tmp_path)
    ids = study.scorable.toPandas().gnd_id
    assert (
        dup_study.scorable.count()
        == len(ids) + ids.isin(census["gnd_id"][:50].to_pylist()).sum()
        > len(ids)
    )
    assert dup_study.preprocessing.counts == study.preprocessing.counts


def test_subscribers_are_shuffled_twice_when_positions_are_not_broadcast(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(skew, "SLICE_ROWS", 500)
    expected = Study(spark, tables).subscribers.toArrow()
    with settings(spark, NO_BROADCAST):
        features = Study(spark, tables).subscribers
        assert (
            find_shuffles(final_plan(features)).count("hashpartitioning(subscriber_id")
            == 2
        )
        assert_same_rows(features, expected)


def test_fit_with_moderate_lambda_does_not_materialize_probe_vectors(
    study, monkeypatch
):
    study.keep("graph")
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda _: pytest.fail("the probes of all zones are stored"),
    )
    assert 0 < study.fit("sdem").lam < 0.7


def test_lags_of_isolated_zones_use_bounded_partitions(spark, monkeypatch):
    graph = blocks.BlockedGraph(create_edges_df(spark, build_lattice_pairs(3)))
    zones = spark.range(1000).selectExpr("id AS gnd_id", "sin(id) AS x")
    expected = blocks.compute_higher_order_lags(graph, zones, ["x"], 2).toArrow()
    monkeypatch.setattr(blocks, "MAX_BLOCK_ISLANDS", 100)
    lags = blocks.compute_higher_order_lags(graph, zones, ["x"], 2)
    assert (
        lags.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
        .max()
        < 150
    )
    assert_same_rows(lags, expected, 0)


def test_cross_validation_shuffles_predictors_once_into_bounded_partitions(
    spark, tables, monkeypatch
):
    designs = []
    monkeypatch.setattr(blocks, "MAX_BLOCK_ISLANDS", 20)
    monkeypatch.setattr(
        evaluation, "factorise_groups", lambda design, *_: designs.append(design) or {}
    )
    models.province_cross_validation(spark, tables)
    with settings(spark, NO_BROADCAST):
        assert "hashpartitioning" not in final_plan(designs[0])
    assert designs[0].rdd.getNumPartitions() >= designs[0].count() / 20


def test_fit_statistics_do_not_depend_on_partitioning_of_isolated_zones(
    spark, monkeypatch
):
    graph = blocks.BlockedGraph(create_edges_df(spark, build_lattice_pairs(6)))
    zones = spark.range(400).selectExpr(
        "id AS gnd_id", "sin(id) AS x", "sin(id) + cos(id * id) AS pc_1"
    )
    baseline = Regression(zones, ["x"], graph, keep_design=True)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ISLANDS", 50)
    repartitioned = Regression(zones, ["x"], graph, keep_design=True)
    assert repartitioned.design.rdd.getNumPartitions() == 8
    assert_same_rows(
        *(
            diagnostics.fit_statistics(reg, [*map(reg.fit, MODEL_KINDS)])
            for reg in (repartitioned, baseline)
        )
    )


def test_estimates_reuse_block_assignments_without_extra_join(study, monkeypatch):
    model = study.fit("sdem")
    zones = study.graph.placed(study.scorable)
    monkeypatch.delattr(study.graph, "_holders")
    for estimate_fn in (
        prediction.indexed_zone_estimates,
        prediction.unindexed_zone_estimates,
    ):
        assert_same_rows(
            estimate_fn(zones, study.graph, model),
            estimate_fn(zones, study.edges, model),
        )


def test_stratified_split_does_not_shuffle_hash_columns(spark, capsys):
    with settings(spark, NO_BROADCAST):
        split = predictors.stratified_split(spark.range(100, 300).toDF("gnd_id"))
        assert sum(zone.is_train for zone in split.collect()) == 160
        split.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(gnd_id.*)\]", capsys.readouterr().out
    )
    assert {re.sub(r"#\w+", "", columns) for columns in exchange_inputs} == {
        "gnd_id, province, band"
    }
