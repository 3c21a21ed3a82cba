"""Tests for contiguity, spatial lags, connected components and matrix traces across graph topologies."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.dense import compute_eigenvalues, build_weight_matrix
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_edges_df,
    create_dataframe,
    build_lattice_pairs,
    make_ring,
    make_square,
)
from zonesense.graph import blocks, components, gaps, solver, spectrum, walks
from zonesense.graph.autocorrelation import global_morans_i, local_clusters
from zonesense.graph.blocks import BlockedGraph, compute_higher_order_lags
from zonesense.graph.neighbours import queen_neighbours, with_spatial_lags
from zonesense.sources import schemas

GRAPH_TOPOLOGIES = {
    "lattice": build_lattice_pairs(12),
    "wheel": [*((0, spoke) for spoke in range(1, 150)), *pairwise(range(1, 150))],
    "separate pairs": [(2 * i, 2 * i + 1) for i in range(60)],
    "clique": list(combinations(range(20), 2)),
}


def test_queen_neighbours_require_shared_vertex_within_tolerance(spark):
    bucket_boundary = 2.0**-22
    geometries = {
        1: [[make_square(0, 0, 1)]],
        2: [[make_square(1 + 1e-8, 1 + 1e-8, 1)]],
        3: [[make_square(-1 - 1.2e-8, -1 - 1.2e-8, 1)]],
        4: [[make_square(1, 0.25, 0.5)]],
        5: [[make_ring((9 + bucket_boundary - 4e-9, 9 + bucket_boundary - 4e-9))]],
        6: [
            None,
            [
                None,
                [
                    None,
                    *make_ring(
                        (9 + bucket_boundary + 4e-9, 9 + bucket_boundary + 4e-9)
                    ),
                ],
            ],
        ],
    }
    edges = queen_neighbours(
        create_dataframe(spark, geometries.items(), schemas.ZONE_POLYGONS)
    )
    assert collect_by_key(edges, 2).keys() == {(1, 2), (2, 1), (5, 6), (6, 5)}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_exact_traces_match_dense_matrix_powers(spark, shape):
    edges = create_edges_df(spark, GRAPH_TOPOLOGIES[shape])
    weights = build_weight_matrix(edges.toPandas(), pd.RangeIndex(150))
    matrix_power = np.linalg.matrix_power
    expected = {
        k: pytest.approx(
            (
                matrix_power(weights, k).trace(),
                matrix_power(np.ceil(weights), k).trace(),
            )
        )
        for k in range(1, 5)
    }
    assert collect_by_key(walks.weight_traces(edges)) == expected


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_estimated_traces_approximate_dense_results(spark, shape):
    ids = random.Random(2).sample(range(-(10**12), 10**12), 150)
    edges = create_edges_df(
        spark, [(ids[a], ids[b]) for a, b in GRAPH_TOPOLOGIES[shape]]
    )
    zones = create_dataframe(spark, zip(ids), "gnd_id long")
    weights = build_weight_matrix(edges.toPandas(), pd.Index(ids))
    graph = BlockedGraph(edges)
    estimator = spectrum.StochasticTraceEstimator(graph, zones)
    estimate = estimator.spectrum(spectrum.steps_for_lambda(0.95))
    assert spectrum.compute_score_trace(graph, zones) == pytest.approx(
        np.sum(weights * (weights + weights.T))
    )
    assert estimate.power_trace(2) == pytest.approx(np.sum(weights * weights.T))
    assert estimate.log_determinant(0) == 0
    for lam in (-0.95, -0.1, 0.5, 0.95):
        b = weights @ np.linalg.inv(np.eye(150) - lam * weights)
        assert estimate.log_determinant(lam) == pytest.approx(
            np.log1p(-lam * compute_eigenvalues(weights)).sum(), rel=0.01
        )
        assert estimator.lambda_information(estimate, lam) == pytest.approx(
            np.sum(b * (b + b.T)) - b.trace() ** 2 / 75, rel=0.06
        )


def test_estimated_traces_do_not_depend_on_row_order(spark, monkeypatch):
    monkeypatch.setattr(spectrum, "SAMPLES", 1)
    zones = spark.range(144).toDF("gnd_id")
    edge_dfs = create_edges_df(spark, build_lattice_pairs(12)), create_edges_df(
        spark, build_lattice_pairs(12)[::-1]
    ).repartition(7)
    first, second = (
        spectrum.estimate_spectrum(BlockedGraph(edges), zones, steps=4)
        for edges in edge_dfs
    )
    assert first.log_determinant(0.7) == pytest.approx(
        second.log_determinant(0.7), rel=1e-11
    )


def test_trace_estimator_resumes_without_rereading_input_or_growing_state(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    graph = BlockedGraph(create_edges_df(spark, build_lattice_pairs(12)))
    zones = spark.range(144).toDF("gnd_id")
    estimator = spectrum.StochasticTraceEstimator(
        graph, zones.mapInArrow(count_rows, zones.schema)
    )
    state_sizes = []
    read_counts = []
    for steps in (2, 6):
        estimate = estimator.spectrum(steps)
        state_sizes.append(
            estimator._iteration.messages.selectExpr("sum(length(payload))").first()[0]
        )
        read_counts.append(rows_read.value)
    assert read_counts[0] == read_counts[1] and state_sizes[1] < 1.001 * state_sizes[0]
    single_run_estimate = spectrum.estimate_spectrum(graph, zones, 6)
    assert estimate.log_determinant(0.8) == pytest.approx(
        single_run_estimate.log_determinant(0.8)
    )


def test_solver_handles_badly_scaled_columns_and_raises_on_stall(spark, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(12, 4)) * [1, 1e3, 1e-3, 1]
    entries = [
        (row, col, float(value), 1.0 if col == 3 else None)
        for (row, col), value in np.ndenumerate(matrix)
    ]
    entries_df = create_dataframe(
        spark, entries, "equation long, variable long, coefficient double, given double"
    )
    expected = np.linalg.lstsq(matrix[:, :3], -matrix[:, 3])[0]
    assert collect_by_key(solver.solve_sparse_least_squares(entries_df, 1e-8)) == {
        col: pytest.approx((expected[col],)) for col in range(3)
    }
    monkeypatch.setattr(solver, "STALL_STEPS", 1)
    monkeypatch.setattr(
        solver, "_step_downhill", lambda state, *_: state.drop("bent_pull")
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        solver.solve_sparse_least_squares(entries_df, 1e-8)


def test_graph_without_edges_has_zero_traces_and_singleton_components(spark):
    edges = create_edges_df(spark, [])
    zones = spark.range(2).toDF("gnd_id")
    estimate = spectrum.estimate_spectrum(BlockedGraph(edges), zones, steps=3)
    assert (
        estimate.is_zero,
        estimate.log_determinant(0.9),
        estimate.power_trace(5),
    ) == (True, 0, 0)
    assert set(collect_by_key(walks.weight_traces(edges)).values()) == {(0, 0)}
    assert collect_by_key(components.zone_components(zones, edges)) == {
        0: (0, 1, 0),
        1: (1, 1, 0),
    }


@pytest.mark.parametrize("shape", ["lattice", "wheel"])
def test_first_and_higher_order_lags_match_matrix_product(spark, shape):
    edges = create_edges_df(spark, GRAPH_TOPOLOGIES[shape])
    zones = (
        spark.range(160).where("id % 5 != 3").selectExpr("id AS gnd_id", "sin(id) AS x")
    )
    expected = zones.toPandas()
    weights = build_weight_matrix(edges.toPandas(), pd.Index(expected.gnd_id))
    expected["lag_x"] = weights @ expected.x
    assert_same_rows(
        with_spatial_lags(zones, edges, ["x"]).drop("neighbour_count"), expected
    )
    assert_same_rows(
        compute_higher_order_lags(BlockedGraph(edges), zones, ["x"], 2),
        expected.assign(lag_lag_x=weights @ expected.lag_x),
    )


def test_connected_components_of_long_chains_with_random_ids(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 400)
    chains = ids[:300], ids[300:399], ids[399:]
    edges = create_edges_df(
        spark, [edge for chain in chains for edge in pairwise(chain)]
    )
    actual = components.zone_components(
        create_dataframe(spark, zip(ids), "gnd_id long"), edges
    )
    assert collect_by_key(actual) == {
        zone: (min(chain), len(chain), (zone != chain[0]) + (zone != chain[-1]))
        for chain in chains
        for zone in chain
    }


def test_fill_gaps_imputes_long_gaps_from_both_ends(spark):
    edges = create_edges_df(spark, [*pairwise(range(41)), (41, 42)])
    values = create_dataframe(
        spark,
        [(0, 10.0), (40, 30.0), (7, None), (99, 1.0)],
        schemas.build_zone_schema("x"),
    )
    expected = {
        zone: (min(zone, 40 - zone), 20 + 10 * np.sign(zone - 20)) for zone in range(41)
    }
    actual = gaps.fill_gaps(spark.range(43).toDF("gnd_id"), values, edges, ["x"])
    assert collect_by_key(actual) == {**expected, 41: (None, None), 42: (None, None)}


def test_morans_i_is_null_without_variance_or_edges(spark):
    edges = create_edges_df(spark, [(0, 1), (1, 2), (2, 3)])
    column_exprs = (
        "0.1D AS flat",
        "double(id % 2) AS checkered",
        "CASE WHEN id % 2 = 0 THEN double(id) END AS apart",
    )
    zones = spark.range(4).selectExpr(
        "id AS gnd_id", *column_exprs, "double('nan') AS absent"
    )
    assert collect_by_key(global_morans_i(zones, edges, zones.columns[1:])) == {
        "flat": (4, 4, None),
        "checkered": (4, 4, pytest.approx(-1)),
        "apart": (2, 0, None),
        "absent": (0, 0, None),
    }
    assert set(collect_by_key(local_clusters(zones, edges, "flat")).values()) == {
        (None,) * 4
    }


def test_unpacking_wide_block_avoids_full_copy_of_values():
    ids = np.random.default_rng(0).permutation(40_000)
    nulls = pa.nulls(len(ids), pa.int64())
    zeros = np.zeros(len(ids), np.int32)
    values = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1) * 50, np.repeat(ids, 50).astype(float)
    )
    columns = {
        "gnd_id": ids,
        "values": values,
        "holders": [[0]] * len(ids),
        "src": nulls,
        "dst": nulls,
    }
    table = pa.table({**columns, "block": zeros, "width": zeros + 50})
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(tracking_pool := pa.proxy_memory_pool(default_pool))
    try:
        unpacked = blocks._unpack_block(table)[1]
    finally:
        pa.set_memory_pool(default_pool)
    assert unpacked.shape == (50, len(ids)) and (unpacked == np.arange(len(ids))).all()
    assert tracking_pool.max_memory() < values.nbytes / 3


def test_solver_emits_one_partial_sum_per_variable_per_block_and_handles_dense_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(solver, "MIN_BLOCK_ENTRIES", 20)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(200, 30)) * (
        abs(np.arange(200)[:, None] * 0.15 - np.arange(30)) < 2
    )
    matrix[70], vector = 1, rng.normal(size=30)
    entries = [
        (row, col, float(value))
        for (row, col), value in np.ndenumerate(matrix)
        if value
    ]
    blocked_matrix = solver._BlockedMatrix(
        create_dataframe(
            spark, entries, "equation long, variable long, coefficient double"
        )
    )
    partial_sums = blocked_matrix.bent(
        create_dataframe(
            spark, enumerate(vector.tolist()), "variable long, pull double"
        )
    ).toPandas()
    assert len(partial_sums) < 3 * 30
    assert partial_sums.groupby("variable").bent_pull.sum().to_numpy() == pytest.approx(
        matrix.T @ matrix @ vector
    )
