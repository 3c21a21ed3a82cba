"""Test that the cluster helpers return exact results and that the main queries have scalable physical plans."""

from __future__ import annotations

import operator
import re
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_by_key, final_plan, settings
from zonesense.cluster import checkpoints, skew, summaries
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.ranking import compute_exact_quantiles, with_rank
from zonesense.operators import subscribers
from zonesense.operators.homes import homes_with_margin, night_tower_days
from zonesense.plans.study import Study
from zonesense.sources import files


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where one hot key has a third of the rows and the null key about a tenth."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN NULL ELSE int(sqrt(id * 9)) END AS key"
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id", key_expr, "CASE WHEN id % 11 > 0 THEN double(id * 37 % 50) END AS value"
    )


@pytest.mark.parametrize("max_hot_groups", [1, 10_000])
def test_group_totals_match_window_functions_for_any_hot_group_limit(
    lopsided, monkeypatch, max_hot_groups
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", max_hot_groups)
    actual = skew.with_group_totals(
        lopsided, ["key"], "id", total="sum(value)", size="count(*)"
    )
    window_exprs = (
        "sum(value) OVER (PARTITION BY key) AS total",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    assert_same_rows(actual, lopsided.selectExpr("*", *window_exprs))


def test_group_totals_spread_hot_key_across_all_partitions(spark, lopsided):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = skew.with_group_totals(
            lopsided, ["key"], "id", size="count(*)"
        ).selectExpr("*", "spark_partition_id() AS task")
        assert len({row.task for row in partitioned_df.collect() if row.key == -1}) == 4


def test_lookup_between_aggregations_uses_skew_join(spark):
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id % 1000) AS key", "md5(string(id)) AS load"
    )
    dimension_df = aggregate_by(
        spark.range(2000).selectExpr("id % 1000 AS key"), ["key"], "count(*) AS size"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            aggregate_by(
                skew.lookup(fact_df, dimension_df, ["key"]),
                ["key"],
                "max(load)",
                "sum(size)",
            )
        )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        skew.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_with_rank_matches_window_functions(lopsided):
    df = lopsided.dropna()
    window_exprs = (
        "bigint(row_number() OVER (PARTITION BY key ORDER BY value DESC, id)) AS place",
        "count(*) OVER (PARTITION BY key) AS place_total",
    )
    assert_same_rows(
        with_rank(df, ["key"], ["-value", "id"], "place"),
        df.selectExpr("*", *window_exprs),
    )


def test_quantiles_are_exact(lopsided):
    df = lopsided.where("key IS NOT NULL")
    actual = collect_by_key(
        compute_exact_quantiles(
            df, ["key"], "value", {"low": 0, "third": 1 / 3, "high": 1}
        )
    )
    groups = df.toPandas().dropna().groupby("key").value
    assert actual == {
        key: pytest.approx(tuple(np.quantile(values, [0, 1 / 3, 1])))
        for key, values in groups
    }


def test_tree_aggregate_merges_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MERGE_WIDTH", 2)
    total = summaries.tree_aggregate_batches(
        spark.range(0, 5, 1, 9),
        ["id", "1"],
        lambda values: values.sum(axis=0),
        operator.add,
    )
    assert total.tolist() == [10, 5]


def test_tree_aggregate_over_many_partitions_computes_each_row_once(spark):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    df = (
        spark.range(0, 1000, 1, 2)
        .mapInArrow(count_rows, "id long")
        .repartition(summaries.MERGE_WIDTH + 1)
    )
    assert summaries.tree_aggregate_batches(df, ["id"], np.sum, operator.add) == sum(
        range(1000)
    )
    assert row_count.value == 1000


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def mock_cluster_session(folder: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": folder})


def test_cluster_requires_shared_checkpoint_folder():
    assert (
        checkpoints.get_shared_folder(mock_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_shared_folder(mock_cluster_session(None))


def test_remove_work_folder_only_deletes_folders_from_current_run(spark, tmp_path):
    folder = checkpoints.allocate_work_folder(spark, "job")
    assert folder.startswith(f"{checkpoints.get_shared_folder(spark)}/")
    files.touch(spark, f"{folder}/part")
    checkpoints.remove_work_folder(spark, folder)
    assert not files.exists(spark, folder)
    with pytest.raises(ValueError, match="not a work folder"):
        checkpoints.remove_work_folder(spark, str(tmp_path))


def test_calls_scan_pushes_down_period_filter_and_prunes_columns(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(Study(spark, tables).calls)
    assert (
        "GreaterThanOrEqual(call_time,20240205000000), LessThan(call_time,20240304000000)"
        in plan
    )
    assert "loaded_at" not in plan


def test_zone_features_scan_inputs_once_without_python_udfs_or_cross_joins(
    spark, tables, monkeypatch
):
    checkpointed_dfs = []
    original_materialize = subscribers.materialize
    monkeypatch.setattr(
        subscribers,
        "materialize",
        lambda df: checkpointed_dfs.append(df) or original_materialize(df),
    )
    plan = "".join(
        map(final_plan, [Study(spark, tables).zone_features, *checkpointed_dfs])
    )
    assert (
        plan.count("FileScan parquet [call_direction_key")
        == plan.count("FileScan parquet [cellid")
        == 1
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_zone_features_do_not_rely_on_broadcasts(spark, tables):
    expected = Study(spark, tables).zone_features.toArrow()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        assert_same_rows(Study(spark, tables).zone_features, expected)


def test_top_two_towers_are_selected_before_shuffle(spark, tables):
    assert "row_number(), 2, Partial" in final_plan(
        homes_with_margin(night_tower_days(Study(spark, tables).calls))
    )


def test_apply_by_group_colocates_regular_keys_in_bounded_partitions_and_spreads_hot_keys(
    lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "GATHERED_TASK_ROWS", 200)
    partitioned_df = skew.apply_by_group(
        lopsided, ["key"], lambda df: df.selectExpr("*", "spark_partition_id() AS task")
    )
    pdf = partitioned_df.toPandas()
    regular_pdf = pdf[pdf.key >= 0]
    assert (
        sorted(pdf.id) == list(range(3000)) and pdf[pdf.key == -1].task.nunique() == 4
    )
    assert (
        regular_pdf.groupby("key").task.nunique().max() == 1
        and regular_pdf.task.value_counts().max() < 400
    )


def test_subscriber_features_shuffle_calls_once(spark, tables, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", 500)
    plan = final_plan(Study(spark, tables).subscribers)
    assert len(re.findall(r"[+:]- Exchange hashpartitioning", plan)) == 1
