"""Tests that incremental and streaming tables match a batch run on the same records, even after failures and replays."""

from __future__ import annotations

import os
import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_reference_sql,
    create_dataframe,
    rows_scanned,
    settings,
)
from zonesense.cluster import checkpoints, skew
from zonesense.plans import incremental
from zonesense.queries import updates
from zonesense.sources import deliveries, files, schemas
from zonesense.streaming import jobs
from zonesense.streaming.landing import Landing

PERIOD = "20240205", "20240304"


@pytest.fixture(scope="module")
def records(tables) -> pa.Table:
    return pq.read_table(f"{tables}/voice_records.parquet").sort_by("loaded_at")


@pytest.fixture(scope="module")
def thirds(records) -> list[pa.Table]:
    chunk_size = len(records) // 3 + 1
    return [
        records.slice(offset, chunk_size)
        for offset in range(0, len(records), chunk_size)
    ]


def write_landing_file(folder: Path, file_index: int, chunk: pa.Table) -> str:
    folder.mkdir(exist_ok=True)
    path = folder / f"load-{file_index}.parquet"
    pq.write_table(chunk, path)
    os.utime(path, (1e9 + file_index, 1e9 + file_index))
    return str(path)


class FailingLanding(Landing):
    """Source that fails after the second micro-batch is written but before it is committed, forcing a replay."""

    def deliver(self, stream, apply, output):
        def apply_and_fail(batch_id, batch_df):
            apply(batch_id, batch_df)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        super().deliver(stream, apply_and_fail, output)


@pytest.mark.parametrize(
    "name, lookups",
    [
        ("stream_usage_features", ["cell_map"]),
        ("stream_home_towers", ["cell_map"]),
        ("stream_social_features", ["cell_map"]),
        (
            "stream_zone_features",
            ["cell_map", "tower_locations", "intersection_areas", "gnd_areas"],
        ),
        ("stream_tower_traffic", ["cell_map"]),
        ("stream_first_deliveries", []),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tables, thirds, tmp_path, name, lookups
):
    landing_dir = tmp_path / "landing"
    job_args = (
        *(f"{tables}/{table}.parquet" for table in lookups),
        str(tmp_path / "out"),
        *(PERIOD if lookups else ()),
    )
    for i in (0, 1):
        write_landing_file(landing_dir, i, thirds[i])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        getattr(jobs, name)(
            spark, FailingLanding(str(landing_dir), files_per_batch=1), *job_args
        )
    write_landing_file(landing_dir, 2, thirds[2])
    # Empty the first file so that the result would change if a later batch reread it.
    write_landing_file(landing_dir, 0, thirds[0].slice(0, 0))
    assert_same_rows(
        getattr(jobs, name)(
            spark, Landing(str(landing_dir), files_per_batch=1), *job_args
        ),
        run_reference_sql(name, tables),
    )


def test_stream_appends_new_calls_on_each_run(spark, tables, thirds, tmp_path):
    job_args = (
        Landing(str(tmp_path / "landing")),
        f"{tables}/cell_map.parquet",
        str(tmp_path / "out"),
        *PERIOD,
    )
    for i, chunk in enumerate(thirds):
        write_landing_file(tmp_path / "landing", i, chunk)
        expected = run_reference_sql(
            "prepare_calls", tables, voice_records=pa.concat_tables(thirds[: i + 1])
        )
        assert_same_rows(jobs.stream_prepare_calls(spark, *job_args), expected)
    assert_same_rows(jobs.stream_prepare_calls(spark, *job_args), expected)


def test_processing_time_trigger_picks_up_new_files(spark, thirds, tmp_path):
    source = Landing(str(tmp_path / "landing"), every="100 milliseconds")
    batch_sizes = []

    def record_size_and_write_next_file(batch_id, records):
        batch_sizes.append(records.count())
        if batch_id == 2:
            raise RuntimeError("stopped on purpose")
        write_landing_file(tmp_path / "landing", batch_id + 1, thirds[batch_id + 1])

    write_landing_file(tmp_path / "landing", 0, thirds[0])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        source.deliver(
            source.records(spark),
            record_size_and_write_next_file,
            str(tmp_path / "out"),
        )
    assert batch_sizes == [len(chunk) for chunk in thirds]


def test_zone_features_become_null_when_tower_has_no_residents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "COMPACT_EVERY", 2)

    def make_night_calls(tower_id: str, *dates: int):
        return create_dataframe(
            spark,
            [
                ("mover", "friend", tower_id, "Outgoing", 2300, date, 60)
                for date in dates
            ],
            schemas.CALLS,
        )

    empty_locations_df = create_dataframe(
        spark, [], "tower_id string, latitude double, longitude double"
    )
    table = incremental.ZoneTable(
        spark,
        str(tmp_path / "zones"),
        incremental.FeatureTable(
            spark, str(tmp_path / "subscribers"), empty_locations_df
        ),
        create_dataframe(spark, [(1, "old", 5.0), (2, "new", 5.0)], schemas.OVERLAPS),
        create_dataframe(spark, [(1, 5.0), (2, 5.0)], schemas.ZONE_AREAS),
    )
    table.apply(0, make_night_calls("old", 20240205))
    assert collect_by_key(table.read().select("gnd_id", "call_count")) == {
        1: (1,),
        2: (None,),
    }
    table.apply(
        1,
        make_night_calls("new", 20240206, 20240207).union(
            make_night_calls("old", 20240205)
        ),
    )
    assert collect_by_key(table.read().select("gnd_id", "call_count")) == {
        1: (None,),
        2: (4,),
    }
    table.apply(2, make_night_calls("old", 20240208, 20240209))
    for folder in (*table.superseded(), *table.features.superseded()):
        shutil.rmtree(folder)
    table.apply(3, make_night_calls("old", 20240210))
    assert collect_by_key(table.read().select("gnd_id", "call_count")) == {
        1: (7,),
        2: (None,),
    }
    assert table.features.read().select(
        "home_tower_id", "first_delivery", "last_delivery"
    ).collect() == [("old", 0, 3)]


def test_stream_matches_reference_without_cell_map_broadcast(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    original_conf = spark.conf.getAll
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            updates.stream_usage_features(spark, tables),
            run_reference_sql("stream_usage_features", tables),
        )
    assert spark.conf.getAll == original_conf


def test_deduplication_keeps_earliest_record_regardless_of_file_order(
    spark, tables, thirds, tmp_path
):
    for i, chunk in enumerate(reversed(thirds)):
        write_landing_file(tmp_path / "landing", i, chunk)
    source = Landing(str(tmp_path / "landing"), files_per_batch=1)
    result_df = jobs.stream_first_deliveries(spark, source, str(tmp_path / "out"))
    assert_same_rows(result_df, run_reference_sql("stream_first_deliveries", tables))
    assert not (tmp_path / "out/progress/state").exists()


def test_reading_many_deliveries_makes_few_file_system_calls(
    spark, tmp_path, monkeypatch
):
    table = deliveries.AppendOnlyTable(spark, str(tmp_path), spark.range(0).schema)
    for delivery_id in range(20):
        table.append(delivery_id, spark.range(delivery_id, delivery_id + 1, 1, 1))
    fs_calls = []
    original_hadoop_path = files.hadoop_path
    monkeypatch.setattr(
        files,
        "hadoop_path",
        lambda *args: fs_calls.append(args) or original_hadoop_path(*args),
    )
    assert collect_by_key(table.read()) == {
        delivery_id: (delivery_id,) for delivery_id in range(20)
    }
    assert len(fs_calls) <= 12


def test_single_call_delivery_writes_one_subscriber_and_avoids_full_scan(
    spark, tmp_path, monkeypatch
):
    def make_calls(count: int):
        columns = (
            "string(id)",
            "'friend'",
            "'tower'",
            "'Outgoing'",
            "2300",
            "20240205",
            "60L",
        )
        return (
            spark.range(0, count, 1, 1).selectExpr(*columns).toDF(*schemas.CALLS.names)
        )

    empty_locations_df = create_dataframe(
        spark, [], "tower_id string, latitude double, longitude double"
    )
    table = incremental.FeatureTable(spark, str(tmp_path), empty_locations_df)
    table.apply(1, make_calls(40_000))
    scanned_dfs = []
    original_lookup = incremental.lookup
    monkeypatch.setattr(
        incremental,
        "lookup",
        lambda df, *args: scanned_dfs.append(df) or original_lookup(df, *args),
    )
    table.apply(2, make_calls(1))
    assert spark.read.parquet(f"{tmp_path}/updates/{table.version_of(2)}").count() == 1
    assert 0 < sum(map(rows_scanned, scanned_dfs)) < 8_000
    assert collect_by_key(table.read().groupBy("call_count").count()) == {
        1: (39_999,),
        2: (1,),
    }


def test_every_tower_call_is_counted_or_quarantined(spark, tables, tmp_path):
    inputs = Landing(f"{tables}/voice_records.parquet"), f"{tables}/cell_map.parquet"
    call_count = (
        jobs.stream_tower_traffic(spark, *inputs, str(tmp_path), *PERIOD)
        .selectExpr("sum(call_count)")
        .first()[0]
    )
    quarantined_pdf = spark.read.parquet(str(tmp_path / "set_aside")).toPandas()
    assert set(quarantined_pdf.reason) == {"late", "malformed_time"}
    assert (
        call_count + quarantined_pdf.tower_id.count()
        == run_reference_sql("prepare_calls", tables).to_pandas().tower_id.count()
    )


def test_delivery_load_is_idempotent_after_interruption_or_replay(
    spark, tables, thirds, tmp_path
):
    def load(delivery_id: int):
        source_path = write_landing_file(
            tmp_path / "landing", delivery_id, thirds[delivery_id]
        )
        return incremental.load_call_delivery(
            spark,
            source_path,
            f"{tables}/cell_map.parquet",
            str(tmp_path / "calls"),
            delivery_id,
            *PERIOD,
        )

    initial_count = load(0).count()
    shutil.copytree(
        tmp_path / "calls/delivery=0",
        tmp_path / "calls/delivery=1",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert load(0).count() == initial_count
    for delivery_id in (2, 1, 1):
        result_df = load(delivery_id)
    assert_same_rows(
        result_df.drop("delivery"), run_reference_sql("prepare_calls", tables)
    )
    assert (tmp_path / "calls/delivery=2/call_date_yyyymmdd=20240301").is_dir()


def test_failure_before_commit_preserves_previous_features(
    spark, tables, thirds, tmp_path, monkeypatch
):
    lookup_paths = f"{tables}/cell_map.parquet", f"{tables}/tower_locations.parquet"

    def upsert(delivery_id: int):
        source_path = write_landing_file(
            tmp_path / "landing", delivery_id, thirds[delivery_id]
        )
        features_df = incremental.upsert_subscriber_features(
            spark,
            source_path,
            *lookup_paths,
            str(tmp_path / "table"),
            delivery_id,
            *PERIOD,
        )
        return features_df.drop("first_delivery", "last_delivery")

    upsert(0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        upsert(1)
    assert_same_rows(
        upsert(0),
        run_reference_sql("subscriber_features", tables, voice_records=thirds[0]),
    )
    assert_same_rows(
        upsert(1),
        run_reference_sql(
            "subscriber_features", tables, voice_records=pa.concat_tables(thirds[:2])
        ),
    )


def test_sums_are_correct_after_compaction_and_retention(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "COMPACT_EVERY", 2)
    table = deliveries.VersionedTable(
        spark, str(tmp_path), schemas.build_zone_schema("total")
    )
    sum_by_zone = partial(deliveries.add_up, keys=["gnd_id"])
    for delivery_id in (3, 13, 1, 4, 5, 9):
        revision = table.begin(delivery_id)
        _, partial_sums_df = revision.accumulate(
            "sums",
            create_dataframe(
                spark, [(delivery_id % 2, float(delivery_id))], table.schema
            ),
            sum_by_zone,
        )
        revision.commit(sum_by_zone(partial_sums_df))
        for folder in table.superseded():
            shutil.rmtree(folder)
    assert [
        len(files.list_names(spark, f"{tmp_path}/{name}"))
        for name in ("rows", "sums", "sums_before")
    ] == [1, 2, 1]
    assert collect_by_key(table.read()) == {0: (4,), 1: (31,)}
    assert partial_sums_df.count() == 4
    assert table.begin(3) is None


def test_profile_merge_applies_inserts_updates_and_deletes_idempotently(
    spark, tmp_path
):
    def make_profile(**tower_values: float):
        return create_dataframe(
            spark,
            [(tower_id, 2, *[value] * 13) for tower_id, value in tower_values.items()],
            schemas.TOWER_PROFILE_WITH_COUNTS,
        )

    table = incremental.ProfileTable(spark, str(tmp_path))
    revised_df = make_profile(same=1 + 1e-7, moved=1.1, new=1.0)
    for delivery_id, profile_df in [
        (1, make_profile(same=1.0, moved=1.0, gone=1.0)),
        (2, revised_df),
        (2, revised_df),
        (3, revised_df),
    ]:
        table.apply(delivery_id, profile_df)
    assert {
        tower_id: values[:4]
        for tower_id, values in collect_by_key(table.changes(2)).items()
    } == {
        "same": ("unchanged", 2, 2, 1 + 1e-7),
        "moved": ("updated", 2, 2, 1.1),
        "new": ("inserted", 0, 2, 1.0),
        "gone": ("deleted", 2, 0, None),
    }
    assert {row.change for row in table.changes(3).collect()} == {"unchanged"}
    assert_same_rows(table.read(), revised_df)


def test_late_records_update_published_profile(spark, tables, records):
    changes_df = updates.merge_late_tower_features(spark, tables)
    on_time_records = records.filter(pc.field("loaded_at") < datetime(2024, 3, 4))
    home_tower_ids = (
        run_reference_sql("home_tower", tables, voice_records=on_time_records)
        .to_pandas()
        .home_tower_id
    )
    previous_counts_df = changes_df.where("change != 'inserted'").selectExpr(
        "home_tower_id", "residents_before AS count"
    )
    assert_same_rows(previous_counts_df, home_tower_ids.value_counts().reset_index())
    assert_same_rows(
        changes_df.where("change != 'deleted'").select(schemas.TOWER_PROFILE.names),
        run_reference_sql("tower_features", tables),
    )


def test_initial_merge_reports_all_rows_as_inserts(spark, tables, tmp_path):
    inputs = (
        f"{tables}/{name}.parquet"
        for name in ("voice_records", "cell_map", "tower_locations")
    )
    inserted_df = incremental.merge_tower_features(
        spark, *inputs, str(tmp_path), 1, *PERIOD
    ).where("change = 'inserted'")
    assert_same_rows(
        inserted_df.select(schemas.TOWER_PROFILE.names),
        run_reference_sql("tower_features", tables),
    )


def test_weekly_backfill_matches_per_week_batch_runs(spark, tables, records):
    week_starts = ["20240205", "20240212", "20240219", "20240226"]
    expected_by_week = {}
    for start, end in zip(week_starts, [*week_starts[1:], "20240304"]):
        week_records = records.filter(
            (pc.field("call_time") >= f"{start}000000")
            & (pc.field("call_time") < f"{end}000000")
        )
        expected_by_week[int(start)] = run_reference_sql(
            "tower_features", tables, voice_records=week_records
        ).to_pandas()
    expected = pd.concat(expected_by_week, names=["period_start"]).reset_index(0)
    assert_same_rows(
        updates.backfill_weekly_tower_features(spark, tables).drop("resident_count"),
        expected,
    )


def test_large_delivery_uses_more_partitions_and_cleans_up_work_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "GATHERED_TASK_ROWS", 100)
    columns = (
        "string(id)",
        "'friend'",
        "'tower'",
        "'Outgoing'",
        "2300",
        "20240205",
        "60L",
    )
    calls_df = (
        spark.range(0, 1000, 1, 1).selectExpr(*columns).toDF(*schemas.CALLS.names)
    )
    empty_locations_df = create_dataframe(
        spark, [], "tower_id string, latitude double, longitude double"
    )
    table = incremental.FeatureTable(spark, str(tmp_path), empty_locations_df)
    table.apply(1, calls_df)
    run_folder = os.path.dirname(checkpoints.allocate_work_folder(spark, "unused"))
    folders_before = files.list_names(spark, run_folder)
    table.apply(2, calls_df)
    for name in ("totals", "updates"):
        assert (
            len(list((tmp_path / name / table.version_of(2)).glob("*.parquet"))) >= 10
        )
    assert collect_by_key(table.read().groupBy("call_count").count()) == {2: (1000,)}
    assert files.list_names(spark, run_folder) == folders_before
