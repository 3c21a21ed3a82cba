"""End-to-end tests for the staged pipeline, run from Python and from the command line."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from tests.dense import DenseStudy, fit_principal_component
from tests.support import assert_same_rows, collect_by_key, run_reference_sql
from zonesense import cli
from zonesense.columns import STANDARD_COLUMNS, ZoneColumns
from zonesense.models.regression import Model
from zonesense.period import Period
from zonesense.plans import stages, updating, workflow
from zonesense.queries.catalog import all_queries
from zonesense.sources import files, schemas
from zonesense.sources.tables import write_csv
from zonesense.sources.zone_files import read_census, read_satellite

PERIOD = "20240205", "20240304"
SUFFIX = "20240205_20240304"


@pytest.fixture(scope="module")
def inputs(tables) -> workflow.Inputs:
    return workflow.Inputs(
        *(f"{tables}/{name}.parquet" for name in workflow.Inputs._fields)
    )


def get_modification_times(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_pipeline_reuses_completed_stages_and_reruns_incomplete_ones(
    spark, tables, inputs, tmp_path
):
    stages.prepare_calls(
        spark, inputs.voice_records, inputs.cell_map, str(tmp_path), *PERIOD
    )
    files.touch(spark, f"{tmp_path}/usage_features_{SUFFIX}/part-cut-off.parquet")
    completed_mtimes = get_modification_times(tmp_path / f"filtered_data_{SUFFIX}")

    report = collect_by_key(
        workflow.run_all_stages(spark, inputs, str(tmp_path), *PERIOD)
    )

    assert [reused for _, reused, _ in sorted(report.values())] == [True] + [False] * 8
    assert (
        get_modification_times(tmp_path / f"filtered_data_{SUFFIX}") == completed_mtimes
    )
    for name in ("prepare_calls", "usage_features", "tower_features", "zone_features"):
        assert report[name][2] == len(run_reference_sql(name, tables))
    model_path = f"{tmp_path}/estimate_zones_{SUFFIX}"
    reference = DenseStudy(tables)
    lam = Model.load(spark, f"{model_path}/model.json").lam
    assert_same_rows(
        stages.read_estimates(spark, model_path),
        reference.estimates(lam).reset_index(),
        1e-7,
    )
    for name in (
        "coefficients",
        "fit_statistics",
        "lm_tests",
        "lr_tests",
        "breusch_pagan",
    ):
        assert files.is_committed(spark, f"{model_path}/{name}")

    census_index_path = f"{tmp_path}/zone_indices_{SUFFIX}/pca_census"
    input_paths = (
        f"{tmp_path}/zone_features_{SUFFIX}",
        inputs.satellite_features,
        census_index_path,
    )
    scored_df = stages.score_zones(
        spark, model_path, *input_paths, inputs.zone_polygons, str(tmp_path / "scored")
    )
    expected = (
        reference.trend(reference.fit("sdem", lam))
        .drop(reference.target.index)
        .rename("estimate")
        .reset_index()
    )
    assert_same_rows(scored_df.select("gnd_id", "estimate"), expected, 1e-7)

    model_data_path = f"{tmp_path}/prepare_model_data_{SUFFIX}"
    trend = reference.trend(reference.fit("sdem", lam)).rename("estimate")
    intervals_df = stages.estimate_intervals(
        spark,
        model_path,
        model_data_path,
        inputs.zone_polygons,
        str(tmp_path / "intervals"),
    )
    assert_same_rows(
        intervals_df.select("gnd_id", "estimate"),
        trend.drop(reference.fitted).reset_index(),
        1e-7,
    )
    assert {row.covered for row in intervals_df.collect()} >= {True, None}

    all_mtimes = get_modification_times(tmp_path)
    assert all(
        row.reused
        for row in workflow.run_all_stages(
            spark, inputs, str(tmp_path), *PERIOD
        ).collect()
    )
    assert get_modification_times(tmp_path) == all_mtimes


def test_pipeline_supports_custom_census_and_satellite_columns(spark, inputs, tmp_path):
    original_census = pd.read_parquet(inputs.census_features).set_index("gnd_id")
    census = original_census.filter(regex="^(wat|coo)").rename(
        columns=lambda name: name.replace("wat_", "Water ")
    )
    census = census.assign(
        **{
            "Water bottled (%)": original_census.edu_degree,
            "Water total": original_census.wat_total + original_census.edu_degree,
        }
    )
    renames = {
        "temperature": "Température.an",
        "elevation": "2020 `height`",
        "vegetation": "NULL",
        "births": "order",
    }
    renames |= {
        "precipitation": "Province",
        "distance_waterways": "intercept",
        "land_cover_cropland": "is_train",
    }
    satellite = (
        pd.read_parquet(inputs.satellite_features)
        .set_index("gnd_id")[list(renames)]
        .rename(columns=renames)
    )
    inputs = inputs._replace(
        census_features=f"{tmp_path}/census.csv",
        satellite_features=f"{tmp_path}/sky.parquet",
    )
    census.to_csv(inputs.census_features)
    satellite.reset_index().to_parquet(inputs.satellite_features)

    columns = ZoneColumns(logged_plus_one_columns=["2020 `height`"])
    workflow.run_all_stages(spark, inputs, f"{tmp_path}/out", *PERIOD, columns)

    shares = pd.concat(
        [
            counts.filter(regex="(?<!other)(?<!total)$").div(
                counts[f"{prefix}total"] - counts[f"{prefix}other"], axis=0
            )
            for prefix in ("coo_", "Water ")
            for counts in [census.filter(like=prefix)]
        ],
        axis=1,
    )
    indices_df = stages.read_zone_indices(
        spark, f"{tmp_path}/out/zone_indices_{SUFFIX}"
    )
    for name, block in (("census", shares), ("satellite", satellite)):
        expected = (
            fit_principal_component(block).score(block).rename("pc_1").reset_index()
        )
        assert_same_rows(
            indices_df.where(f"block = '{name}'").drop("block"), expected, 1e-7
        )
    assert (
        "x_2020_height__log"
        in Model.load(
            spark, f"{tmp_path}/out/estimate_zones_{SUFFIX}/model.json"
        ).coefficients
    )

    # The saved model includes its columns and log transforms, so rescoring the period reproduces the test zones' trends.
    model_path = f"{tmp_path}/out/estimate_zones_{SUFFIX}"
    path_args = [
        f"--{name.replace('_', '-')}={getattr(inputs, name)}"
        for name in updating.PeriodInputs._fields
    ]
    date_args = f"--start={PERIOD[0]}", f"--end={PERIOD[1]}"
    cli.main(
        argv := [
            "estimate_period",
            f"--model={model_path}",
            *path_args,
            f"--output-root={tmp_path}",
            *date_args,
        ]
    )
    rescored = pd.concat(
        map(pd.read_csv, (tmp_path / f"period_estimates_{SUFFIX}").glob("*.csv"))
    )
    holdout_df = (
        stages.read_estimates(spark, model_path)
        .where("sample = 'test'")
        .selectExpr("gnd_id", "trend AS estimate")
    )
    assert_same_rows(
        holdout_df,
        rescored.merge(holdout_df.toPandas().gnd_id)[holdout_df.columns],
        1e-7,
    )
    with pytest.raises(FileExistsError):
        cli.main(argv)


def test_undeclared_census_columns_warn_and_missing_totals_raise(spark, inputs):
    with pytest.warns(UserWarning, match="wat_stream, wat_other"):
        read_census(
            spark,
            inputs.census_features,
            ZoneColumns(["wat_piped", "wat_well", "wat_total"]),
        )
    with pytest.raises(ValueError, match="wat_total"):
        ZoneColumns(["wat_piped"])


def test_dropped_satellite_columns_emit_warning(spark, tmp_path):
    (path := tmp_path / "sky.csv").write_text(",gnd_id,Rain (mm),lights\n1,7,NA,3\n")
    with pytest.warns(UserWarning, match="x__c0$"):
        assert collect_by_key(read_satellite(spark, str(path))) == {7: (None, 3)}
    with pytest.warns(UserWarning, match="rain_mm_$"):
        assert collect_by_key(
            read_satellite(spark, str(path), ZoneColumns(satellite_columns=["lights"]))
        ) == {7: (3,)}


def test_only_census_index_categories_require_total_column(spark, inputs, tmp_path):
    (tmp_path / "sound.csv").write_text("gnd_id,age_old,car_none,car_total\n7,1,2,3\n")
    (tmp_path / "faulty.csv").write_text("gnd_id,age_old,car_none\n7,1,2\n")
    assert collect_by_key(read_census(spark, f"{tmp_path}/sound.csv")) == {7: (1, 2, 3)}
    invalid_inputs = inputs._replace(census_features=f"{tmp_path}/faulty.csv")
    with pytest.raises(ValueError, match="lack car_total$"):
        workflow.run_all_stages(spark, invalid_inputs, f"{tmp_path}/out", *PERIOD)
    assert not (tmp_path / "out").exists()


def test_backfill_counts_residents_for_profile_written_by_standalone_job(
    spark, tables, inputs, tmp_path
):
    profile_df = spark.createDataFrame(run_reference_sql("tower_features", tables))
    write_csv(
        profile_df, stages.period_folder(str(tmp_path), stages.TOWER_PROFILE, *PERIOD)
    )
    result_df = workflow.backfill_tower_features(
        spark, *inputs[:3], str(tmp_path), [Period(*PERIOD)]
    )
    home_tower_ids = run_reference_sql("home_tower", tables).to_pandas().home_tower_id
    assert_same_rows(
        result_df.selectExpr("home_tower_id", "resident_count AS count"),
        home_tower_ids.value_counts().reset_index(),
    )


def test_cli_requires_period(tables, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "prepare_calls", "--folder", tables])
    assert "required: --period" in capsys.readouterr().err


def test_invalid_dates_and_inputs_fail_before_writing_output(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="start before it ends"):
        workflow.run_all_stages(spark, inputs, str(tmp_path), *PERIOD[::-1])
    for invalid_path, columns in (
        (inputs.gnd_areas, STANDARD_COLUMNS),
        (inputs.cell_map, ZoneColumns()),
    ):
        with pytest.raises(ValueError, match="lacks required columns"):
            workflow.run_all_stages(
                spark,
                inputs._replace(satellite_features=invalid_path),
                str(tmp_path),
                *PERIOD,
                columns,
            )
    assert not get_modification_times(tmp_path)


def test_stage_does_not_read_or_overwrite_incomplete_output(spark, inputs, tmp_path):
    files.touch(spark, f"{tmp_path}/filtered_data_{SUFFIX}/part-cut-off.parquet")
    with pytest.raises(files.UnfinishedOutputError):
        stages.usage_features(spark, str(tmp_path), *PERIOD)
    with pytest.raises(FileExistsError):
        stages.prepare_calls(
            spark, inputs.voice_records, inputs.cell_map, str(tmp_path), *PERIOD
        )


def test_zone_features_reads_profile_with_uppercase_header(spark, tmp_path):
    file_contents = {
        "profile.csv": ",".join(schemas.TOWER_PROFILE.names).upper()
        + "\n007"
        + ",4" * 13,
        "pieces.csv": "gnd_id,tower_id,intersection_area\n1,007,25\n2,7,100",
        "areas.csv": "gnd_id,gnd_area\n1,100\n2,100",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    zones_df = stages.zone_features(
        spark, *(str(tmp_path / name) for name in (*file_contents, "out"))
    )
    assert collect_by_key(zones_df) == {1: (1,) * 13, 2: (None,) * 13}


def test_backfill_processes_only_missing_and_incomplete_periods(
    spark, inputs, tmp_path
):
    weeks = Period(*PERIOD).split(7)[:3]
    workflow.backfill_tower_features(spark, *inputs[:3], str(tmp_path), weeks[:1])
    files.touch(spark, f"{tmp_path}/all_features_{weeks[1].label}/part-cut-off.csv")
    completed_mtimes = get_modification_times(
        tmp_path / f"all_features_{weeks[0].label}"
    )
    profiles_df = workflow.backfill_tower_features(
        spark, *inputs[:3], str(tmp_path), weeks
    )
    assert (
        get_modification_times(tmp_path / f"all_features_{weeks[0].label}")
        == completed_mtimes
    )
    assert {
        row.period_start for row in profiles_df.where("resident_count > 0").collect()
    } == {
        20240205,
        20240212,
        20240219,
    }


def test_cli_runs_jobs_streams_and_queries(spark, tables, inputs, tmp_path):
    common_args = [
        "--voice-records",
        inputs.voice_records,
        "--cell-map",
        inputs.cell_map,
        "--start",
        PERIOD[0],
        "--end",
        PERIOD[1],
    ]
    cli.main(["prepare_calls", *common_args, "--output-root", str(tmp_path)])
    cli.main(
        [
            "stream_prepare_calls",
            *common_args,
            "--output",
            str(tmp_path / "stream"),
            "--files-per-batch",
            "2",
        ]
    )
    cli.main(
        [
            "query",
            "prepare_calls",
            "--folder",
            tables,
            "--period",
            ":".join(PERIOD),
            "--output",
            str(tmp_path / "asked"),
        ]
    )
    for output in (f"filtered_data_{SUFFIX}", "stream/calls", "asked"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / output)),
            run_reference_sql("prepare_calls", tables),
        )


@pytest.mark.parametrize(
    "command, names",
    [([], [job.__name__ for job in cli.JOBS]), (["query"], list(all_queries()))],
)
def test_cli_help_lists_all_commands(capsys, command, names):
    with pytest.raises(SystemExit):
        cli.main([*command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
