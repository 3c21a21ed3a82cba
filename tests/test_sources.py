"""Tests for file round trips and rejection of malformed files. All malformed inputs are synthetic."""

from __future__ import annotations

import shutil
import struct
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_by_key,
    create_duckdb_connection,
    create_dataframe,
    make_ring,
    rows_scanned,
    settings,
    make_square,
)
from zonesense.operators.calls import filter_period
from zonesense.period import Period
from zonesense.queries.zones import exchange_feature_csv
from zonesense.sources import files, schemas
from zonesense.sources import tables as readers
from zonesense.sources.tables import (
    read_input,
    read_typed_csv,
    write_csv,
    write_parquet,
)

VALUE_SCHEMA = schemas.build_zone_schema("value")


def test_csv_preserves_finite_doubles_and_writes_na_otherwise(spark, tmp_path):
    finite_values = [0.0, -9999.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    result_df = write_csv(
        create_dataframe(
            spark, enumerate([*finite_values, None, nan, -inf], 2**62), VALUE_SCHEMA
        ),
        str(tmp_path / "out"),
    )
    assert [row.value for row in result_df.orderBy("gnd_id").collect()] == [
        *finite_values,
        None,
        None,
        None,
    ]
    assert (
        "".join(part.read_text() for part in (tmp_path / "out").glob("*.csv")).count(
            ",NA\n"
        )
        == 3
    )


def test_csv_preserves_edge_case_ids(spark, tmp_path):
    ids = [
        "",
        " 7 ",
        "007",
        "NA",
        "tower_id",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "#7",
    ]
    df = create_dataframe(
        spark, [(tower_id, 1.0) for tower_id in ids], "tower_id string, value double"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "out")), df)


def test_satellite_table_round_trips_through_csv(spark, tables):
    expected = create_duckdb_connection(tables).sql(
        "SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM satellite_features"
    )
    assert_same_rows(exchange_feature_csv(spark, tables), expected.df(), tolerance=0)


@pytest.mark.parametrize(
    "text", ["gnd_id,other\n1,2\n", "gnd_id,value\n1,two\n", "gnd_id,value\n1,2,3\n"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_typed_csv(spark, str(tmp_path / "bad.csv"), VALUE_SCHEMA).collect()


def test_csv_input_ignores_header_case_column_order_and_extra_columns(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("site,1K_cell,CELLID\nnorth,007, 12\n")
    (tmp_path / "values.csv").write_text(
        '"VALUE","name","GND_ID"\nNA,"a",7\n1.5,"b",1e+09\n-inf,"c",8\n'
    )
    assert collect_by_key(
        read_input(spark, str(tmp_path / "cells.csv"), schemas.CELL_MAP)
    ) == {" 12": ("007",)}
    assert collect_by_key(
        read_input(spark, str(tmp_path / "values.csv"), VALUE_SCHEMA)
    ) == {7: (None,), 10**9: (1.5,), 8: (-inf,)}


@pytest.mark.parametrize(
    "row, message",
    [("1,two", "value must be a number"), ("1.5,2", "must be a whole number")],
)
def test_invalid_numeric_input_raises(spark, tmp_path, row, message):
    (tmp_path / "values.csv").write_text(f"gnd_id,value\n{row}\n")
    with pytest.raises(Exception, match=message):
        read_input(spark, str(tmp_path / "values.csv"), VALUE_SCHEMA).collect()


@pytest.mark.parametrize(
    "call_time", ["20240205213000", "TIMESTAMP_NTZ '2024-02-05 21:30:00'"]
)
def test_input_columns_are_cast_to_schema_types(spark, tmp_path, call_time):
    values_sql = f"VALUES (2L, 'a', 77, 12, {call_time}, 60D), (2L, 'b', 77, 12, {call_time}, 0.5D)"
    write_parquet(
        spark.sql(values_sql).toDF(*map(str.upper, schemas.CALL_RECORDS.names)),
        str(tmp_path / "out"),
    )
    records_df = read_input(
        spark,
        str(tmp_path / "out"),
        schemas.CALL_RECORDS,
        Period("20240205", "20240206"),
    )
    assert records_df.filter("anumber = 'a'").collect() == [
        (2, "a", "77", "12", "20240205213000", 60)
    ]
    with pytest.raises(Exception, match="duration must be a whole number"):
        records_df.collect()


@pytest.mark.parametrize(
    "stored", ["time", "bigint(time)", "to_timestamp(time, 'yyyyMMddHHmmss')"]
)
def test_period_filter_is_pushed_down_for_each_call_time_type(spark, tmp_path, stored):
    days_df = spark.range(0, 360, 1, 12).selectExpr(
        "date_format(DATE '2024-01-01' + int(id), 'yyyyMMddHHmmss') AS time"
    )
    records_df = days_df.selectExpr("2", "'a'", "'b'", "'c'", stored, "1L").toDF(
        *schemas.CALL_RECORDS.names
    )
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        write_parquet(records_df, str(tmp_path / "out"))
    period = Period("20240205", "20240212")
    week_df = filter_period(
        read_input(spark, str(tmp_path / "out"), schemas.CALL_RECORDS, period), period
    )
    assert (week_df.count(), rows_scanned(week_df)) == (7, 30)


def test_numeric_period_filter_keeps_truncated_call_times_matched_as_strings(spark):
    rows = [
        (2024021,),
        (202402050,),
        (202402120,),
        (2024020612300000000,),
        (20240212000000,),
        (-20240206,),
    ]
    times_df = create_dataframe(spark, rows, "call_time long")
    period = Period("20240205", "20240212")
    string_matches_df = times_df.filter(period.holds("string(call_time)"))
    assert (
        string_matches_df.count()
        == string_matches_df.filter(period.may_hold_number()).count()
        == 3
    )


def test_csv_is_splittable_by_default_and_supports_multiline_option(spark, tmp_path):
    (tmp_path / "cells.csv").write_text(
        "cellid,1k_cell\n" + "".join(f"c{i},{i}\n" for i in range(20_000))
    )
    (tmp_path / "broken.csv").write_text('cellid,1k_cell\n"two\nlines",7\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        cells_df = read_input(spark, str(tmp_path / "cells.csv"), schemas.CELL_MAP)
        assert cells_df.rdd.getNumPartitions() > 2 and cells_df.count() == 20_000
    with settings(spark, {readers.MULTILINE_CONF_KEY: "true"}):
        assert collect_by_key(
            read_input(spark, str(tmp_path / "broken.csv"), schemas.CELL_MAP)
        ) == {"two\nlines": ("7",)}


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_spark_output_requires_success_marker(spark, tmp_path, write):
    write(create_dataframe(spark, [(1, 2.0)], VALUE_SCHEMA), str(tmp_path / "out"))
    (tmp_path / "out/_SUCCESS").unlink()
    with pytest.raises(files.UnfinishedOutputError):
        read_input(spark, str(tmp_path / "out"), VALUE_SCHEMA)
    with settings(spark, {readers.ACCEPT_UNMARKED_CONF_KEY: "true"}):
        assert collect_by_key(
            read_input(spark, str(tmp_path / "out"), VALUE_SCHEMA)
        ) == {1: (2,)}


@pytest.mark.parametrize("name", ["part-{}", "part-000-{}", "part-2024-02-0{}.snappy"])
def test_non_spark_parquet_does_not_require_success_marker(spark, tmp_path, name):
    for i in (1, 2):
        pq.write_table(
            create_arrow_table([(i, 2.0)], VALUE_SCHEMA),
            tmp_path / f"{name.format(i)}.parquet",
        )
    assert collect_by_key(read_input(spark, str(tmp_path), VALUE_SCHEMA)) == {
        1: (2,),
        2: (2,),
    }
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(files.UnfinishedOutputError):
        read_input(spark, str(tmp_path), VALUE_SCHEMA)


def test_parquet_input_missing_required_column_raises(spark, tmp_path):
    write_parquet(spark.range(1).toDF("gnd_id"), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="lacks required columns: value"):
        read_input(spark, str(tmp_path / "out"), VALUE_SCHEMA)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_writers_never_overwrite(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))


def test_set_aside_hides_folder_without_deleting_files(spark, tmp_path):
    files.touch(spark, str(tmp_path / "out" / "part"))
    files.set_aside(spark, str(tmp_path / "out"))
    assert files.list_names(spark, str(tmp_path)) == []
    assert len(list(tmp_path.glob("*/part"))) == 1


HOLE_RING = make_square(2.1, 2, 1)[::-1]
ZONES = {
    -(2**63): [[make_square(0.1, 0, 10), HOLE_RING], [make_square(-20, 0, 2)]],
    2**63 - 1: [[make_square(0, 0, 10)[:0:-1], HOLE_RING[::-1]]],
    3: [
        [make_ring((0, 0), (1, 1), (0, 0)), HOLE_RING],
        [make_square(5, 5, 1), make_square(5.5, 5.5, 0.01)],
    ],
    4: [[make_ring((0, 0), (1, 1), (0, 0))]],
    5: None,
}


@pytest.fixture
def foreign_shapefile(tmp_path):
    """Build a shapefile from raw bytes: a triangle, a deleted record and a null shape, keyed by the second field."""
    triangle = struct.pack("<i4d3i8d", 5, 0, 0, 1, 1, 1, 4, 0, 0, 0, 0, 1, 1, 0, 0, 0)
    shp_body, shx_body = b"", b""
    for record_number, shape in enumerate([triangle, triangle, bytes(4)], 1):
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(shape) // 2)
        shp_body += struct.pack(">2i", record_number, len(shape) // 2) + shape
    for suffix, body in (("shp", shp_body), ("shx", shx_body)):
        header = struct.pack(
            ">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2
        ) + struct.pack("<2i64x", 1000, 5)
        (tmp_path / f"zones.{suffix}").write_bytes(header + body)
    fields = struct.pack("11sc4x2B14x", b"NAME", b"C", 3, 0) + struct.pack(
        "11sc4x2B14x", b"CODE_7", b"N", 5, 2
    )
    dbf_bytes = (
        struct.pack("<B3xI2H20x", 3, 3, 97, 9)
        + fields
        + b"\r"
        + b" one 1.00"
        + b"*two 2.00"
        + b" six 6.00"
    )
    (tmp_path / "zones.dbf").write_bytes(dbf_bytes)
    return tmp_path / "zones.shp"
