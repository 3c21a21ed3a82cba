"""Shared test helpers for locating data, building small inputs and comparing rows in any order."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonesense.queries import definitions
from zonesense.sources.schemas import INPUT_TABLES


def get_data_folder(name: str) -> str:
    """Return the path to the named folder of input tables under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_duckdb_connection(
    folder: str, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in ``folder``.

    Keyword arguments override tables by name.
    """
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder, f"{name}.parquet")
        if name in overrides or path.exists():
            connection.register(
                name, overrides[name] if name in overrides else pq.read_table(path)
            )
    return connection


def run_reference_sql(name: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return pa.table(
        create_duckdb_connection(folder, **overrides).sql(definitions.build_query(name))
    )


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def build_lattice_pairs(side: int) -> list[tuple[int, int]]:
    """Return pairs of adjacent cells, including diagonals, in a square grid numbered in row-major order."""
    pairs = combinations(range(side**2), 2)
    return [
        (a, b)
        for a, b in pairs
        if b // side - a // side <= 1 and abs(a % side - b % side) <= 1
    ]


def create_edges_df(spark: SparkSession, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Create an edge DataFrame containing each pair in both directions."""
    return create_dataframe(
        spark, [*pairs, *((b, a) for a, b in pairs)], "src long, dst long"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def rows_scanned(rows: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows its file scan passes to the filters."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def make_ring(*points: tuple[float, float]) -> list[dict]:
    """Build a polygon ring from the points without closing or reordering them."""
    return [{"x": float(x), "y": float(y)} for x, y in points]


def make_square(x: float, y: float, side: float) -> list[dict]:
    """Build a closed, clockwise square ring with its lower-left corner at ``(x, y)``."""
    return make_ring((x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y))


def collect_by_key(rows: DataFrame, keys: int = 1) -> dict:
    """Collect a DataFrame into a dict mapping the first ``keys`` columns to the rest. Keys must be unique."""
    collected = [tuple(row) for row in rows.collect()]
    values_by_key = {
        (row[0] if keys == 1 else row[:keys]): row[keys:] for row in collected
    }
    assert len(values_by_key) == len(collected)
    return values_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Floating-point values may differ by ``tolerance``, but null and NaN are treated as distinct.
    """
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def _to_arrow(rows: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    return (
        pa.Table.from_pandas(rows, preserve_index=False)
        if isinstance(rows, pd.DataFrame)
        else rows
    )
