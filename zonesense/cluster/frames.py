"""Common DataFrame helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate_by(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side collection of rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def choose_partition_count(
    spark: SparkSession, row_count: int, least: int, most: int
) -> int:
    """Return a partition count that gives each partition at most ``most`` rows.

    Use more partitions, up to one per core, as long as each still gets at least ``least`` rows.
    """
    return max(
        1,
        math.ceil(row_count / most),
        min(spark.sparkContext.defaultParallelism, row_count // least),
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source``. Matching is case-insensitive."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
