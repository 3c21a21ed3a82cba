"""Parquet and CSV table I/O. Readers take an explicit schema, and writers fail rather than overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from zonesense.cluster.frames import require_columns
from zonesense.columns import plain_name
from zonesense.functions.numeric import finite_or_null
from zonesense.period import Period
from zonesense.sources import files

CSV_NULL_VALUE = "NA"
INDEXED_PAGE_ROWS = 1_000
# Session configs, both off by default: allow multiline CSV values, and accept directories without a _SUCCESS marker.
MULTILINE_CONF_KEY = "spark.zonesense.input.lineBreaks"
ACCEPT_UNMARKED_CONF_KEY = "spark.zonesense.input.acceptUnmarked"

# Maps source headers to the column names used in this project.
_HEADER_ALIASES = {"1k_cell": "cell_1k", "pc1": "pc_1"}
# Streaming output has no _SUCCESS marker; Spark reads only the files committed to this metadata log.
_STREAM_METADATA_DIR = "_spark_metadata"
# Part file names include the job UUID (Spark) or the task type (MapReduce). Both write _SUCCESS on completion.
_JOB_FILE_PATTERNS = (
    "_temporary",
    "part-*-????????-????-????-????-????????????*",
    "part-[mr]-*",
    "part-*.csv",
    "part-*-*.csv.*",
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(path)


def read_text_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the given CSV columns as strings, ignoring header order, header case and extra columns.

    ``multiline`` allows line breaks in values, but prevents Spark from splitting a file across tasks.
    """
    use_multiline = multiline or _is_conf_enabled(spark, MULTILINE_CONF_KEY)
    # Use a nullValue that never occurs, so an empty field is null while a quoted empty field stays an empty ID.
    df = spark.read.csv(
        path,
        nullValue="\0",
        multiLine=use_multiline,
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
    return _select_by_normalized_names(df, columns, path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``. The scan fails if a header or value does not match the schema.

    String IDs may contain line breaks, so schemas with string ID columns are read in multiline mode. Each part file
    is then read by a single task, just as it was written.
    """
    id_columns = [
        name
        for name in _columns_of_type(schema, StringType)
        if name.lower().endswith("_id")
    ]
    df = spark.read.csv(
        path,
        schema,
        nullValue=CSV_NULL_VALUE,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=bool(id_columns),
        **_CSV_OPTIONS,
    )
    # IDs are never null, so NA in an ID column is a literal value.
    return df.fillna(CSV_NULL_VALUE, id_columns) if id_columns else df


def read_input(
    spark: SparkSession, path: str, schema: StructType, period: Period | None = None
) -> DataFrame:
    """Read a Parquet or CSV input, eagerly validating that it is fully written and has the required columns.

    Extra columns are ignored. Numeric IDs, and call times stored as numbers or timestamps, are cast to the strings
    the schema declares. Filters on those strings cannot be pushed down, so pass ``period`` to let the scan skip
    files outside it.
    """
    if _requires_success_marker(spark, path):
        files.require_committed(spark, path)
    if not _is_csv(spark, path):
        return _read_parquet_by_name(spark, path, schema, period)
    if _columns_of_type(schema, StringType) == schema.names:
        return read_text_csv(spark, path, schema.names)
    return _read_csv_by_name(spark, path, schema)


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the normalized column names of a Parquet or CSV input."""
    return _normalize_column_names(
        spark.read.csv(path, **_CSV_OPTIONS)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    indexed_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return the written table.

    With ``indexed_by``, files are sorted by that column and use small pages, so filters on it can skip most pages.
    """
    # Rebalance to write few files per partition directory while still splitting partitions too large for one task.
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = _create_writer(
        output_df.sortWithinPartitions(indexed_by) if indexed_by else output_df, path
    )
    if indexed_by:
        writer = writer.option("parquet.page.row.count.limit", INDEXED_PAGE_ROWS)
    writer.parquet(path, partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new CSV directory and return the written table. Nulls and non-finite numbers become ``NA``."""
    double_columns = _columns_of_type(rows.schema, DoubleType)
    cleaned_df = rows.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name in double_columns else name
            for name in rows.columns
        )
    )
    _create_writer(cleaned_df, path).csv(path, nullValue=CSV_NULL_VALUE, **_CSV_OPTIONS)
    return read_typed_csv(rows.sparkSession, path, rows.schema)


def _is_conf_enabled(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, "false").lower() == "true"


def _requires_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is Spark or MapReduce batch output that is missing a required ``_SUCCESS`` marker.

    Numbered Parquet part files from other tools never come with a marker, so they are exempt.
    """
    if (
        _is_conf_enabled(spark, ACCEPT_UNMARKED_CONF_KEY)
        or not files.exists(spark, path)
        or files.is_committed(spark, path)
    ):
        return False
    if files.exists(spark, f"{path}/{_STREAM_METADATA_DIR}"):
        return False
    return files.glob_exists(spark, f"{path}/{{{','.join(_JOB_FILE_PATTERNS)}}}")


def _normalize_column_names(df: DataFrame) -> list[str]:
    return [
        _HEADER_ALIASES.get(header.lower()) or plain_name(header)
        for header in df.columns
    ]


def _select_by_normalized_names(
    df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    require_columns(names := _normalize_column_names(df), columns, path)
    return df.toDF(*names).select(*columns)


def _read_parquet_by_name(
    spark: SparkSession, path: str, schema: StructType, period: Period | None
) -> DataFrame:
    df = _select_by_normalized_names(spark.read.parquet(path), schema.names, path)
    if period and isinstance(
        call_time_type := df.schema["call_time"].dataType, IntegralType
    ):
        df = df.filter(period.may_hold_number())
    elif period and isinstance(call_time_type, TimestampType | TimestampNTZType):
        df = df.filter(period.holds_timestamp(call_time_type.simpleString()))
    return df if df.schema == schema else _cast_to_schema(df, schema)


def _read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if (
        files.is_committed(spark, path)
        and spark.read.csv(path, **_CSV_OPTIONS).columns == schema.names
    ):
        return read_typed_csv(spark, path, schema)
    # Other tools write numbers that Spark's CSV parser rejects but a cast accepts, such as nan and the ID 1e+09.
    return _cast_to_schema(read_text_csv(spark, path, schema.names), schema)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast each to its declared type."""
    cast_exprs = (
        _build_cast_sql(field.name, df.schema[field.name].dataType, field.dataType)
        for field in schema
    )
    return df.selectExpr(*cast_exprs).toDF(*schema.names)


def _build_cast_sql(name: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL cast expression. Numeric casts raise on non-numeric strings, and integer casts also on fractions."""
    if isinstance(source_type, TimestampType | TimestampNTZType) and isinstance(
        target_type, StringType
    ):
        return f"date_format({name}, 'yyyyMMddHHmmss')"
    if source_type == target_type or not isinstance(target_type, NumericType):
        return f"CAST({name} AS {target_type.simpleString()})"
    if isinstance(target_type, IntegralType):
        decimal_expr = f"try_cast({name} AS DECIMAL(28, 9))"
        type_label = "a whole number"
        cast_expr = f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {target_type.simpleString()}) END"
    else:
        cast_expr = f"try_cast({name} AS DOUBLE)"
        type_label = "a number"
    has_value = (
        f"{name} NOT IN ('', '{CSV_NULL_VALUE}')"
        if isinstance(source_type, StringType)
        else f"{name} IS NOT NULL"
    )
    return f"CASE WHEN {has_value} THEN coalesce({cast_expr}, raise_error(concat('{name} must be {type_label}: ', {name}))) END"


def _create_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    files.require_absent(rows.sparkSession, path)
    return rows.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    normalized_path = path.rstrip("/").lower()
    if normalized_path.endswith(".parquet"):
        return False
    return normalized_path.endswith((".csv", ".csv.gz")) or files.glob_exists(
        spark, f"{path}/*.{{csv,csv.gz}}"
    )


def _columns_of_type(schema: StructType, data_type: type) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, data_type)]
