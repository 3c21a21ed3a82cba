"""Readers for user-supplied census and satellite files. Columns are declared by the caller or inferred from headers."""

from __future__ import annotations

import logging
import re
import warnings
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.frames import require_columns
from zonesense.columns import ZoneColumns, is_in_census_index
from zonesense.sources import schemas
from zonesense.sources.tables import column_names, read_input

log = logging.getLogger(__name__)

# Matches the normalized name of an unnamed CSV column, such as the row index that statistics tools add.
_UNNAMED_COLUMN_PATTERN = re.compile(r"x__c\d+")


def read_census(
    spark: SparkSession, path: str, columns: ZoneColumns = ZoneColumns()
) -> DataFrame:
    """Read ``gnd_id`` and the declared count columns, or all named columns if none are declared.

    Fails if a census index category has no total column.
    """
    count_columns = replace(
        columns, census_columns=_resolve_columns(spark, path, columns.census_columns)
    ).census_columns
    if excluded_columns := [
        name for name in count_columns if not is_in_census_index(name)
    ]:
        log.info("the census index leaves out %s", ", ".join(excluded_columns))
    return read_input(spark, path, schemas.build_count_schema(*count_columns))


def read_satellite(
    spark: SparkSession, path: str, columns: ZoneColumns = ZoneColumns()
) -> DataFrame:
    """Read ``gnd_id`` and the declared feature columns, or all named columns if none are declared."""
    feature_columns = replace(
        columns,
        satellite_columns=_resolve_columns(spark, path, columns.satellite_columns),
    ).satellite_columns
    return read_input(spark, path, schemas.build_zone_schema(*feature_columns))


def _resolve_columns(
    spark: SparkSession, path: str, declared_columns: Sequence[str]
) -> Sequence[str]:
    """Return the columns to read in addition to ``gnd_id``, and warn about any other columns in the file."""
    require_columns(
        names := column_names(spark, path), ["gnd_id", *declared_columns], path
    )
    available_columns = [name for name in names if name != "gnd_id"]
    selected_columns = declared_columns or [
        name
        for name in available_columns
        if not _UNNAMED_COLUMN_PATTERN.fullmatch(name)
    ]
    if not selected_columns:
        raise ValueError(f"{path} has no columns beside gnd_id")
    if ignored_columns := [
        name for name in available_columns if name not in selected_columns
    ]:
        warnings.warn(
            f"{path} has undeclared or untitled columns that stay unread: {', '.join(ignored_columns)}",
            stacklevel=3,
        )
    return selected_columns
