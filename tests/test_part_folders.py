"""Check that jobs read tables written by external tools as numbered part files with no success marker."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from zonesense.queries import definitions
from zonesense.queries.catalog import all_queries

QUERIES = [
    "backfill_weekly_tower_features",
    "mobility_features",
    "grid_towers",
    "prepare_calls",
    "estimate_next_period",
    "repair_zone_topology",
    "record_quality_report",
    "social_features",
    "stream_home_towers",
    "stream_prepare_calls",
    "stream_social_features",
    "stream_tower_traffic",
    "stream_usage_features",
    "prepare_model_data",
    "stream_zone_features",
    "tower_features",
    "usage_features",
    "voronoi_cells",
    "zone_features_from_coordinates",
    "zone_features",
    "zone_indices",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_reads_numbered_part_files(spark, tables, tables_in_parts, name):
    actual = all_queries()[name](spark, tables_in_parts).toArrow()
    assert actual.num_rows
    if name in definitions.names():
        assert_same_rows(actual, run_reference_sql(name, tables))
