"""Test that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from zonesense.queries import definitions
from zonesense.queries.catalog import all_queries


@pytest.mark.parametrize(
    "name", sorted(all_queries().keys() & set(definitions.names()))
)
def test_query_matches_reference_sql(spark, tables, name):
    assert_same_rows(
        all_queries()[name](spark, tables), run_reference_sql(name, tables)
    )
