"""Tests that the Spark queries match their reference SQL definitions."""

from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, get_data_folder
from zonesense.llm import definitions, queries


def test_near_duplicates(spark):
    actual = queries.near_duplicates(spark, get_data_folder("sf0.001"))
    assert_same_rows(
        actual, run_reference_sql(definitions.NEAR_DUPLICATES_SQL, "sf0.001")
    )


def test_repeated_passages(spark):
    actual = queries.repeated_passages(spark, get_data_folder("sf0.001"))
    assert_same_rows(
        actual, run_reference_sql(definitions.REPEATED_PASSAGES_SQL, "sf0.001")
    )
