"""Shared fixtures: a local Spark session and small input tables that include edge-case rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_tables
from tests.support import get_data_folder
from zonesense.cluster import skew
from zonesense.cluster.session import start_session
from zonesense.graph import blocks, components


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+ExplicitGCInvokesConcurrent",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("zonesense-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def split_small_inputs():
    """Lower the partitioning thresholds so that small tables exercise the same code paths as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SLICE_ROWS", 10)
        patch.setattr(blocks, "MIN_BLOCK_LINKS", 20)
        patch.setattr(components, "MIN_TASK_LINKS", 20)
        yield


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    return write_edge_case_tables(
        get_data_folder("sf0.001"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def tables_in_parts(tables, tmp_path_factory) -> str:
    """Rewrite each input table as a directory of two numbered part files with no success marker."""
    target = tmp_path_factory.mktemp("parts")
    for source in Path(tables).glob("*.parquet"):
        table = pq.read_table(source)
        table_dir = target / source.name
        table_dir.mkdir()
        for i, part in enumerate([table[: len(table) // 2], table[len(table) // 2 :]]):
            pq.write_table(part, table_dir / f"part-000-{i}.parquet")
    return str(target)
