"""Test that shards are balanced with contiguous slots, and that label propagation reduces the edge cut."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_data_folder, create_dataframe
from zonesense.llm import queries
from zonesense.llm.sharding import (
    compute_migration_quotas,
    shard_documents,
    build_shard_manifest,
)


def assert_balanced_and_contiguous(manifest_pdf: pd.DataFrame, num_shards: int) -> None:
    shard_sizes = (
        manifest_pdf.groupby("shard")["size"]
        .sum()
        .reindex(range(num_shards), fill_value=0)
    )
    assert shard_sizes.sum() == manifest_pdf["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= manifest_pdf["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest_pdf.groupby("shard").slot
    )


def test_label_propagation_finds_planted_communities(spark):
    rng = random.Random(1)
    doc_ids = rng.sample(range(10**6), 240)
    edges = [
        (doc_ids[i], doc_ids[i // 20 * 20 + rng.randrange(20)])
        for i in range(240)
        for _ in range(4)
    ]
    edges += [tuple(rng.sample(doc_ids, 2)) for _ in range(20)]
    docs_df = documents(spark, [(doc_id, f"{doc_id:07}") for doc_id in doc_ids])
    links_df = create_dataframe(
        spark, [*edges, (doc_ids[0], None), (doc_ids[0], -1)], "src long, dst long"
    )

    def compute_edge_cut_ratio(num_iterations: int) -> float:
        manifest_pdf = (
            build_shard_manifest(docs_df, 4, links_df, num_iterations)
            .toPandas()
            .set_index("doc_id")
        )
        assert_balanced_and_contiguous(manifest_pdf, 4)
        return np.mean(
            [manifest_pdf.shard[src] != manifest_pdf.shard[dst] for src, dst in edges]
        )

    assert compute_edge_cut_ratio(10) < compute_edge_cut_ratio(0) / 2


def test_oversized_group_is_split_regardless_of_partitioning(spark):
    rows = [(i, generate_text(0 if i % 3 == 0 else i, 30)) for i in range(300)]
    manifest_df = build_shard_manifest(documents(spark, rows), 12)
    assert_balanced_and_contiguous(manifest_df.toPandas(), 12)
    assert manifest_df.where("doc_id % 3 = 0").select("shard").distinct().count() <= 6
    assert_same_rows(
        manifest_df,
        build_shard_manifest(documents(spark, rows[::-1], partitions=5), 12),
    )


def test_migration_quotas_allow_swaps_and_share_spare_capacity():
    demand = np.array([[0.0, 4, 6], [1, 3, 6], [0, 0, 4]])
    assert compute_migration_quotas(demand, np.full(3, 10.0)).tolist() == [
        [0, 1, 3],
        [1, 0, 3],
        [0, 0, 0],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = shard_documents(create_edge_case_documents(spark), 3).collect()
    assert sorted(map(repr, ((row.doc_id, row.text) for row in rows))) == sorted(
        map(repr, EDGE_CASE_ROWS)
    )
    manifest_rows = [
        (row.shard, row.slot, len((row.text or "").encode()) + 8) for row in rows
    ]
    assert_balanced_and_contiguous(
        pd.DataFrame(manifest_rows, columns=["shard", "slot", "size"]), 3
    )
    assert shard_documents(create_edge_case_documents(spark, []), 3).collect() == []


def test_balanced_shards_query_colocates_duplicate_texts(spark):
    texts = load_texts("sf0.01")
    manifest_pdf = (
        queries.balanced_shards(spark, get_data_folder("sf0.01"))
        .toPandas()
        .set_index("doc_id")
        .loc[list(texts)]
    )
    assert list(zip(manifest_pdf["size"], manifest_pdf.text_crc32)) == [
        (len(text.encode()) + 8, zlib.crc32(text.encode())) for text in texts.values()
    ]
    assert_balanced_and_contiguous(manifest_pdf, 24)
    shard_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.max() < 1.05 * shard_sizes.min()
    assert (manifest_pdf.groupby("text_crc32").shard.nunique() > 1).sum() <= 1
