"""Tests that LSH Forest near-duplicate clusters match a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm import brute
from tests.llm.corpus import (
    documents,
    mutate_text,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, get_data_folder, create_dataframe
from zonesense.llm import near_duplicates, queries
from zonesense.llm.near_duplicates import (
    drop_near_duplicates,
    find_candidate_neighbours,
    with_near_duplicate_clusters,
)

ORIGINAL_TEXT = generate_text(1, 200)
DUPLICATE_SCENARIOS = {
    "close copies": [mutate_text(ORIGINAL_TEXT, seed, 2) for seed in range(150)],
    "copies that resemble only the original": [
        *(mutate_text(ORIGINAL_TEXT, seed, 10) for seed in range(150)),
        ORIGINAL_TEXT,
    ],
    "one pair among pages of a template": [
        *(mutate_text(ORIGINAL_TEXT, seed, 12) for seed in range(150)),
        mutate_text(mutate_text(ORIGINAL_TEXT, 77, 12), 1000, 11),
    ],
    "a chain": [
        " ".join(generate_text(2, 700).split()[start : start + 100])
        for start in range(0, 600, 10)
    ],
    "cuts and edits of every depth": [
        mutate_text(ORIGINAL_TEXT[: 700 + 5 * seed], seed, seed % 9)
        for seed in range(120)
    ],
}


def collect_clusters(docs, **kwargs) -> dict:
    return collect_by_key(
        with_near_duplicate_clusters(docs, **kwargs).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


@pytest.mark.parametrize("family", DUPLICATE_SCENARIOS)
def test_clusters_match_brute_force_in_dense_regions(spark, monkeypatch, family):
    monkeypatch.setattr(near_duplicates, "SORT_SLICE_NODES", 20)
    texts = dict(
        enumerate(
            [
                *DUPLICATE_SCENARIOS[family],
                *(generate_text(seed, 60) for seed in range(10, 30)),
            ]
        )
    )
    assert collect_clusters(
        documents(spark, texts.items()), shingle_words=2
    ) == brute.find_near_duplicate_clusters(texts, 2)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {1: " ".join(words), 2: " ".join(words[:84]), 3: " ".join(words[21:])}
    texts |= {4: "Short  ONE", 5: "short\tone", 6: "short", 7: "É", 8: "é"}
    assert collect_clusters(
        documents(spark, texts.items())
    ) == brute.find_near_duplicate_clusters(texts, 5)
    assert [
        component_id
        for _, component_id in brute.find_near_duplicate_clusters(texts, 5).values()
    ] == [1, 1, 3, 4, 4, 6, 7, 8]


def test_prefix_depth_adapts_to_region_density(spark):
    leading_bytes = [(1, 0x10), (2, 0x10), (3, 0x10), (0, 0x20), (5, 0x30)]
    dense_rows = [
        (7, node, leading_byte << 56 | node, 5) for node, leading_byte in leading_bytes
    ]
    sparse_rows = [(8, node, node << 56, 3) for node in (11, 12, 13)]
    members = create_dataframe(
        spark,
        dense_rows + sparse_rows,
        "root long, node long, tail long, population long",
    )
    candidates = dict(find_candidate_neighbours(members, leaf_size=3).collect())
    assert candidates == {2: [1], 3: [2, 1, 0], 5: [0], 12: [11], 13: [12, 11]}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_near_duplicate_clusters(create_edge_case_documents(spark)).collect()
    assert Counter(
        (row.doc_id, row.component_id) for row in rows if row.doc_id in (None, 1, 6, 7)
    ) == Counter(
        [(1, 1), (1, 1), (1, 1), (None, None), (None, -5), (None, None), (6, 6), (7, 7)]
    )
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 1, None, None, -5, 2**62, *range(6, 13)]
    )
    assert drop_near_duplicates(create_edge_case_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute.find_near_duplicate_clusters(load_texts("sf0.01"), 2)
    actual = collect_by_key(queries.near_duplicates(spark, get_data_folder("sf0.01")))
    assert actual == {
        doc_id: (n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    }
