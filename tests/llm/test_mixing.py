"""Tests that source mixing meets its targets and that the output blocks and documents contain the expected words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_data_folder, create_dataframe
from zonesense.llm import mixing, queries
from zonesense.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    sample_shard_counts,
)
from zonesense.llm.permutation import permute_indices

WEIGHTS = {"large": 1, "middle": 2, None: 3, "unwanted": 0}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["large"] * 60 + ["middle"] * 25 + [None] * 4 + ["unwanted"] * 5
    rows = [
        (doc_id, " ".join(f"{doc_id}.{i}" for i in range(doc_id * 7 % 45)), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_dataframe(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, block_words=16, shard_blocks=10)


@given(st.integers(1, 3000), st.integers(0, 2**40))
@settings(deadline=None)
def test_permutation_is_bijective(size, key):
    assert sorted(permute_indices(np.arange(size), size, [key])) == list(range(size))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    first, second = (permute_indices(np.arange(5000), 5000, [key]) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([first, second, np.arange(5000), np.roll(first, 1)])[0, 1:]
        ).max()
        < 0.06
    )
    assert permute_indices(np.array([17, 4321]), 5000, [1]).tolist() == [
        first[17],
        first[4321],
    ]


def test_redistributes_excess_from_capped_sources():
    targets = allocate_capped_targets(
        np.array([1.0, 2, 3, 1]), np.array([900, 330, 30, 0]), 600
    )
    assert targets.tolist() == [240, 330, 30, 0]


def test_shard_counts_are_multinomial_and_sum_to_totals():
    draws = np.array([50_000, 30_000, 20_050, 0])
    offsets, counts = np.stack(
        [sample_shard_counts(draws, shard, 100, seed=1) for shard in range(1001)],
        axis=1,
    )
    assert counts.sum(axis=1).tolist() == [100] * 1000 + [50]
    assert np.array_equal(offsets + counts, counts.cumsum(axis=0)) and np.array_equal(
        counts.sum(axis=0), draws
    )
    assert counts[:-1].var(axis=0) == pytest.approx([25, 21, 16, 0], rel=0.15)


def test_sources_meet_targets_without_repeating_words_within_an_epoch(mix):
    sources = mix.usage().toPandas().fillna({"source": "null"}).groupby("source")
    assert (sources.taken.sum() - sources.target.first()).abs().max() <= 8
    assert sources.taken.sum()["null"] == 3 * sources["size"].sum()["null"]
    counts = Counter(
        (row.source, word)
        for row in mix.documents().collect()
        for word in row.text.split()
    )
    for name, expected in {
        "large": {1},
        "middle": {2, 3},
        None: {3},
        "unwanted": set(),
    }.items():
        assert {
            count for (source, _), count in counts.items() if source == name
        } == expected


def test_blocks_documents_and_usage_are_consistent(mix):
    blocks = mix.blocks().collect()
    words_by_block = [
        [word for part in block.parts for word in part.text.split()] for block in blocks
    ]
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert (
        max(map(len, words_by_block)) == 16
        and sum(len(words) < 16 for words in words_by_block) <= 5
    )
    word_counts = Counter(word for words in words_by_block for word in words)
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    usage_by_doc = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    assert (
        Counter(int(word.split(".")[0]) for word in word_counts.elements())
        == usage_by_doc
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    assert_same_rows(
        mix_sources(
            docs.repartition(5), WEIGHTS, block_words=16, shard_blocks=10
        ).usage(),
        mix.usage(),
    )
    assert (
        mix_sources(docs, WEIGHTS, block_words=16, seed=1)
        .usage()
        .exceptAll(mix.usage())
        .count()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    full_mix = mix_sources(
        create_edge_case_documents(spark), queries.cycling_weights, max_epochs=1
    )
    assert all(row.taken == row.size for row in full_mix.usage().collect())
    assert full_mix.usage().count() == len(EDGE_CASE_ROWS)
    assert full_mix.documents().columns == create_edge_case_documents(spark).columns
    assert Counter(
        (row.doc_id, row.text) for row in full_mix.documents().collect()
    ) == Counter(row for row in EDGE_CASE_ROWS if brute.split_words(row[1]))
    for rows in ([], [(1, None)]):
        empty_mix = mix_sources(
            create_edge_case_documents(spark, rows), queries.cycling_weights
        )
        assert (empty_mix.usage().count(), empty_mix.documents().count()) == (
            len(rows),
            0,
        )


def test_query_assigns_source_weights_in_code_point_order(spark):
    usage = queries.source_mix(spark, get_data_folder("sf0.01")).toPandas()
    assert dict(zip(usage.doc_id, usage["size"])) == {
        k: len(brute.split_words(v)) for k, v in load_texts("sf0.01").items()
    }
    sources = usage.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = 1 + np.arange(len(sources)) % 3
    assert (
        sources["size"].equals(sources.source_size)
        and (usage.taken <= 3 * usage["size"]).all()
    )
    assert sources.target.sum() == pytest.approx(usage["size"].sum())
    scale = (sources.target / weights).max()
    assert sources.target.tolist() == pytest.approx(
        np.minimum(scale * weights, 3 * sources["size"]).tolist()
    )
    assert (sources.taken - sources.target).abs().max() <= 128


def test_spans_of_duplicate_rows_are_not_collected_into_one_list(spark, monkeypatch):
    def report_span_counts(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                [str(len(row_starts))] * len(row_starts)
                for row_starts in starts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    text = generate_text(1, 10)
    mix = mix_sources(
        create_edge_case_documents(spark, [(1, text)] * 300),
        {"web": 1},
        share=2,
        block_words=4,
    )
    assert [row.text for row in mix.documents().collect()] == [text] * 600
    monkeypatch.setattr(mixing, "_passages", report_span_counts)
    assert {row.text for row in mix.documents().collect()} == {"2"}
