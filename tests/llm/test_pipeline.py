"""Integration tests that verify each pipeline stage's output propagates to the next stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    mutate_text,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_data_folder, create_dataframe
from zonesense.llm.queries import read_table
from zonesense.llm.tokens import Vocabulary


def collect_stage_results(spark, docs, folder, scratch_dir) -> list[list]:
    results, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(str(scratch_dir / name))
        docs = spark.read.parquet(str(scratch_dir / name))
        results.append(docs.collect())
    return results


def test_injected_defects_are_removed_by_the_expected_stage(spark, tmp_path):
    passage = generate_text(1, 51)
    folder = get_data_folder("sf0.01")
    injected_texts = {
        -1: generate_text(2, 400),
        -2: generate_text(2, 400),
        -3: mutate_text(generate_text(2, 400), 1, 3),
        -4: f"{generate_text(3, 100)}({passage}){generate_text(4, 100)}",
        -5: f"{generate_text(5, 100)}[{passage}]{generate_text(6, 100)}",
        -6: generate_text(7, 100).replace(" ", "### "),
        -7: "too short",
    }
    base_docs = read_table(spark, folder, "documents")
    rows = [
        (doc_id, text, "en", "src1", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = base_docs.union(create_dataframe(spark, rows, base_docs.schema))
    filtered, deduplicated, trimmed, mixed, pieces = collect_stage_results(
        spark, docs, folder, tmp_path
    )

    assert {row.doc_id for row in filtered if row.doc_id < 0} == {-1, -2, -3, -4, -5}
    clusters = brute.find_near_duplicate_clusters(
        {row.doc_id: row.text for row in filtered}, 5
    )
    assert sorted(deduplicated) == sorted(
        row for row in filtered if clusters[row.doc_id][1] == row.doc_id
    )
    texts = {row.doc_id: row.text for row in trimmed}
    assert {doc_id: text for doc_id, text in texts.items() if doc_id < 0} == {
        doc_id: injected_texts[doc_id].replace(passage, "") for doc_id in (-3, -4, -5)
    }
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        for row in trimmed + mixed
    )
    assert max(Counter((row.doc_id, row.text) for row in mixed).values()) in (2, 3)
    encode = Vocabulary.load().encoder()
    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(encode(row.text))
    for piece in pieces:
        token_counts[piece.doc_id] -= piece.length
    assert not any(token_counts.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, rows):
    docs = create_edge_case_documents(spark, rows)
    *intermediate_dfs, final_df = (
        stage(spark, docs, get_data_folder("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in intermediate_dfs)
    assert all(
        bool(result.collect()) == bool(rows) for result in (*intermediate_dfs, final_df)
    )


def test_end_to_end_run_produces_packed_sequences(spark):
    pieces = corpus_pipeline.run(spark, get_data_folder("sf0.001")).collect()
    assert pieces and all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )
