"""Tests that I-Match fingerprints depend only on lexicon terms and that their similarity reflects text overlap."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, final_plan, create_dataframe
from zonesense.llm import imatch
from zonesense.llm.imatch import (
    fingerprint_to_hex,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)

TEXTS = [f"the {generate_text(seed, 200)} only{seed}" for seed in range(300)]
TEST_IDF_BAND = math.log(2), math.log(200)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)), TEST_IDF_BAND)


def compute_similarity_to_first(spark, lexicon, texts: list[str | None]) -> list[float]:
    fingerprints = collect_by_key(
        with_fingerprint(documents(spark, enumerate(texts)), lexicon).drop("text")
    )
    pairs = create_dataframe(
        spark,
        [(*fingerprints[0], *fingerprints[i]) for i in range(len(texts))],
        "a array<long>, b array<long>",
    )
    return [
        value
        for (value,) in pairs.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_lexicon_has_exact_document_frequencies_within_idf_band(lexicon):
    doc_freqs = Counter(word for text in TEXTS for word in set(text.split()))
    assert sorted(row.documents for row in lexicon.collect()) == sorted(
        n for n in doc_freqs.values() if 2 <= n <= 150
    )


def test_fingerprint_ignores_order_case_repeats_and_out_of_band_terms(spark, lexicon):
    reworded = "THE, the; unheard-of " + ". ".join(TEXTS[0].upper().split()[-2::-1] * 2)
    assert compute_similarity_to_first(spark, lexicon, [TEXTS[0], reworded]) == [1, 1]


def test_similarity_decreases_as_more_words_change(spark, lexicon):
    texts = [
        TEXTS[0],
        *(mutate_text(TEXTS[0], 1, n_edits) for n_edits in (2, 20, 100)),
        TEXTS[1],
    ]
    identical, minor_edit, moderate_edit, major_edit, unrelated = (
        compute_similarity_to_first(spark, lexicon, texts)
    )
    assert identical > minor_edit > moderate_edit > major_edit > unrelated == 0


def test_broadcast_and_non_broadcast_paths_match_without_python_udfs(
    spark, lexicon, monkeypatch
):
    docs = documents(spark, enumerate(TEXTS[:20]))
    expected = collect_by_key(with_fingerprint(docs, lexicon))
    plan = final_plan(with_fingerprint(docs, lexicon))
    assert "Join" not in plan and " AS cells#" not in plan
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert collect_by_key(with_fingerprint(docs, lexicon)) == expected
    plan += final_plan(with_fingerprint(docs, lexicon))
    assert not any(operator in plan for operator in ("Python", "InArrow", "Pandas"))


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, lexicon):
    assert compute_similarity_to_first(spark, lexicon, ["", None, "the", "?"]) == [
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("broadcast_terms", [0, imatch.MAX_BROADCAST_TERMS])
def test_heavily_duplicated_text_stays_similar_to_its_edits(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", broadcast_terms)
    lexicon = build_lexicon(documents(spark, enumerate(TEXTS + TEXTS[:1] * 150)))
    spliced = " ".join(TEXTS[0].split()[:160] + TEXTS[1].split()[:40])
    texts = [
        TEXTS[0],
        TEXTS[0].upper().replace(" ", "  "),
        mutate_text(TEXTS[0], 1, 2),
        spliced,
        TEXTS[1],
    ]
    identical, reformatted, minor_edit, moderate_edit, unrelated = (
        compute_similarity_to_first(spark, lexicon, texts)
    )
    assert 1 == identical == reformatted >= minor_edit > moderate_edit > unrelated == 0


@pytest.mark.parametrize("broadcast_terms", [0, imatch.MAX_BROADCAST_TERMS])
def test_similarity_ranks_near_duplicates_with_only_high_frequency_terms(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", broadcast_terms)
    lexicon = build_lexicon(
        documents(
            spark,
            enumerate(
                TEXTS + [mutate_text(TEXTS[0], seed, 1) for seed in range(2, 152)]
            ),
        )
    )
    texts = [
        TEXTS[0],
        f" {TEXTS[0].upper()}!",
        mutate_text(TEXTS[0], 1, 2),
        mutate_text(TEXTS[0], 1, 20),
        TEXTS[1],
    ]
    identical, reformatted, minor_edit, moderate_edit, unrelated = (
        compute_similarity_to_first(spark, lexicon, texts)
    )
    assert 1 == identical == reformatted > minor_edit > moderate_edit > unrelated == 0


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    fingerprints = (
        with_fingerprint(docs, build_lexicon(docs, (0, 10)))
        .select("text", fingerprint_to_hex(F.col("fingerprint")))
        .collect()
    )
    assert len(fingerprints) == len(EDGE_CASE_ROWS)
    assert (
        len({row[1] for row in fingerprints})
        == len({(row[0] or "", row[1]) for row in fingerprints})
        == 11
    )
    empty_df = create_edge_case_documents(spark, [])
    assert with_fingerprint(empty_df, build_lexicon(empty_df)).collect() == []
