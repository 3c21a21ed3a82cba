"""Test the toxicity classifier on held-out texts. The toxic words used here are made up."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_labels,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, get_data_folder, create_dataframe
from zonesense.llm import queries
from zonesense.llm.toxicity import fit_classifier, with_toxicity

TOXIC_WORDS = "zwyxgrub", "plathqz", "krydzlum"
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        f"{generate_text(i, 20)} {TOXIC_WORDS[i % 3] * (i % 5 == 0)} {generate_text(i + 999, 20)}"
        for i in range(600)
    ]
    return documents(spark, enumerate(texts)), create_dataframe(
        spark, [(i, int(i % 5 == 0)) for i in range(600)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return fit_classifier(*examples)


def test_detects_toxic_words_regardless_of_case_inflection_and_position(
    spark, classifier
):
    toxic_texts = [
        "ZWYXGRUB",
        f"{generate_text(7000, 30)} plathqzes!",
        f"{generate_text(7001, 150_000)} krydzlum",
    ]
    clean_texts = [
        generate_text(7001, 150_000),
        "",
        None,
        "a zwy",
        "xgr b",
        *(generate_text(seed, 50) for seed in range(7002, 7050)),
    ]
    scores = collect_by_key(
        with_toxicity(
            documents(spark, enumerate(toxic_texts + clean_texts), 1), classifier
        ).drop("text")
    )
    assert [doc_id for doc_id, (score,) in sorted(scores.items()) if score >= 0.7] == [
        0,
        1,
        2,
    ]
    assert (
        scores[4]
        == scores[5]
        == pytest.approx((1 / (1 + math.exp(-classifier.intercept)),))
    )


def test_log_count_ratios_match_naive_bayes(classifier):
    assert classifier.ratios.max() == pytest.approx(
        math.log((40 / 120 + 2 / 600) / (2 / 600))
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    model, repartitioned_model = (
        fit_classifier(df, labels_df, 100, max_features=50)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert len(model.features) <= 50 and model.ratios.max() < math.log(1 + 100 / 2)
    np.testing.assert_allclose(model.weights, repartitioned_model.weights)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    labels_df = create_dataframe(
        spark,
        [(1, 1), (1, 0), (None, 1), (6, 0), (8, None), (9, 1), (11, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    scored_rows = with_toxicity(
        create_edge_case_documents(spark),
        fit_classifier(create_edge_case_documents(spark), labels_df),
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scored_rows
    )
    untrained_model = fit_classifier(
        create_edge_case_documents(spark), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in with_toxicity(
            create_edge_case_documents(spark), untrained_model
        ).collect()
    } == {0.5}
    assert (
        with_toxicity(
            create_edge_case_documents(spark, []),
            fit_classifier(create_edge_case_documents(spark, []), labels_df),
        ).collect()
        == []
    )


def test_toxicity_scores_query_has_high_precision_and_recall_on_holdout_set(spark):
    results = collect_by_key(queries.toxicity_scores(spark, get_data_folder("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, *_) in results.items()
    )
    assert all(predicted == (score >= 0.7) for _, score, predicted in results.values())
    labels = load_labels("sf0.1", "toxic")
    y_true, y_pred = np.array(
        [
            (label, results[doc_id][2])
            for doc_id, label in labels.items()
            if results[doc_id][0]
        ],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.8 and y_true[y_pred].mean() > 0.95
