"""Tests that quality metrics match brute force and that calibrated cutoffs satisfy their false-rejection bound."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    load_labels,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, get_data_folder, create_dataframe
from zonesense.llm import queries
from zonesense.llm.quality import (
    SCORE_GRID_SIZE,
    binomial_tail,
    calibrate_cutoffs,
    drop_low_quality,
    apply_cutoffs,
    measure,
    evaluate_quality,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize(
    "losses, trials", [(0, 0), (0, 60), (3, 200), (20, 200), (9, 9)]
)
def test_binomial_tail_matches_exact_cdf(losses, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(losses + 1)
    )
    assert binomial_tail(losses, trials, 0.05) == pytest.approx(expected, rel=1e-9)


def test_calibration_preserves_recall_in_symbol_heavy_stratum(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        lang = (
            "markup"
            if doc_id % 20 == 0
            else f"rare{doc_id % 7}" if doc_id % 20 == 1 else "prose"
        )
        is_good = rng.random() < 0.7
        n_symbols = (
            rng.randint(25, 90)
            if lang == "markup" or not is_good
            else int(rng.expovariate(1 / 6))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {'#' * n_symbols}",
                lang,
                int(is_good),
            )
        )
    docs = create_dataframe(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    metrics_df = measure(docs)
    cutoffs = calibrate_cutoffs(metrics_df, docs.filter("doc_id < 4500"))
    assert {row.stratum: row.rung > 0 for row in cutoffs.strata.collect()} == {
        "markup": False,
        "prose": True,
    }
    assert (
        cutoffs.ladder[-1]["symbols"]
        < cutoffs.ladder[-1]["capitals"]
        == SCORE_GRID_SIZE
    )
    holdout_df = (
        apply_cutoffs(metrics_df, cutoffs).join(docs, "doc_id").filter("doc_id >= 4500")
    )
    outcomes_df = holdout_df.selectExpr("left(lang, 4) AS kind", "quality", "int(kept)")
    retention_rates = collect_by_key(
        outcomes_df.groupBy("kind", "quality").avg("kept"), 2
    )
    assert min(retention_rates[kind, 1][0] for kind in ("mark", "rare", "pros")) >= 0.95
    assert retention_rates["pros", 0][0] < 0.1


def test_uninformative_rule_rejects_no_documents(spark):
    rows = [
        (i, generate_text(i, 30).replace(" ", "#" * (i % 2 * 4) + " "), "en", 1 - i % 2)
        for i in range(400)
    ]
    unlabelled = [
        (-1, " ".join(f"unusuallylongword{i}" for i in range(30)), "en", None)
    ]
    docs = create_dataframe(
        spark, rows + unlabelled, "doc_id long, text string, lang string, quality int"
    )
    assert {row.doc_id for row in drop_low_quality(docs, docs).collect()} == {
        -1,
        *range(0, 400, 2),
    }


def test_no_cutoffs_apply_with_insufficient_labels(spark):
    rows = [
        (i, generate_text(i, 30) + " ###" * (i % 2 * 5), "en", 1 - i % 2)
        for i in range(60)
    ]
    docs = create_dataframe(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    assert all(row.kept for row in evaluate_quality(docs, docs).collect())


def test_handles_edge_case_rows_and_empty_input(spark):
    ngram = "a b c d e f g h"
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{ngram} x\n \n \n{ngram}\n{ngram}\n{ngram} "),
        (21, "w " * 9),
        (22, "w " * 8 + "<&>"),
    ]
    labels = create_dataframe(
        spark, [(1, 1), (1, 0), (None, 1), (10, None), (99, 0)], LABEL_SCHEMA
    )
    metrics = (
        evaluate_quality(create_edge_case_documents(spark, rows), labels)
        .select("doc_id", *BASE_METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, metrics)) == Counter(
        (doc_id, *brute.compute_quality_metrics(text)) for doc_id, text in rows
    )
    filtered_df = drop_low_quality(create_edge_case_documents(spark), labels)
    assert filtered_df.columns == create_edge_case_documents(spark).columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [1, 1, 1, None, None, -5, 10]
    )
    assert (
        drop_low_quality(
            create_edge_case_documents(spark, []),
            create_dataframe(spark, [], LABEL_SCHEMA),
        ).collect()
        == []
    )


def test_query_matches_brute_force_and_agrees_with_labels(spark):
    actual = collect_by_key(queries.quality_rules(spark, get_data_folder("sf0.01")))
    expected = {
        doc_id: brute.compute_quality_metrics(text)
        for doc_id, text in load_texts("sf0.01").items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
    labels = load_labels("sf0.01", "quality")
    confusion_matrix = Counter(
        (label, actual[doc_id][-1])
        for doc_id, label in labels.items()
        if not actual[doc_id][-2]
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
