"""Toxicity scoring by logistic regression on character n-grams scaled by naive Bayes ratios (Wang and Manning 2012).

Feature values are log-scaled n-gram counts, capped at ``MAX_COUNT``. They are not normalised by text length, so one
insult counts as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.frames import aggregate_by
from zonesense.llm.rows import doc_id, text_or_empty
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.texts import (
    as_bytes,
    sizes_to_offsets,
    apply_text_udf,
    run_start_mask,
    slice_by_bytes,
)

NGRAM_SIZES = (3, 4, 5, 6)
FEATURE_BITS = 24
MAX_COUNT = 3
# Features with an absolute log-count ratio below this have almost no effect after scaling, so they are dropped.
MIN_RATIO = 1.0

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_FIT_STEPS = 200
_FULL_SWEEP_INTERVAL = 10
_SPARSE_ROW_TYPE = "array<struct<place: int, value: float>>"


@dataclass(frozen=True)
class Classifier:
    """A fitted model: the selected n-gram hashes, their log-count ratios, the regression weights and the intercept."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 2_048,
    penalty: float = 0.5,
) -> Classifier:
    """Fit a classifier on the documents in ``labels`` (``doc_id``, ``toxic``: 0 or 1), using only their text.

    At most ``max_examples`` labelled ids are sampled by hash. Spark counts their n-grams and selects the
    ``max_features`` most discriminative ones. Only the examples' values for those are collected to the driver.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic, and duplicate ids keep the
    lexicographically greatest text. If either class has no examples, every text scores the smoothed toxic rate.
    """
    deduped_labels = aggregate_by(
        labels.select(doc_id(), "toxic").dropna(),
        ["doc_id"],
        "max(int(toxic) = 1) AS toxic",
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    with ScratchDirectory(docs.sparkSession) as scratch:
        examples = docs.select(doc_id(), text_or_empty().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = scratch.store(
            aggregate_by(examples, ["doc_id", "toxic"], "max(text) AS text"), large=True
        )
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not (n_toxic and n_clean):
            return Classifier(
                np.empty(0, int),
                np.empty(0),
                np.empty(0),
                float(np.log((n_toxic + 1) / (n_clean + 1))),
            )
        features, ratios = _select_features(examples, n_toxic, n_clean, max_features)
        sparse_col = apply_text_udf(
            partial(_sparse_rows, features=features), _SPARSE_ROW_TYPE, F.col("text")
        )
        table = (
            examples.select("doc_id", "toxic", sparse_col.alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
    weights, intercept = _fit_logistic(
        table["row"].combine_chunks(), ratios, table["toxic"].to_numpy() * 1.0, penalty
    )
    return Classifier(features, ratios, weights, intercept)


def with_toxicity(
    docs: DataFrame, classifier: Classifier, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that the full text is toxic. Null and empty texts use only the intercept."""
    coefficients = classifier.weights * classifier.ratios

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_lookup = _places(classifier.features)
        for batch in batches:
            for texts in (batch[rows] for rows in slice_by_bytes(batch)):
                text_idx, column_idx, values = _extract_selected_features(
                    texts, feature_lookup
                )
                margins = np.bincount(
                    text_idx, coefficients[column_idx] * values, len(texts)
                )
                yield pa.array(_sigmoid(classifier.intercept + margins))

    return docs.withColumn(
        output_col, F.arrow_udf(score_batches, "double")(text_or_empty())
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and feature hashes for each n-gram size. N-grams that span two texts get index -1."""
    padded = [
        f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
        for text in as_bytes(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = list(map(len, padded))
    text_idx = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    ends = sizes_to_offsets(lengths)[1:]
    hashes = code_points * _NGRAM_HASH_MULTIPLIER
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ code_points[size - 1 :]
        ) * _NGRAM_HASH_MULTIPLIER
        text_idx[np.maximum(ends - size + 1, 0)] = -1
        if size in NGRAM_SIZES:
            yield text_idx[: len(hashes)], hashes >> np.uint32(32 - FEATURE_BITS)


def _count_distinct_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs and their counts."""
    keys = np.sort(
        np.concatenate(
            [
                text_idx.astype(np.int64) << FEATURE_BITS | features
                for text_idx, features in pairs
            ]
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys) & (keys >= 0))
    return (
        keys[run_starts] >> FEATURE_BITS,
        keys[run_starts] & 2**FEATURE_BITS - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _places(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from feature hash to 1-based index in ``features``, with 0 for unselected features."""
    feature_lookup = np.zeros(2**FEATURE_BITS, np.min_scalar_type(len(features)))
    feature_lookup[features] = 1 + np.arange(len(features))
    return feature_lookup


def _extract_selected_features(
    texts: pa.Array, feature_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, column index and value of each selected feature present in ``texts``."""

    def filter_selected(
        text_idx: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = feature_lookup.take(features)
        hits = np.flatnonzero(positions > 0)
        return text_idx[hits], positions[hits] - 1

    text_idx, column_idx, counts = _count_distinct_pairs(
        filter_selected(*ngrams) for ngrams in _hash_ngrams(texts)
    )
    return text_idx, column_idx, np.log2(1 + np.minimum(counts, MAX_COUNT))


def _sparse_rows(texts: pa.Array, features: np.ndarray) -> pa.Array:
    text_idx, column_idx, values = _extract_selected_features(texts, _places(features))
    entries = pa.StructArray.from_arrays(
        [column_idx.astype(np.int32), values.astype(np.float32)], ["place", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32), entries
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in the clean and toxic texts of this partition."""
    counts = None
    for examples in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        counts = np.zeros(2 << FEATURE_BITS, np.int32) if counts is None else counts
        text_idx, features, _ = _count_distinct_pairs(_hash_ngrams(examples["text"]))
        np.add.at(
            counts, 2 * features + np.asarray(examples["toxic"])[text_idx], np.int32(1)
        )
    if counts is not None:
        seen = np.flatnonzero(counts.view(np.int64) > 0)
        yield pa.record_batch(
            {
                "feature": seen,
                "in_clean": counts[2 * seen],
                "in_toxic": counts[2 * seen + 1],
            }
        )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with the highest chi-squared statistic, and their log-count ratios.

    Smoothing splits two pseudocounts between the classes in proportion to their size, so no evidence gives a ratio of 0.
    """
    counts_df = examples.select("text", "toxic").mapInArrow(
        _count_features, "feature bigint, in_clean int, in_toxic int"
    )
    totals_df = aggregate_by(
        counts_df, ["feature"], "sum(in_toxic) AS a", "sum(in_clean) AS b"
    )
    n_total = n_toxic + n_clean
    scored_df = totals_df.selectExpr(
        "feature",
        f"ln((a / {n_toxic} + 2 / {n_total}) / (b / {n_clean} + 2 / {n_total})) AS ratio",
        f"pow(a / {n_toxic} - b / {n_clean}, 2) / ((a + b + 2) * ({n_total} - a - b + 2)) AS evidence",
    )
    top_rows = (
        scored_df.filter(f"abs(ratio) >= {MIN_RATIO}")
        .orderBy(F.desc("evidence"), "feature")
        .take(max_features)
    )
    return np.array([row.feature for row in top_rows], int), np.array(
        [row.ratio for row in top_rows], float
    )


def _fit_logistic(
    rows: pa.Array, ratios: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss by coordinate descent. The elastic net penalty drops spuriously correlated features."""
    column_idx, values = (column.to_numpy() for column in rows.flatten().flatten())
    order = np.argsort(column_idx, kind="stable")
    ends = np.cumsum(np.bincount(column_idx, minlength=len(ratios)))
    rows_by_feature = np.split(rows.value_parent_indices().to_numpy()[order], ends)
    values = np.split(values[order], ends)
    weights = np.zeros(len(ratios))
    intercept = np.log(labels.mean() / (1 - labels.mean()))
    margins = np.full(len(labels), intercept)
    for step in range(_MAX_FIT_STEPS):
        prev_margins = margins.copy()
        full_sweep = step % _FULL_SWEEP_INTERVAL == 0
        for feature in range(len(weights)) if full_sweep else np.flatnonzero(weights):
            row_idx = rows_by_feature[feature]
            scaled = ratios[feature] * values[feature]
            weight = weights[feature]
            probs = _sigmoid(margins[row_idx])
            max_delta = 0.5 / abs(ratios[feature])
            hessian = scaled**2 @ (probs * (1 - probs))
            linear_term = hessian * weight + scaled @ (labels[row_idx] - probs)
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalty, 0)
                / (hessian + penalty)
            )
            weights[feature] += np.clip(target_weight - weight, -max_delta, max_delta)
            margins[row_idx] += scaled * (weights[feature] - weight)
        probs = _sigmoid(margins)
        intercept_delta = np.clip(
            (labels - probs).sum() / (probs @ (1 - probs) + 1e-9), -1, 1
        )
        intercept = intercept + intercept_delta
        margins = margins + intercept_delta
        if (
            full_sweep
            and np.abs(_sigmoid(margins) - _sigmoid(prev_margins)).max() < 1e-3
        ):
            break
    return weights, float(intercept)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
