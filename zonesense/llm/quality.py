"""Rule-based quality filtering with a statistical bound on the false rejection rate of good documents.

Implements "learn then test" (Angelopoulos et al. 2021). A proposal split of the labelled documents yields a sequence
of increasingly strict cutoff levels. Each stratum then tests the levels in order on the holdout split, for as long as
an exact binomial test shows that the combined rules reject at most the allowed fraction. Fixed-sequence testing needs
no multiple-testing correction across levels, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.skew import lookup
from zonesense.llm.rows import (
    ROW_KEY,
    doc_id,
    select_with_row_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.texts import (
    TextBuffer,
    as_bytes,
    apply_text_udf,
    run_start_mask,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)
# Each rule scores a document from 0 to 1, and higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_passages": "n_repeat_words / greatest(n_words, 1)",
    "echoed_words": "n_echoes / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, n_words, 1)",
    "long_words": "1 - n_words / greatest(word_chars, n_words, 1)",
}
SCORE_GRID_SIZE = 1000
# Per level: (bad documents a cutoff must reject for each good one it rejects, required margin in grid steps).
STRICTNESS_LEVELS = ((1000, 40), (1000, 0), (30, 0), (10, 0), (3, 0), (1, 0))

_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_NOT_WORD_CHARACTERS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_IN_PROPOSAL_SPLIT = "pmod(digest, 4) = 0"


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated cutoffs and the strictness level selected for each stratum.

    ``ladder`` holds each level's maximum accepted score per rule, on a scale of 0 to ``SCORE_GRID_SIZE``. ``strata``
    has ``stratum``, its 1-based level ``rung`` (0 rejects nothing) and the test statistics: ``good`` (good holdout
    documents), ``lost`` (false rejections) and ``p_value``. Unlisted strata use the level ``pooled_rung``.
    """

    ladder: list[dict[str, int]]
    strata: DataFrame
    pooled_rung: int


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``stratum``, the ``METRIC_COLUMNS`` and ``base_failed`` for each document.

    Blank lines are not counted. ``n_repeat_words`` counts the words in any ``REPEAT_WINDOW``-word window that occurs
    more than once in the text, and ``n_echoes`` counts words equal to the previous word. A null stratum becomes ``''``.
    """
    metrics = apply_text_udf(
        _count, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS), text_or_empty()
    )
    keyed_df = select_with_row_key(
        docs, doc_id(), text_or_empty(stratum).alias("stratum"), metrics.alias("counts")
    )
    return keyed_df.select(*ROW_KEY, "doc_id", "stratum", "counts.*").withColumn(
        "base_failed", F.expr(_FAILS_BASE_RULES)
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> Cutoffs:
    """Calibrate cutoffs that reject at most ``risk`` of the good documents in every stratum, with joint ``confidence``.

    The bound applies to documents that pass the base rules, and assumes that ``labels`` (``doc_id``, ``quality``: 1
    for good) are a random sample. Strata with too few labels to pass even with no false rejections are pooled and
    tested together. Among the levels that pass, the one with the fewest errors is selected, with ties going to the
    least strict. Null labels are ignored, and an id with conflicting labels is treated as good.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    unique_labels_df = aggregate_by(
        labels.select(doc_id(), "quality").dropna(),
        ["doc_id"],
        "max(int(quality) = 1) AS good",
    )
    with ScratchDirectory(metrics_df.sparkSession) as scratch:
        labelled_df = scratch.store(
            lookup(
                metrics_df.filter("NOT base_failed"),
                unique_labels_df,
                ["doc_id"],
                "inner",
            )
        )
        proposal_df = labelled_df.filter(_IN_PROPOSAL_SPLIT)
        cutoff_levels = _drop_redundant_rules(
            _propose_cutoff_levels(proposal_df), proposal_df
        )
        holdout_df = labelled_df.filter(f"NOT {_IN_PROPOSAL_SPLIT}").selectExpr(
            "stratum", "good", f"{_first_rejecting_level_sql(cutoff_levels)} AS at"
        )
        levels = range(1, len(cutoff_levels) + 1)
        good_rejected_cols = [f"lost_{level}" for level in levels]
        bad_rejected_cols = [f"caught_{level}" for level in levels]
        counts_df = aggregate_by(
            holdout_df,
            ["stratum"],
            "count_if(good) AS good",
            *(f"count_if(good AND at <= {level}) AS lost_{level}" for level in levels),
            *(
                f"count_if(NOT good AND at <= {level}) AS caught_{level}"
                for level in levels
            ),
        )
        counts_df = scratch.store(counts_df)

        def has_min_samples_sql(n_tests: int) -> str:
            return f"good >= {math.ceil(math.log((1 - confidence) / n_tests) / math.log1p(-risk))}"

        n_tests = counts_df.filter(has_min_samples_sql(1)).count() + 1

        def select_levels(
            n_good: pa.Array, good_rejected: pa.Array, bad_rejected: pa.Array
        ) -> pa.Array:
            rows = zip(
                n_good.to_pylist(), good_rejected.to_pylist(), bad_rejected.to_pylist()
            )
            return pa.array(
                [
                    _select_certified_level(*row, risk, (1 - confidence) / n_tests)
                    for row in rows
                ]
            )

        pooled_df = counts_df.withColumn(
            "stratum", F.expr(f"if({has_min_samples_sql(n_tests)}, stratum, NULL)")
        )
        pooled_df = aggregate_by(
            pooled_df,
            ["stratum"],
            *(
                f"sum({name}) AS {name}"
                for name in ("good", *good_rejected_cols, *bad_rejected_cols)
            ),
        )
        selection = F.arrow_udf(
            select_levels, "rung bigint, lost bigint, p_value double"
        )("good", F.array(good_rejected_cols), F.array(bad_rejected_cols))
        selected_df = materialize_as_parquet(
            pooled_df.select("stratum", "good", selection.alias("choice")).select(
                "stratum", "good", "choice.*"
            )
        )
    pooled_row = selected_df.filter("stratum IS NULL").first()
    return Cutoffs(
        cutoff_levels,
        selected_df.filter("stratum IS NOT NULL"),
        pooled_row.rung if pooled_row else 0,
    )


def apply_cutoffs(metrics_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add ``kept``, true if the document passes the base rules and its stratum's cutoffs. Cutoffs are inclusive."""
    joined_df = lookup(
        metrics_df, cutoffs.strata.select("stratum", "rung"), ["stratum"]
    )
    passes_sql = f"{_first_rejecting_level_sql(cutoffs.ladder)} > coalesce(rung, {cutoffs.pooled_rung})"
    return joined_df.selectExpr(
        *metrics_df.columns, f"NOT base_failed AND {passes_sql} AS kept"
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the metrics and ``kept`` flag for each row of ``docs``, calibrating cutoffs with one scan of the texts.

    Null and empty texts fail the base rules. Duplicate rows get the same result. Without enough labels no level is
    certified, and only the base rules apply.
    """
    metrics_df = materialize_as_parquet(measure(docs, stratum))
    return apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, labels, risk, confidence)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    **calibration_kwargs: float,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected_df = (
        evaluate_quality(docs, labels, stratum, **calibration_kwargs)
        .filter("NOT kept")
        .select(*ROW_KEY, "stratum")
        .distinct()
    )
    packed_df = pack_rows(docs).withColumn("stratum", text_or_empty(f"row.`{stratum}`"))
    return unpack_rows(
        lookup(packed_df, rejected_df, [*ROW_KEY, "stratum"], "left_anti"), []
    )


def binomial_tail(failures: int, trials: int, risk: float) -> float:
    """Return the exact binomial CDF: the probability of at most ``failures`` in ``trials`` at failure rate ``risk``."""
    counts = np.arange(min(failures, trials))
    log_ratios = np.log((trials - counts) / (counts + 1)) + math.log(risk / (1 - risk))
    log_pmf = trials * math.log1p(-risk) + np.concatenate([[0], np.cumsum(log_ratios)])
    return min(1.0, math.exp(np.logaddexp.reduce(log_pmf)))


def _select_certified_level(
    n_good: int,
    good_rejected: list[int],
    bad_rejected: list[int],
    risk: float,
    alpha: float,
) -> dict:
    best = {"rung": 0, "lost": 0, "p_value": 0.0}
    best_gain = 0
    for level, (false_rejections, true_rejections) in enumerate(
        zip(good_rejected, bad_rejected), 1
    ):
        if (p_value := binomial_tail(false_rejections, n_good, risk)) > alpha:
            break
        if true_rejections - false_rejections > best_gain:
            best = {"rung": level, "lost": false_rejections, "p_value": p_value}
            best_gain = true_rejections - false_rejections
    return best


def _propose_cutoff_levels(labelled_df: DataFrame) -> list[dict[str, int]]:
    """Propose cutoffs for each strictness level from one score histogram per rule, binned by ``SCORE_GRID_SIZE``.

    Each cutoff is the median of the candidates that tie for the best gain at the level's cost ratio. The first level
    uses only the rules with a clear margin, so that a small holdout can still certify those.
    """
    scores_df = labelled_df.selectExpr(
        "good",
        f"posexplode(array({', '.join(map(_rule_score_sql, RULES))})) AS (rule, score)",
    )
    histogram = np.zeros((2, len(RULES), SCORE_GRID_SIZE + 1), np.int64)
    for is_good, rule, score, count in (
        scores_df.groupBy("good", "rule", "score").count().collect()
    ):
        histogram[int(is_good), rule, score] = count
    bad_rejected, good_rejected = histogram.sum(
        axis=2, keepdims=True
    ) - histogram.cumsum(axis=2)
    cutoff_levels = []
    cutoffs = dict.fromkeys(RULES, SCORE_GRID_SIZE)
    for cost_ratio, margin in STRICTNESS_LEVELS:
        for rule, gains in zip(RULES, bad_rejected - cost_ratio * good_rejected):
            candidates = np.flatnonzero(gains == gains.max())
            if gains.max() > 0 and len(candidates) > margin:
                cutoffs[rule] = min(
                    cutoffs[rule], int(candidates[len(candidates) // 2])
                )
        cutoff_levels.append(dict(cutoffs))
    return cutoff_levels


def _drop_redundant_rules(
    cutoff_levels: list[dict[str, int]], labelled_df: DataFrame
) -> list[dict[str, int]]:
    """Greedily tighten, at each level, only the rules that reject bad documents the other rules miss.

    Tightening the remaining rules could only add false rejections.
    """
    first_levels_sql = ", ".join(
        _first_rejecting_level_sql(
            [{rule: level_cutoffs[rule]} for level_cutoffs in cutoff_levels]
        )
        for rule in RULES
    )
    patterns = (
        labelled_df.groupBy("good", F.expr(f"array({first_levels_sql})"))
        .count()
        .collect()
    )
    first_levels = np.array([rule_levels for _, rule_levels, _ in patterns]).reshape(
        -1, len(RULES)
    )
    passing = np.ones(len(patterns), bool)
    cutoffs = dict.fromkeys(RULES, SCORE_GRID_SIZE)
    pruned_levels = []
    for level, (level_cutoffs, (cost_ratio, _)) in enumerate(
        zip(cutoff_levels, STRICTNESS_LEVELS), 1
    ):
        weights = np.array(
            [count * (-cost_ratio if is_good else 1) for is_good, _, count in patterns]
        )
        while (gains := (weights * passing) @ (first_levels <= level)).max() > 0:
            rule = list(RULES)[gains.argmax()]
            cutoffs[rule], passing = level_cutoffs[rule], passing & (
                first_levels[:, gains.argmax()] > level
            )
        pruned_levels.append(dict(cutoffs))
    return pruned_levels


def _rule_score_sql(rule: str) -> str:
    return f"ceil({SCORE_GRID_SIZE} * ({RULES[rule]}))"


def _first_rejecting_level_sql(cutoff_levels: list[dict[str, int]]) -> str:
    """Build SQL for the first level that rejects a document, or ``len(cutoff_levels) + 1`` if none does."""
    conditions = (
        " OR ".join(
            f"{_rule_score_sql(rule)} > {cutoff}" for rule, cutoff in cutoffs.items()
        )
        for cutoffs in cutoff_levels
    )
    cases = " ".join(
        f"WHEN {condition} THEN {level}"
        for level, condition in enumerate(conditions, 1)
    )
    return f"CASE {cases} ELSE {len(cutoff_levels) + 1} END"


def _count(batch: pa.Array) -> pa.Array:
    texts = as_bytes(batch)
    word_hashes, n_words = TextBuffer(texts).word_hashes()
    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    columns = (
        n_words,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        np.bincount(
            doc_indices[_repeated_window_mask(word_hashes, n_words)],
            minlength=len(texts),
        ),
        [len(lines) for lines in lines_per_doc],
        [len(text) - len(text.translate(None, _CAPITALS)) for text in texts],
        np.bincount(
            doc_indices[~run_start_mask(doc_indices, word_hashes)], minlength=len(texts)
        ),
    )
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], METRIC_COLUMNS
    )


def _repeated_window_mask(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    hashes, window_starts, doc_indices = window_hashes(
        word_hashes, n_words, REPEAT_WINDOW
    )
    hashes += doc_indices.astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    repeat_starts = window_starts[
        np.asarray(
            pc.is_in(
                pa.array(hashes),
                pa.array(sorted_hashes[~run_start_mask(sorted_hashes)]),
            )
        )
    ]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask
