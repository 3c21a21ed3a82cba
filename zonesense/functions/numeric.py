"""Numeric and statistical helpers that represent missing or undefined values as null."""

from __future__ import annotations

import math
from collections.abc import Mapping

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def or_none(value: float | None) -> float | None:
    """Convert a Python or NumPy number to a float, or return ``None`` if it is missing or not finite."""
    return float(value) if value is not None and math.isfinite(value) else None


def double_literal(value: float | None) -> str:
    """Return a SQL double literal for ``value`` with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite; null for null. NaN fails because Spark orders it above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities in ``value`` with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def positive_or_null(value: str) -> str:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return f"CASE WHEN {value} > 0 AND {value} < double('inf') THEN {value} END"


def parse_decimal(text: str) -> str:
    """Parse a string as a finite decimal number. A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def round_to_eight_decimals(value: str) -> str:
    """Round ``value`` for use as a comparison key that ignores floating-point noise and the sign of zero."""
    return f"(CASE WHEN abs({value}) < 1e8 THEN rint({value} * 1e8) / 1e8 ELSE {value} END + 0D)"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of expressions, added pairwise to keep the expression tree shallow for wide models."""
    terms = [
        f"{double_literal(weight)} * ({term})" for term, weight in weights.items()
    ] or ["0D"]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i:i + 2])})" for i in range(0, len(terms), 2)]
    return f"({terms[0]})"


def correlation(x_col: str, y_col: str) -> str:
    """Return the Pearson correlation aggregate of two columns that are null in the same rows; null unless both vary."""
    return f"""CASE WHEN min({x_col}) < max({x_col}) AND min({y_col}) < max({y_col})
               THEN try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col})) END"""


def normalised_entropy(weight: str, category: str, total: str | None = None) -> str:
    """Return the aggregate ``-sum(p ln p) / ln K`` over the positive shares ``p = weight / total``.

    Expects one row per category; K is the number of non-null categories. Expanding ``ln p`` to
    ``ln |weight| - ln |total|`` reduces this to plain sums, so the group total is not needed on each row. ``total`` is
    an aggregate expression and defaults to the sum of the weights.
    """
    total = total or f"sum({weight})"

    def entropy_expr(signed_weight: str) -> str:
        positive_weight = f"CASE WHEN {signed_weight} > 0 THEN {signed_weight} END"
        return f"(sum({positive_weight}) * ln(abs({total})) - sum({positive_weight} * ln({positive_weight}))) / abs({total})"

    return f"""CASE WHEN count({category}) >= 2 THEN
                 CASE WHEN {total} > 0 THEN {entropy_expr(weight)} WHEN {total} < 0 THEN {entropy_expr(f'-{weight}')} END
                 / ln(count({category}))
               END"""
