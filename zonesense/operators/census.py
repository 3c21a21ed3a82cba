"""Shares and validation for census counts, which have ``<category>_<answer>`` and ``<category>_total`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonesense.columns import (
    CATEGORIES_WITHOUT_OTHER,
    is_in_census_index,
    require_totals,
)


def answers_by_category(census: DataFrame) -> dict[str, list[str]]:
    """Group the answer columns by category, including ``_other`` and excluding ``_total``."""
    categories: dict[str, list[str]] = {}
    for name in census.columns:
        if name != "gnd_id" and not name.endswith("_total"):
            categories.setdefault(name.partition("_")[0], []).append(name)
    return categories


def census_shares(census: DataFrame) -> DataFrame:
    """Compute each answer's share of its category total for census index categories; null if the denominator is 0.

    For ``CATEGORIES_WITHOUT_OTHER``, the "other" answer is omitted from the output and subtracted from the total.
    """
    require_totals([name for name in census.columns if name != "gnd_id"])
    share_exprs = []
    for category, answers in answers_by_category(census).items():
        if not is_in_census_index(category):
            continue
        denominator, other_col = f"{category}_total", f"{category}_other"
        if category.startswith(CATEGORIES_WITHOUT_OTHER) and other_col in answers:
            denominator, answers = f"try_subtract({denominator}, {other_col})", [
                answer for answer in answers if answer != other_col
            ]
        share_exprs += [
            f"try_divide({answer}, {denominator}) AS {answer}" for answer in answers
        ]
    return census.selectExpr("gnd_id", *share_exprs)


def census_total_check(census: DataFrame) -> DataFrame:
    """Return one row per zone and category whose counts are missing, negative, inconsistent or unusable for shares."""
    stack_rows = []
    for category, answers in answers_by_category(census).items():
        total_col, other_col = f"{category}_total", f"{category}_other"
        answer_sum = "0L"
        for answer in answers:
            answer_sum = f"try_add({answer_sum}, {answer})"
        has_nulls = " OR ".join(f"{name} IS NULL" for name in [total_col, *answers])
        min_count = f"least({total_col}, {', '.join(answers)})"
        other_count = other_col if other_col in answers else "NULL"
        stack_rows.append(
            f"'{category}', {total_col}, {answer_sum}, {has_nulls}, {min_count}, {other_count}"
        )
    category_stats = census.selectExpr(
        "gnd_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (category, total, answer_sum, missing, lowest, other)",
    )
    return category_stats.selectExpr(
        "gnd_id",
        "category",
        """CASE WHEN missing THEN 'missing'
                WHEN lowest < 0 THEN 'negative'
                WHEN NOT answer_sum <=> total THEN 'mismatch'
                WHEN total = 0 THEN 'empty'
                WHEN other = total THEN 'all_other' END AS fault""",
        "total",
        "answer_sum",
    ).filter("fault IS NOT NULL")
