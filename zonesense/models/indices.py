"""PCA indices that score each zone on the first principal component of a block of features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import (
    aggregate_by,
    require_columns,
    create_small_dataframe,
    union_by_name,
)
from zonesense.cluster.ranking import with_running_totals
from zonesense.cluster.skew import lookup
from zonesense.columns import TARGET_COLUMN
from zonesense.functions.numeric import (
    correlation,
    finite_or_null,
    double_literal,
    or_none,
    round_to_eight_decimals,
    weighted_sum,
)
from zonesense.models.moments import complete_case_moments
from zonesense.operators.census import census_shares
from zonesense.sources import files

BLOCKS = ("census", "mobile", "satellite", "mobile_satellite")

# Loadings within this tolerance are treated as tied, to allow for floating-point error.
_LOADING_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Index:
    """A fitted principal component. ``loadings`` and ``variance_share`` are null if no feature varies."""

    features: list[str]
    means: list[float | None]
    sds: list[float | None]
    loadings: list[float | None]
    complete_rows: int
    variance_share: float | None

    @classmethod
    def fit(cls, features_df: DataFrame) -> Index:
        """Fit the leading eigenvector of the complete-case correlation matrix of all columns except ``gnd_id``.

        The eigenvector's sign is arbitrary, so the largest loading is made positive. A higher index therefore does
        not necessarily mean that a zone is better off.
        """
        features = [name for name in features_df.columns if name != "gnd_id"]
        moments = complete_case_moments(features_df, features)
        has_variance = np.isfinite(moments.correlation.diagonal()) & np.isfinite(
            moments.columns.sd
        )
        loadings, variance_share = np.full(len(features), np.nan), None
        if has_variance.any():
            eigenvalues, eigenvectors = np.linalg.eigh(
                moments.correlation[np.ix_(has_variance, has_variance)]
            )
            loadings[~has_variance] = 0
            loadings[has_variance] = _normalise_loading_signs(
                eigenvectors[:, -1], np.array(features)[has_variance]
            )
            variance_share = float(eigenvalues[-1] / has_variance.sum())
        means, sds, loadings = (
            list(map(or_none, values))
            for values in (moments.columns.mean, moments.columns.sd, loadings)
        )
        return cls(
            features,
            means,
            sds,
            loadings,
            int(moments.pair_count[0, 0]),
            variance_share,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``(gnd_id, pc_1)``. The score is null if any feature is missing, even one with a zero loading."""
        require_columns(features_df.columns, self.features, "the table to score")
        terms = {
            f"{name} - {double_literal(mean)}": loading / sd if loading else loading
            for name, mean, sd, loading in zip(
                self.features, self.means, self.sds, self.loadings
            )
        }
        return features_df.selectExpr(
            "gnd_id", f"{weighted_sum(terms)} AS score"
        ).selectExpr("gnd_id", f"{finite_or_null('score')} AS {TARGET_COLUMN}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Index:
        """Load an index written by ``save``."""
        return cls(**files.read_json(spark, path))


def _normalise_loading_signs(loadings: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Orient the loadings so that the largest in magnitude is positive, breaking ties by the first feature name."""
    is_largest = np.abs(loadings) >= np.abs(loadings).max() - _LOADING_TIE_TOLERANCE
    return loadings * np.sign(loadings[is_largest][names[is_largest].argmin()])


def index_blocks(
    census_df: DataFrame, mobile_df: DataFrame, satellite_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the inputs of the four indices. The combined block keeps mobile zones that have no satellite data."""
    return dict(
        zip(
            BLOCKS,
            (
                census_shares(census_df),
                mobile_df,
                satellite_df,
                mobile_df.join(satellite_df, "gnd_id", "left"),
            ),
        )
    )


def loadings_table(spark: SparkSession, indices: Mapping[str, Index]) -> DataFrame:
    """Return the loadings and scaling parameters of each index, one row per feature."""
    rows = [
        (block, *feature_stats, index.complete_rows, index.variance_share)
        for block, index in indices.items()
        for feature_stats in zip(index.features, index.means, index.sds, index.loadings)
    ]
    base_schema = "block string, feature string, mean double, sd double, loading double"
    return create_small_dataframe(
        spark, rows, f"{base_schema}, complete_rows bigint, variance_share double"
    )


def stack_scores(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Union the scores of several named indices into ``(block, gnd_id, pc_1)`` rows."""
    return union_by_name(
        df.selectExpr(f"'{block}' AS block", "gnd_id", TARGET_COLUMN)
        for block, df in scores.items()
    )


def index_agreement(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each pair of indices over the zones that have both."""
    blocks = sorted(scores)
    pairs = list(combinations(blocks, 2))
    stack_args = ", ".join(
        f"{pair_idx}, {block == a}, block_no = {blocks.index(block)} AND has_{other_block}, rank_with_{other_block}"
        for pair_idx, (a, b) in enumerate(pairs)
        for block, other_block in ((a, b), (b, a))
    )
    ranked_df = _ranks_among_shared_zones(scores).selectExpr(
        "gnd_id",
        "value",
        f"stack({2 * len(pairs)}, {stack_args}) AS (pair_no, is_first, takes_part, rank)",
    )
    paired_df = aggregate_by(
        ranked_df.filter("takes_part"),
        ["pair_no", "gnd_id"],
        *(
            f"max(CASE WHEN is_first THEN {name} END) AS {name}_a"
            for name in ("value", "rank")
        ),
        *(
            f"max(CASE WHEN NOT is_first THEN {name} END) AS {name}_b"
            for name in ("value", "rank")
        ),
    )
    correlations_df = aggregate_by(
        paired_df,
        ["pair_no"],
        "count(*) AS zone_count",
        f"{correlation('value_a', 'value_b')} AS pearson",
        f"{correlation('rank_a', 'rank_b')} AS spearman",
    )
    pair_rows = [(pair_idx, *pair) for pair_idx, pair in enumerate(pairs)]
    pair_names_df = create_small_dataframe(
        ranked_df.sparkSession, pair_rows, "pair_no int, block_a string, block_b string"
    )
    return (
        pair_names_df.join(correlations_df, "pair_no", "left")
        .drop("pair_no")
        .fillna(0, ["zone_count"])
    )


def _ranks_among_shared_zones(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``value`` per zone and block, with ``rank_with_<other>`` among the zones that also have the other index.

    Each index is sorted only once, using a running count for each other index. Ties get their average rank.
    """
    blocks = sorted(scores)
    wide_df = aggregate_by(
        stack_scores(scores),
        ["gnd_id"],
        *(
            f"max(CASE WHEN block = '{name}' THEN {TARGET_COLUMN} END) AS {name}"
            for name in blocks
        ),
    )
    stack_args = ", ".join(
        f"{block_idx}, {name}, {round_to_eight_decimals(name)}"
        for block_idx, name in enumerate(blocks)
    )
    long_df = wide_df.selectExpr(
        "gnd_id",
        *(f"{name} IS NOT NULL AS has_{name}" for name in blocks),
        f"stack({len(blocks)}, {stack_args}) AS (block_no, value, level)",
    )
    long_df = materialize(long_df.filter("value IS NOT NULL"))
    tie_counts_df = aggregate_by(
        long_df,
        ["block_no", "level"],
        *(f"count_if(has_{name}) AS tied_{name}" for name in blocks),
    )
    cumulative_df = with_running_totals(
        tie_counts_df,
        ["block_no"],
        ["level"],
        {f"up_to_{name}": f"tied_{name}" for name in blocks},
    )
    ranks_df = cumulative_df.selectExpr(
        "block_no",
        "level",
        *(
            f"up_to_{name} - (tied_{name} - 1) / 2 AS rank_with_{name}"
            for name in blocks
        ),
    )
    return lookup(long_df, ranks_df, ["block_no", "level"], "inner")
