"""Exact ranks, running totals and quantiles within groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    band: str | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` for each entry of ``sum_exprs``.

    Rows are sorted by ``order_by`` ascending within each group of non-null ``keys``. Each group is split into
    contiguous bands; a task sums one band and adds the total of the preceding bands as an offset. ``band`` must be an
    expression that is non-decreasing in the sort order. If it is omitted, the bands are range partitions, which are
    checkpointed because Spark chooses their boundaries by sampling.
    """
    if band is None:
        range_partitioned_df = df.repartitionByRange(*keys, *map(F.expr, order_by))
        banded_df = materialize(
            range_partitioned_df.selectExpr("*", "spark_partition_id() AS _band")
        )
    else:
        banded_df = df.selectExpr("*", f"{band} AS _band")
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    band_sums_df = aggregate_by(
        banded_df,
        [*keys, "_band"],
        *(f"sum({expr}) AS _{name}" for name, expr in sum_exprs.items()),
    )
    offsets_df = band_sums_df.selectExpr(
        *keys,
        "_band",
        *(
            f"sum(_{name}) OVER ({partition_clause} ORDER BY _band) - _{name} AS _before_{name}"
            for name in sum_exprs
        ),
        *(
            f"sum(_{name}) OVER ({partition_clause}) AS {name}_total"
            for name in sum_exprs
        ),
    )
    running_window = f"{partition_clause}, _band ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return banded_df.join(offsets_df, [*keys, "_band"]).selectExpr(
        *df.columns,
        *(
            f"_before_{name} + sum({expr}) OVER ({running_window}) AS {name}"
            for name, expr in sum_exprs.items()
        ),
        *(f"{name}_total" for name in sum_exprs),
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    band: str | None = None,
) -> DataFrame:
    """Add the 1-based row number ``<name>`` per group, by ``order_by`` ascending, and the group size ``<name>_total``."""
    return with_running_totals(df, keys, order_by, {name: "1"}, band)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group and one column per named quantile, interpolated at position ``1 + q (n - 1)``.

    The remaining columns of ``df`` act as tie-breakers, so a very frequent value can be spread over several tasks.
    """
    order_by = [
        value_col,
        *(name for name in df.columns if name not in (*keys, value_col)),
    ]
    ranked_df = with_rank(
        df.filter(f"{value_col} IS NOT NULL"), keys, order_by, "place"
    )
    return aggregate_by(
        ranked_df,
        keys,
        *(
            f"sum({value_col} * greatest(0D, 1 - abs(place - 1 - {q}D * (place_total - 1)))) AS {name}"
            for name, q in quantiles.items()
        ),
    )
