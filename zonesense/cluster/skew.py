"""Skew-tolerant joins and group aggregates for tables with hot keys.

A single business line, city tower or mainland can account for a third of all rows. Aggregations handle this with
map-side combining; windows and joins need the helpers in this module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.frames import (
    aggregate_by,
    create_small_dataframe,
    union_by_name,
    choose_partition_count,
)

SLICE_ROWS = 5_000
MAX_HOT_GROUPS = 10_000
STREAM_SALT_BUCKETS = 32
MAX_BROADCAST_BYTES = 2**25
GATHERED_TASK_ROWS = 400_000
REPARTITIONED_GROUP_SLICES = 20

RepartitionFn = Callable[[DataFrame], DataFrame]


def ungathered(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged; this is the no-op ``RepartitionFn``."""
    return rows


def apply_by_group(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations, windows and joins that each stay within a group of ``keys``."""
    return union_by_name(
        transform(repartition(subset_df))
        for subset_df, repartition in split_by_skew(rows, keys)
    )


def split_by_skew(
    rows: DataFrame, keys: Sequence[str]
) -> list[tuple[DataFrame, RepartitionFn]]:
    """Split ``rows`` into non-skewed and skewed subsets, each with a ``RepartitionFn`` to use first or after a join.

    Non-skewed groups are co-located by one shuffle, which a whole chain of operations can reuse, into partitions of
    about ``GATHERED_TASK_ROWS`` rows. To detect hot keys, rows are counted in ``MAX_HOT_GROUPS`` hash buckets. Buckets
    far above the mean are not repartitioned, so that aggregations combine their rows map-side. ``rows`` is read
    several times.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {MAX_HOT_GROUPS})"
    bucket_sizes = dict(
        aggregate_by(
            rows.selectExpr(f"{bucket_expr} AS lot"), ["lot"], "count(*)"
        ).collect()
    )
    skew_threshold = (
        2 * sum(bucket_sizes.values()) / MAX_HOT_GROUPS
        + REPARTITIONED_GROUP_SLICES * SLICE_ROWS
    )
    hot_buckets = [
        str(bucket) for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]
    non_skewed_count = sum(
        size for size in bucket_sizes.values() if size <= skew_threshold
    )
    num_partitions = choose_partition_count(
        rows.sparkSession, non_skewed_count, least=SLICE_ROWS, most=GATHERED_TASK_ROWS
    )

    def repartition_by_keys(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys)

    if not hot_buckets:
        return [(rows, repartition_by_keys)]
    is_hot = F.expr(f"{bucket_expr} IN ({', '.join(hot_buckets)})")
    return [
        (rows.filter(~is_hot), repartition_by_keys),
        (rows.filter(is_hot), ungathered),
    ]


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **agg_exprs: str
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function, without sending a hot group to one task.

    The largest groups are aggregated map-side and their totals are joined back with a broadcast of at most
    ``MAX_HOT_GROUPS`` rows; their own rows are salted on ``spread_by`` into slices of about ``SLICE_ROWS``. All other
    groups use a window, and none of those can exceed ``SLICE_ROWS`` rows or ``1 / MAX_HOT_GROUPS`` of the table,
    whichever is larger. Both paths are exact.

    Both paths read ``rows``. Spark computes it only once if it is checkpointed, or if it ends in a shuffle whose
    columns are all used by the aggregates.
    """
    key_list = ", ".join(keys)
    hot_groups_df = (
        aggregate_by(
            rows,
            keys,
            "count(*) AS _size",
            *(f"{expr} AS _hot_{name}" for name, expr in agg_exprs.items()),
        )
        .filter(f"_size > {SLICE_ROWS}")
        .orderBy("_size", ascending=False)
        .limit(MAX_HOT_GROUPS)
        .withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    salted_df = rows.join(
        F.broadcast(hot_groups_df), join_condition, "left"
    ).selectExpr(
        "*", f"pmod(xxhash64({spread_by}), _size DIV {SLICE_ROWS} + 1) AS _salt"
    )
    return salted_df.selectExpr(
        *rows.columns,
        *(
            f"if(_salt IS NULL, {expr} OVER (PARTITION BY {key_list}, _salt), _hot_{name}) AS {name}"
            for name, expr in agg_exprs.items()
        ),
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension table in a way that lets adaptive query execution (AQE) split hot keys.

    Spark broadcasts the dimension only if its measured size is small. Otherwise it splits skewed partitions, unless
    the join shares its shuffle with an upstream or downstream aggregation. Adding a hash of the keys as an extra join
    key forces a separate shuffle for the join.
    """
    key_hash_expr = f"hash({', '.join(keys)}) AS _key_hash"
    if any(
        facts.schema[key].dataType != dimension.schema[key].dataType for key in keys
    ):
        raise ValueError(
            f"both sides of a lookup need the same types for {', '.join(keys)}"
        )
    return (
        facts.selectExpr("*", key_hash_expr)
        .join(dimension.selectExpr("*", key_hash_expr), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salt_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_slice`` as an extra join key to both sides of a many-to-many join on non-null keys.

    For the ``MAX_HOT_GROUPS`` largest keys, each side is hashed into buckets of about ``SLICE_ROWS`` rows, and each row
    is replicated once per bucket of the other side. Every pair of rows still matches exactly once.
    """
    tagged_keys_df = union_by_name(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    bucket_counts_df = aggregate_by(
        tagged_keys_df,
        keys,
        *(
            f"count({side}) DIV {SLICE_ROWS} + 1 AS {side}"
            for side in ("_left", "_right")
        ),
    )
    hot_keys = (
        bucket_counts_df.filter("_left * _right > 1")
        .orderBy(F.expr("-_left * _right"))
        .take(MAX_HOT_GROUPS)
    )
    if not hot_keys:
        return left.selectExpr("*", "0L AS _slice"), right.selectExpr(
            "*", "0L AS _slice"
        )
    hot_keys = F.broadcast(
        create_small_dataframe(
            left.sparkSession, hot_keys, bucket_counts_df.schema.toDDL()
        )
    )

    def add_salt(rows: DataFrame, salts_expr: str) -> DataFrame:
        hashed_df = rows.selectExpr("*", "xxhash64(*) AS _lot").join(
            hot_keys, list(keys), "left"
        )
        return hashed_df.selectExpr(
            *rows.columns, f"explode(coalesce({salts_expr}, array(0L))) AS _slice"
        )

    return (
        add_salt(left, "sequence(pmod(_lot, _left), _left * _right - 1, _left)"),
        add_salt(
            right,
            "sequence(pmod(_lot, _right) * _left, (pmod(_lot, _right) + 1) * _left - 1)",
        ),
    )


def join_stream_to_dimension(
    stream: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a stream to a static dimension table in a stateful query, where AQE cannot split hot keys.

    A dimension of up to ``MAX_BROADCAST_BYTES`` is broadcast. A larger one is replicated ``STREAM_SALT_BUCKETS``
    times, and each stream row is salted with a hash of its contents.
    """
    if (
        dimension.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return stream.join(F.broadcast(dimension), list(keys))
    salted_stream = stream.selectExpr(
        "*", f"pmod(hash(*), {STREAM_SALT_BUCKETS}) AS _salt"
    )
    replicated_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_stream.join(replicated_dimension, [*keys, "_salt"]).drop("_salt")
