"""Tree aggregation of a wide numeric table into a summary whose size depends only on the number of columns."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize

Summary = TypeVar("Summary")

MERGE_WIDTH = 64


def tree_aggregate_batches(
    rows: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Apply ``summarize`` to each Arrow batch as a matrix, with nulls as NaN, and tree-reduce the results.

    This computes the thousands of sums needed for a correlation matrix as one matrix product; a SQL aggregate of that
    width would not compile. No process receives more than about ``MERGE_WIDTH`` summaries. A summary must consist
    of NumPy arrays and built-in containers.
    """
    zero_value = summarize(np.empty((0, len(columns))))

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge, summaries, zero_value))]}
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarize(np.asarray(batch.to_tensor(null_to_nan=True)))
            for batch in batches
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(summary.as_py())
            for batch in batches
            for summary in batch["summary"]
        )

    numeric_df = rows.selectExpr(
        *(f"double({column}) AS _{i}" for i, column in enumerate(columns))
    )
    # Getting the partition count triggers the upstream shuffles; checkpoint so that the merge does not rerun them.
    partials_df = materialize(
        numeric_df.mapInArrow(summarize_partition, "summary binary")
    )
    num_partitions = partials_df.rdd.getNumPartitions()
    while num_partitions > MERGE_WIDTH:
        num_partitions = math.ceil(num_partitions / MERGE_WIDTH)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partition, "summary binary"
        )
    return reduce(
        merge, (pickle.loads(row.summary) for row in partials_df.collect()), zero_value
    )
