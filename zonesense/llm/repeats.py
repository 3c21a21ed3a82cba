"""Exact substring deduplication: remove every repeated passage in a corpus, found as adjacent suffix array entries.

The suffix array is built in buckets, and only where it can reveal a repeat. Each suffix is bucketed by its anchor: the
substring starting at the minimizer (lowest rolling hash) of its leading bytes. Suffixes that begin with the same
passage have the same anchor, so they are adjacent within one bucket. Consecutive suffixes that share an anchor form a
segment.

1. Split all texts into segments, each shuffled as two 64-bit hashes instead of its bytes.
2. Deduplicate and count the segments, so a passage that occurs in a million documents is sorted once.
3. Fetch the bytes for buckets with several distinct segments, and sort their suffixes using prefix-free parsing.
4. Split oversized buckets again with a longer anchor. The final anchor is the whole passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup
from zonesense.llm.prefix_free import TRIGGER_BYTES, repeated_starts, rolling_hashes
from zonesense.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_with_row_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    as_bytes,
    run_start_mask,
    slice_by_bytes,
)

_CHUNK_KEY = (*ROW_KEY, "base")
_SEGMENTS_SCHEMA = f"{ROW_KEY_SCHEMA}, base bigint, start bigint, size bigint, reach bigint, bucket bigint, content bigint"
_EXCERPTS_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, base bigint, bucket bigint, crowded boolean, bytes binary"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = (
    "struct<kept_bytes: binary, spans: array<struct<start: bigint, end: bigint>>>"
)


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_entries: int = 1024
) -> DataFrame:
    """Add ``kept_bytes``, the UTF-8 text without its repeats, and ``spans``, the maximal ranges of removed bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at another position, in the same
    or any other document. All occurrences are removed, including overlapping ones. ``bucket_entries`` bounds memory
    per task and has no effect on the result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as occurrences, regardless of their ids.
    """
    return unpack_rows(
        _remove_repeated_spans(docs, length, bucket_entries, whole_characters=False),
        ["kept_bytes", "spans"],
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 400, bucket_entries: int = 1024
) -> DataFrame:
    """Remove repeats from ``text`` as in ``remove_repeats``, dropping a whole character if any of its bytes is removed."""
    deduplicated_df = _remove_repeated_spans(
        docs, length, bucket_entries, whole_characters=True
    )
    return unpack_rows(
        deduplicated_df.selectExpr("row", "string(kept_bytes) AS text"), ["text"]
    )


def _remove_repeated_spans(
    docs: DataFrame, length: int, bucket_entries: int, whole_characters: bool
) -> DataFrame:
    """Return ``row``, ``kept_bytes`` and ``spans``. Only texts with repeats are sent from the JVM to the removal UDF."""
    if length < TRIGGER_BYTES or bucket_entries < 1:
        raise ValueError(
            f"length must be at least {TRIGGER_BYTES}, and bucket_entries positive"
        )

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            _remove_spans(text, text_spans.as_py(), whole_characters)
            for text, text_spans in zip(as_bytes(texts), spans)
        )
        return pa.array(
            rows, pa.struct({"kept_bytes": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})
        )

    joined_df = lookup(
        pack_rows(docs), _find_repeated_spans(docs, length, bucket_entries), ROW_KEY
    )
    has_repeats = F.col("found").isNotNull()
    text = text_or_empty("row.text").cast("binary")
    # Mark the UDF non-deterministic so that a downstream filter on the text does not make Spark evaluate it twice.
    removal_result = F.arrow_udf(
        remove_batch_spans, _REMOVAL_RESULT_TYPE
    ).asNondeterministic()(F.when(has_repeats, text), F.coalesce("found", F.array()))
    kept_bytes = F.when(has_repeats, F.col("cut.kept_bytes")).otherwise(text)
    return joined_df.withColumn("cut", removal_result).select(
        "row", kept_bytes.alias("kept_bytes"), "cut.spans"
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, bucket_entries: int
) -> DataFrame:
    """Return ``ROW_KEY`` and ``found``, the sorted and possibly overlapping spans, for each document with repeats."""
    chunks_df = select_with_row_key(
        docs,
        F.lit(0).cast("bigint").alias("base"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    span_dfs, sortable_dfs = [], []
    with ScratchDirectory(docs.sparkSession) as scratch:
        for anchor in sorted(
            {max(TRIGGER_BYTES, length // 4), length - length // 25, length}
        ):
            extract_segments = partial(_extract_segments, length=length, anchor=anchor)
            segments_df = scratch.store(
                chunks_df.mapInArrow(extract_segments, _SEGMENTS_SCHEMA)
            )
            distinct_df = scratch.store(_distinct_segments(segments_df))
            span_dfs.append(
                scratch.store(
                    _duplicate_segment_spans(segments_df, distinct_df), large=True
                )
            )
            if anchor == length:
                break
            requests_df = scratch.store(
                _build_excerpt_requests(distinct_df, bucket_entries), large=True
            )
            fetched_df = lookup(chunks_df, requests_df, _CHUNK_KEY, "inner").mapInArrow(
                _fetch_excerpts, _EXCERPTS_SCHEMA
            )
            excerpts_df = scratch.store(fetched_df, large=True)
            sortable_dfs.append(excerpts_df.filter("NOT crowded"))
            chunks_df = excerpts_df.filter("crowded").select(*_CHUNK_KEY, "bytes")
            if chunks_df.isEmpty():
                break
        if sortable_dfs:
            bucketed_df = (
                union_by_name(sortable_dfs)
                .repartition("bucket")
                .sortWithinPartitions("bucket", *_CHUNK_KEY)
            )
            find_spans = partial(_find_adjacent_suffix_spans, length=length)
            span_dfs.append(
                bucketed_df.mapInArrow(
                    find_spans, f"{ROW_KEY_SCHEMA}, start bigint, end bigint"
                )
            )
        return materialize_as_parquet(
            aggregate_by(
                union_by_name(span_dfs),
                ROW_KEY,
                "sort_array(collect_set(struct(start, end))) AS found",
            )
        )


def _distinct_segments(segments_df: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping one location for each and setting ``copied`` if it occurs more than once."""
    location_aggs = (
        f"first({name}) AS {name}" for name in (*_CHUNK_KEY, "start", "size")
    )
    return aggregate_by(
        segments_df,
        ["bucket", "content"],
        "count(*) > 1 OR max(reach > size) AS copied",
        *location_aggs,
    )


def _duplicate_segment_spans(
    segments_df: DataFrame, distinct_df: DataFrame
) -> DataFrame:
    duplicates_df = lookup(
        segments_df,
        distinct_df.filter("copied").select("bucket", "content"),
        ["bucket", "content"],
        "inner",
    )
    return duplicates_df.selectExpr(
        *ROW_KEY, "base + start AS start", "base + start + reach AS end"
    )


def _build_excerpt_requests(distinct_df: DataFrame, bucket_entries: int) -> DataFrame:
    """List the segments to fetch from each text chunk: those in buckets where suffix sorting may find a new repeat."""
    bucket_stats_df = aggregate_by(
        distinct_df, ["bucket"], "count(*) AS entries", "min(copied) AS known"
    )
    oversized_sql = f"entries > {bucket_entries} AS crowded"
    unresolved_df = bucket_stats_df.filter("entries > 1 AND NOT known").selectExpr(
        "bucket", oversized_sql
    )
    requested_df = lookup(distinct_df, unresolved_df, ["bucket"], "inner")
    return aggregate_by(
        requested_df,
        _CHUNK_KEY,
        "collect_list(struct(start, size, bucket, crowded)) AS wanted",
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split text chunks into hashed segments.

    A run of identical segments, as in periodic text, collapses to one row whose ``reach`` exceeds its ``size``.
    """
    for chunks in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["bytes"], SLICE_BYTES // 4)
    ):
        texts = TextBuffer(as_bytes(chunks["bytes"]))
        if texts.sizes.max() < length:
            continue
        anchor_starts = _minimizer_positions(rolling_hashes(texts), length - anchor + 1)
        start_limits = np.maximum(texts.ends - length + 1, texts.starts)
        boundaries = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(run_start_mask(anchor_starts)),
                    texts.offsets,
                    start_limits,
                ]
            )
        )
        text_indices = texts.owners(boundaries[:-1])
        in_bounds = boundaries[:-1] < start_limits[text_indices]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] + length - 1
        text_indices = text_indices[in_bounds]
        buckets = _hash_substrings(
            texts, anchor_starts[starts], anchor_starts[starts] + anchor
        )
        content_hashes = _hash_substrings(texts, starts, ends)
        run_starts = np.flatnonzero(
            run_start_mask(text_indices, buckets, content_hashes)
        )
        yield _beside(
            chunks.select(_CHUNK_KEY).take(text_indices[run_starts]),
            start=(starts - texts.starts[text_indices])[run_starts],
            size=(ends - starts)[run_starts],
            reach=np.maximum.reduceat(ends, run_starts) - starts[run_starts],
            bucket=buckets[run_starts],
            content=content_hashes[run_starts],
        )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, width - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return (minima & position_mask).view(np.int64)


def _hash_substrings(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(texts.raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _fetch_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the requested segments from their texts, skipping consecutive duplicate rows."""
    for batch in _drop_consecutive_duplicates(batches, _CHUNK_KEY):
        for chunks in (batch[rows] for rows in slice_by_bytes(batch["bytes"])):
            texts, text_indices = (
                as_bytes(chunks["bytes"]),
                chunks["wanted"].value_parent_indices().to_numpy(),
            )
            starts, sizes, buckets, is_oversized = chunks["wanted"].flatten().flatten()
            locations = zip(
                text_indices.tolist(), starts.to_pylist(), sizes.to_pylist()
            )
            yield _beside(
                chunks.select(ROW_KEY).take(text_indices),
                base=chunks["base"].to_numpy()[text_indices] + starts.to_numpy(),
                bucket=buckets,
                crowded=is_oversized,
                bytes=[
                    texts[text_index][start : start + size]
                    for text_index, start, size in locations
                ],
            )


def _find_adjacent_suffix_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans by sorting the suffixes of each group of buckets.

    Duplicate rows can each emit the same excerpt. Their spans are already known, so only one copy is kept.
    """
    grouped_slices = _group_bucket_slices(
        _drop_consecutive_duplicates(batches, ("bucket", *_CHUNK_KEY))
    )
    for _, group in groupby(grouped_slices, key=lambda item: item[0]):
        excerpts = pa.concat_batches([rows for _, rows in group])
        texts = TextBuffer(as_bytes(excerpts["bytes"]))
        repeat_positions = repeated_starts(texts, length)
        run_starts = np.flatnonzero(
            run_start_mask(repeat_positions - np.arange(len(repeat_positions)))
        )
        text_indices = texts.owners(repeat_positions[run_starts])
        starts = (
            repeat_positions[run_starts]
            + (excerpts["base"].to_numpy() - texts.starts)[text_indices]
        )
        ends = starts + np.diff(run_starts, append=len(repeat_positions)) - 1 + length
        yield _beside(
            excerpts.select(ROW_KEY).take(text_indices), start=starts, end=ends
        )


def _drop_consecutive_duplicates(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Drop rows whose ``key`` equals that of the previous row, including across batch boundaries."""
    previous_key = None
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in key]
        is_run_start = run_start_mask(*columns)
        is_run_start[0], previous_key = [
            column[0] for column in columns
        ] != previous_key, [column[-1] for column in columns]
        if is_run_start.any():
            yield batch.filter(is_run_start)


def _group_bucket_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(group_id, slice)`` pairs such that no bucket is split across groups. Input must be sorted by bucket."""
    group_id, previous_bucket = 0, None
    for excerpts in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["bytes"], SLICE_BYTES // 4)
    ):
        buckets = excerpts["bucket"].to_numpy()
        if n_carryover := int(np.count_nonzero(buckets == previous_bucket)):
            yield group_id, excerpts[:n_carryover]
        if n_carryover < len(buckets):
            group_id = group_id + 1
            previous_bucket = buckets[-1]
            yield group_id, excerpts[n_carryover:]


def _beside(rows: pa.RecordBatch, **columns: Iterable) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)


def _remove_spans(
    text: bytes, spans: list[dict], whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    merged_spans = []
    for start, end in ((span["start"], span["end"]) for span in spans):
        while whole_characters and text[start] & 0xC0 == 0x80 and start:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    boundaries = [0, *(offset for span in merged_spans for offset in span), len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        merged_spans,
    )
