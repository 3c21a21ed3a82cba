"""Block-level sampling of data sources to match target mixture weights.

Each source's documents are concatenated in random order and split into blocks with a fixed number of words. Each
output shard samples how many of its slots go to each source. A source's n-th slot in the overall mix is assigned the
block at index n of that source's permutation, so blocks are sampled without replacement within each epoch. Only ids
and counts go through a Spark shuffle until the texts are requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by, create_small_dataframe, union_by_name
from zonesense.cluster.ranking import with_running_totals
from zonesense.llm.permutation import permute_indices
from zonesense.llm.rows import (
    ROW_KEY,
    WORD_PATTERN,
    doc_id,
    select_with_row_key,
    pack_rows,
    shuffle_order_sql,
    unpack_rows,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.texts import TextBuffer, as_bytes

# Capped because per-source totals are collected to the driver and per-source targets are broadcast.
MAX_SOURCES = 100_000

SourceWeights = (
    Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
)

_LAYOUT_COLUMNS = (*ROW_KEY, "doc_id", "number", "start", "copy", "size")
_SLOT_SCHEMA = "shard int, slot int, number int, epoch int, block bigint"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in ``docs``.

    ``sources`` has the columns ``number``, ``source``, ``source_size`` and ``target``. ``layout`` holds each row's
    ``start`` word offset within its source. ``slots`` maps each ``shard`` and ``slot`` to a source's ``block`` and
    ``epoch``.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return one row per document span in each slot, from word ``first`` up to but excluding word ``stop``."""
        block_words = self.block_words
        doc_blocks = self.layout.filter("size > 0").selectExpr(
            *_LAYOUT_COLUMNS,
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block",
        )
        return self.slots.join(doc_blocks, ["number", "block"]).selectExpr(
            "*",
            f"greatest(block * {block_words} - start, 0) AS first",
            f"least((block + 1) * {block_words} - start, size) AS stop",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        word_counts = union_by_name(
            [
                self.layout.select(*_LAYOUT_COLUMNS),
                self.pieces().selectExpr(*_LAYOUT_COLUMNS, "stop - first AS words"),
            ]
        )
        doc_usage = aggregate_by(
            word_counts, _LAYOUT_COLUMNS, "coalesce(sum(words), 0) AS taken"
        ).join(F.broadcast(self.sources), "number")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks: ``shard``, ``slot``, ``source`` and ordered ``parts`` (``doc_id``, ``text``)."""
        parts = self._with_texts(self.pieces(), "shard", "slot", "start").selectExpr(
            "shard",
            "slot",
            "row.source",
            "struct(start, struct(row.doc_id, text) AS part) AS placed",
        )
        return aggregate_by(
            parts,
            ["shard", "slot", "source"],
            "sort_array(collect_list(placed)).part AS parts",
        )

    def documents(self) -> DataFrame:
        """Return the mix with the columns of ``docs``, one row per sampled document or contiguous run of its blocks."""
        spans = aggregate_by(
            self.pieces(),
            [*_LAYOUT_COLUMNS, "epoch"],
            "collect_list(first) AS firsts",
            "collect_list(stop) AS stops",
        )
        merged_spans_sql = "arrays_zip(sort_array(array_except(firsts, stops)), sort_array(array_except(stops, firsts)))"
        return unpack_rows(
            self._with_texts(
                spans.selectExpr(
                    *ROW_KEY, "copy", f"inline({merged_spans_sql}) AS (first, stop)"
                )
            ),
            ["text"],
        )

    def _with_texts(self, spans: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Attach the text of each span.

        Each document is shuffled once and split into words once per row, regardless of the number of spans. Spans are
        collected per ``copy`` so that the arrays do not grow with the number of duplicate rows.
        """
        span_sql = f"struct({', '.join(['first', 'stop', *passthrough_columns])})"
        spans_by_row = aggregate_by(
            spans, [*ROW_KEY, "copy"], f"collect_list({span_sql}) AS spans"
        )
        rows = (
            pack_rows(self.docs, also=["source"])
            .dropDuplicates(ROW_KEY)
            .join(spans_by_row, list(ROW_KEY))
        )
        texts = F.arrow_udf(_passages, "array<string>")(
            text_or_empty("row.text"), "spans.first", "spans.stop"
        )
        span_texts = rows.withColumn("texts", texts).selectExpr(
            "row", "inline(arrays_zip(spans, texts)) AS (span, text)"
        )
        return span_texts.select("row", "span.*", "text")


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated across ``source`` values by ``weights``.

    ``weights`` is either a mapping, where missing sources have zero weight, or a function that receives the sources in
    code point order with null last. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed
    to the other sources. Each source meets its target to within half a block.

    A null source is treated like any other source. Texts with no words are never sampled. Duplicate rows each count,
    and their texts are returned with the remaining columns from one of the duplicates. The plan depends on ``seed``
    but not on partitioning.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_words and shard_blocks must be positive, and share not negative"
        )
    spark = docs.sparkSession
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    copy_id = F.monotonically_increasing_id().alias("copy")
    with ScratchDirectory(spark) as scratch:
        rows = scratch.store(
            select_with_row_key(
                docs,
                doc_id(),
                F.col("source").cast("string"),
                word_count,
                copy_id,
                also=["source"],
            )
        )
        totals = (
            rows.groupBy("source")
            .sum("size")
            .orderBy(F.asc_nulls_last("source"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
            )
        names = [name for name, _ in totals]
        sizes = np.array([size for _, size in totals], np.int64)
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = allocate_capped_targets(
            np.array(source_weights, float), max_epochs * sizes, share * sizes.sum()
        )
        records = zip(range(len(names)), names, sizes.tolist(), targets.tolist())
        sources = create_small_dataframe(
            spark,
            records,
            "number int, source string, source_size bigint, target double",
        )
        indexed_rows = rows.join(
            F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])
        )
        indexed_rows = indexed_rows.select(*ROW_KEY, "doc_id", "number", "copy", "size")
        order_sql, band_sql = shuffle_order_sql(spark, seed)
        running_totals = with_running_totals(
            indexed_rows, ["number"], [order_sql, "copy"], {"due": "size"}, band_sql
        )
        layout = materialize_as_parquet(
            running_totals.withColumn("start", F.expr("due - size")).select(
                *_LAYOUT_COLUMNS
            )
        )

    draws = np.array(
        [_block_count(*source, block_words) for source in zip(targets, sizes)], np.int64
    )
    num_shards = math.ceil(draws.sum() / shard_blocks)
    fill_shards = partial(_fill_shards, draws, sizes, block_words, shard_blocks, seed)
    num_partitions = max(1, min(num_shards, spark.sparkContext.defaultParallelism))
    slots = spark.range(0, num_shards, 1, num_partitions).mapInArrow(
        fill_shards, _SLOT_SCHEMA
    )
    return MixPlan(docs, sources, layout, materialize_as_parquet(slots), block_words)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing the excess until no target exceeds its cap."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    targets = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        targets[active] = (
            (budget - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        if not (over_cap := targets > caps).any():
            break
        targets[over_cap], active = caps[over_cap], active & ~over_cap
    return targets


def sample_shard_counts(
    draws: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count across all earlier shards and its slot count in this shard.

    The counts are multinomial, conditioned on each source's slots summing to its ``draws``. The shard range is
    repeatedly bisected with a seeded draw that is identical in every task, so shards can be computed independently.
    """
    low = 0
    high = math.ceil(draws.sum() / shard_blocks)
    preceding_counts = np.zeros_like(draws)
    counts = draws
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = _sample_slot_counts(
            counts,
            (middle - low) * shard_blocks,
            np.random.default_rng([seed, low, high]),
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            preceding_counts = preceding_counts + left_counts
            counts = counts - left_counts
    return preceding_counts, counts


def _sample_slot_counts(
    counts: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``num_slots`` from per-source ``counts``: a binomial draw, then multinomial draws to the exact total."""
    sampled = rng.binomial(counts, num_slots / counts.sum())
    while shortfall := num_slots - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * np.minimum(
            pool, rng.multinomial(abs(shortfall), pool / pool.sum())
        )
    return sampled


def _block_count(target: float, size: int, block_words: int) -> int:
    epochs, remainder = divmod(target, max(size, 1))
    blocks_per_epoch = math.ceil(size / block_words)
    extra_blocks = min(
        round(remainder / block_words),
        blocks_per_epoch,
        key=lambda blocks: abs(min(blocks * block_words, size) - remainder),
    )
    return int(epochs) * blocks_per_epoch + extra_blocks


def _fill_shards(
    draws: np.ndarray,
    sizes: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
    batches: Iterable,
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        preceding_counts, counts = sample_shard_counts(draws, shard, shard_blocks, seed)
        sampled_blocks = [
            _blocks(
                preceding_counts[source_index] + np.arange(counts[source_index]),
                int(sizes[source_index]),
                block_words,
                [seed, source_index],
            )
            for source_index in np.flatnonzero(counts)
        ]
        epochs, blocks = np.concatenate(sampled_blocks, axis=1)
        yield pa.record_batch(
            {
                "shard": np.full(len(blocks), shard, np.int32),
                "slot": permute_indices(
                    np.arange(len(blocks)), len(blocks), [seed, shard]
                ).astype(np.int32),
                "number": np.repeat(np.arange(len(counts), dtype=np.int32), counts),
                "epoch": epochs.astype(np.int32),
                "block": blocks,
            }
        )


def _blocks(
    draw_indices: np.ndarray, size: int, block_words: int, key: list[int]
) -> np.ndarray:
    """Return the epoch and block for each of a source's draws. The partial block, if any, is last in every epoch."""
    epochs, blocks = np.divmod(draw_indices, math.ceil(size / block_words))
    for epoch in np.unique(epochs):
        is_full_block = (epochs == epoch) & (blocks < size // block_words)
        blocks[is_full_block] = permute_indices(
            blocks[is_full_block], size // block_words, [*key, 1 + epoch]
        )
    return np.array([epochs, blocks])


def _passages(texts: pa.Array, firsts: pa.Array, stops: pa.Array) -> pa.Array:
    """Extract the text of each word range, keeping trailing whitespace so the ranges concatenate to the full text."""
    passages = []
    for text, span_starts, span_stops in zip(
        as_bytes(texts), firsts.to_pylist(), stops.to_pylist()
    ):
        word_offsets = np.concatenate(
            [[0], TextBuffer([text]).word_bounds()[0][1:], [len(text)]]
        )
        passages.append(
            [
                text[start:end]
                for start, end in zip(
                    word_offsets[span_starts], word_offsets[span_stops]
                )
            ]
        )
    return pa.array(passages, pa.list_(pa.binary())).view(pa.list_(pa.string()))
