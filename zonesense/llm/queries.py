"""Queries that run each operator with production settings on a folder of ``documents``, ``labels`` and ``pages``.

The results are compact reports, with counts and checksums in place of texts and tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.llm.main_text import extract_main_text
from zonesense.llm.mixing import mix_sources
from zonesense.llm.near_duplicates import find_near_duplicate_clusters
from zonesense.llm.packing import pack_sequences, explode_sequence_pieces
from zonesense.llm.quality import evaluate_quality
from zonesense.llm.repeats import remove_repeats
from zonesense.llm.sharding import build_shard_manifest
from zonesense.llm.token_shards import write_token_shards
from zonesense.llm.tokens import Vocabulary
from zonesense.llm.toxicity import fit_classifier, with_toxicity

SHARDS = 24
TOXICITY_THRESHOLD = 0.7
END_OF_TEXT_ID = 50256

_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return the weights 1, 2, 3, 1, 2, ... in source order."""
    return [1 + index % 3 for index in range(len(sources))]


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by bytes and co-locating identical texts."""
    return build_shard_manifest(
        read_table(spark, folder, "documents"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 80% word-bigram similarity, and whether it is the one kept."""
    clusters_df = find_near_duplicate_clusters(
        read_table(spark, folder, "documents"), shingle_words=2, percent=80
    )
    return clusters_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized mix with cycling source weights 1, 2, 3."""
    return mix_sources(read_table(spark, folder, "documents"), cycling_weights).usage()


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text of each page."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of 2,048 tokens."""
    pieces_df = explode_sequence_pieces(
        pack_sequences(read_table(spark, folder, "documents"), Vocabulary.load())
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write binary token shards in training order to a new work folder and return their index."""
    vocabulary = Vocabulary.load(end_id=END_OF_TEXT_ID, plain_specials=True)
    index_df = write_token_shards(
        read_table(spark, folder, "documents"),
        allocate_work_folder(spark, "token-shards"),
        vocabulary,
    )
    return index_df.selectExpr(
        "slot",
        "shard",
        "byte_offset",
        "n_tokens",
        "ids_crc32",
        "pieces.doc_id AS doc_ids",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs certified for its language."""
    quality_df = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with a third of the labels held out."""
    docs = read_table(spark, folder, "documents")
    classifier = fit_classifier(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({_IS_HELD_OUT})")
    )
    return with_toxicity(docs.select("doc_id", "text"), classifier).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and remaining-text hash."""
    deduplicated_df = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), length=400
    )
    removed_bytes_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        f"length(kept_bytes) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
