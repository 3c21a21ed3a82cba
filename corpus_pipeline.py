"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. All stages except the last preserve the columns of ``docs``.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.cluster.session import start_session
from zonesense.llm.mixing import mix_sources
from zonesense.llm.near_duplicates import drop_near_duplicates
from zonesense.llm.packing import pack_sequences, explode_sequence_pieces
from zonesense.llm.quality import drop_low_quality
from zonesense.llm.queries import cycling_weights, read_table
from zonesense.llm.repeats import deduplicate_substrings
from zonesense.llm.rows import WORD_PATTERN
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.tokens import Vocabulary
from zonesense.sources import files
from zonesense.sources.tables import write_parquet

# Fifty words of prose exceed this threshold, so all repeated passages of that length are removed.
MIN_REPEAT_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages from the texts and drop documents with no remaining words."""
    return _refresh_char_count(
        deduplicate_substrings(docs, MIN_REPEAT_BYTES).filter(
            F.col("text").rlike(WORD_PATTERN)
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Upsampled documents yield multiple rows with the same id."""
    return _refresh_char_count(mix_sources(docs, cycling_weights).documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids and position."""
    pieces = explode_sequence_pieces(pack_sequences(docs, Vocabulary.load()))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's result as Parquet.

    The final result is written to ``output``, which must not exist yet. It defaults to a work directory that lasts
    for the lifetime of the application.
    """
    output = files.require_absent(
        spark, output or allocate_work_folder(spark, "sequences")
    )
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDirectory(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), large=True)
        return write_parquet(final_stage(spark, docs, sf_dir), output)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists, preserving its data type."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.folder, options.output)
