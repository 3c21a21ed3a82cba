"""Small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder, create_dataframe

_SYLLABLES = "an be co dé er fi go hu in jo ka lö me nu op ra si tu ve wo".split()
# Column names that collide with the operators' internal columns or require quoting.
_CONFLICTING_COLUMNS = "doc digest row size node shard slot start copy number kept score Spans fingerprint a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 120)),
    (1, generate_text(1, 120)),
    (1, generate_text(2, 90)),
    (None, generate_text(3, 70)),
    (None, generate_text(4, 200)),
    (None, None),
    (-5, generate_text(4, 200)),
    (2**62, ""),
    (6, None),
    (7, " \t\n\x0b\x0c\r"),
    (8, "One"),
    (9, "no break \x00 \U0001f600 ÉCOLE İ <|endoftext|>\r\nno break"),
    (10, generate_text(5, 100_000)),
    (11, "a" * 30_000),
    (12, "é, " * 2_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def create_edge_case_documents(
    spark: SparkSession, rows: Iterable[Sequence] = EDGE_CASE_ROWS
) -> DataFrame:
    """Create documents with null and duplicate ids, null, empty and very long texts, and conflicting column names."""
    extra_columns = {
        "lang": F.expr("if(doc_id % 2 = 0, 'en', NULL)"),
        "source": F.expr("if(doc_id < 9, 'web', NULL)"),
    }
    return documents(spark, rows).withColumns(
        extra_columns
        | dict.fromkeys(_CONFLICTING_COLUMNS, F.expr("map('not', 'mine')"))
    )


def load_texts(name: str) -> dict[int, str]:
    table = pq.read_table(f"{get_data_folder(name)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_labels(name: str, column: str) -> dict[int, int]:
    table = pq.read_table(f"{get_data_folder(name)}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def run_reference_sql(statement: str, name: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the named dataset's ``documents`` table."""
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{get_data_folder(name)}/documents.parquet")
    )
    return pa.table(connection.sql(statement))
