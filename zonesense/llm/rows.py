"""Row keys and helpers for joining narrow results back to their source rows, regardless of ids or other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonesense.cluster.skew import lookup

# The join key includes a hash of the text to distinguish documents with duplicate or null ids.
ROW_KEY = ("doc", "digest")
ROW_KEY_SCHEMA = "doc bigint, digest bigint"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = -(2**63)


def text_or_empty(name: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def select_with_row_key(
    docs: DataFrame, *columns: Column | str, also: Sequence[str] = ()
) -> DataFrame:
    """Select ``ROW_KEY`` followed by ``columns``. Columns named in ``also`` are included in the key's hash."""
    digest = F.xxhash64(F.col("text").cast("string"), *also)
    return docs.select(
        F.coalesce(doc_id(), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        digest.alias("digest"),
        *columns,
    )


def shuffle_order_sql(spark: SparkSession, seed: int = 0) -> tuple[str, str]:
    """Build SQL for a pseudorandom sort key on ``ROW_KEY`` and its equal-width range bucket, several per shuffle partition."""
    order_sql = f"xxhash64({', '.join(ROW_KEY)}, {seed}L)"
    bucket_bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    return order_sql, f"shiftright({order_sql}, {64 - bucket_bits})"


def attach_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` onto ``docs``. ``results_df`` must have at most one row per ``ROW_KEY``."""
    return unpack_rows(
        lookup(pack_rows(docs), results_df, ROW_KEY), _result_columns(results_df)
    )


def attach_documents(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each row of ``results_df`` to ``docs``, after deduplicating ``docs`` on ``ROW_KEY``."""
    return unpack_rows(
        pack_rows(docs).dropDuplicates(ROW_KEY).join(results_df, list(ROW_KEY)),
        _result_columns(results_df),
    )


def pack_rows(docs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return ``ROW_KEY`` and all input columns nested in the struct ``row``, avoiding collisions with internal columns."""
    return select_with_row_key(docs, F.struct("*").alias("row"), also=also)


def unpack_rows(packed_df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing any field of the same name in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(columns | {name.lower(): F.col(name) for name in extra_columns}).values()
    )


def _result_columns(results_df: DataFrame) -> list[str]:
    return [name for name in results_df.columns if name not in ROW_KEY]
