"""Main text extraction for a table of web pages, using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.llm.rows import text_or_empty
from zonesense.llm.texts import as_bytes, slice_by_bytes
from zonesense.llm.wrappers import extract_cohort

COHORT_BYTES = 2**23
MAX_SPLIT_HOSTS = 100_000

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (its blocks in order, separated by blank lines) per row.

    Each task processes one cohort at a time: about ``cohort_pages`` pages from one host, grouped by hash, from which a
    wrapper is induced. To limit skew, the ``MAX_SPLIT_HOSTS`` largest hosts are salted across tasks; any other host
    has at most ``1 / MAX_SPLIT_HOSTS`` of the pages. The HTML is shuffled once and parsed once.

    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages without a host
    are grouped as one host. Duplicate pages count once, so they never cause an article to be classified as template.
    A page with no other page to align against is classified using only its markup and links.
    """
    host_hash = F.xxhash64(
        F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    ).alias("host")
    keyed_pages = pages.select(
        host_hash,
        "page_id",
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    host_counts = (
        pages.groupBy(host_hash).count().filter(F.col("count") >= 2 * cohort_pages)
    )
    largest_hosts = host_counts.orderBy(F.desc("count"), "host").limit(MAX_SPLIT_HOSTS)
    group_sql = f"xxhash64(host, pmod(xxhash64(page_id, url, html), count DIV {cohort_pages})) AS group"
    salted_pages = keyed_pages.join(
        F.broadcast(largest_hosts), "host", "left"
    ).selectExpr(group_sql, "page_id", "url", "html")
    sorted_pages = salted_pages.repartition("group").sortWithinPartitions(
        "group", F.xxhash64("page_id", "url"), "html"
    )
    schema = f"page_id {pages.select('page_id').dtypes[0][1]}, url string, text string"
    return sorted_pages.mapInArrow(
        partial(_extract_partition, most_pages=2 * cohort_pages), schema
    )


def _extract_partition(
    batches: Iterable[pa.RecordBatch], most_pages: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk in (batch[row_slice] for row_slice in slice_by_bytes(batch["html"]))
        for row in zip(
            chunk["group"].to_pylist(),
            chunk["page_id"],
            chunk["url"],
            as_bytes(chunk["html"]),
        )
    )
    for _, group in groupby(rows, key=lambda row: row[0]):
        for cohort in _iter_cohorts(group, most_pages):
            _, page_ids, urls, pages = zip(*cohort)
            texts = pa.array(
                extract_cohort([html.decode(errors="replace") for html in pages]),
                pa.string(),
            )
            yield pa.record_batch(
                {"page_id": pa.array(page_ids), "url": pa.array(urls), "text": texts}
            )


def _iter_cohorts(rows: Iterable[tuple], most_pages: int) -> Iterator[list[tuple]]:
    cohort, cohort_bytes = [], 0
    for row in rows:
        cohort.append(row)
        cohort_bytes += len(row[-1])
        if len(cohort) == most_pages or cohort_bytes >= COHORT_BYTES:
            yield cohort
            cohort, cohort_bytes = [], 0
    if cohort:
        yield cohort
