"""Test repeated-substring removal and suffix ordering against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, get_data_folder
from tests.support import settings as session_settings
from zonesense.llm import queries, repeats
from zonesense.llm.prefix_free import sort_by_suffix, repeated_starts
from zonesense.llm.repeats import remove_repeats, deduplicate_substrings
from zonesense.llm.texts import TextBuffer, concat_ranges

TEXT_FRAGMENTS = [generate_text(seed, 12).encode() for seed in range(3)] + [
    b"\x00",
    b"\n",
    b"\xff",
    b"a" * 9,
    b"ab" * 20,
]
REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(b"".join),
    min_size=1,
    max_size=5,
)


def collect_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.kept_bytes, *map(tuple, row.spans)) for row in df.collect()
    )


def compute_expected_results(rows, length: int) -> Counter:
    doc_ids, texts = zip(*rows)
    return Counter(
        (doc_id, kept_bytes, *spans)
        for doc_id, (kept_bytes, spans) in zip(
            doc_ids, brute.remove_repeated_spans(texts, length)
        )
    )


@given(REPETITIVE_TEXTS)
@settings(deadline=None)
def test_prefix_free_suffix_sort_matches_naive_sort(strings):
    buffer = TextBuffer(strings)
    suffix_array = sort_by_suffix(buffer, concat_ranges(buffer.starts, buffer.sizes))
    suffixes = [
        buffer.raw[start:end]
        for start, end in zip(suffix_array, buffer.ends[buffer.owners(suffix_array)])
    ]
    assert suffixes == sorted(
        text[pos:] for text in strings for pos in range(len(text))
    )


@given(REPETITIVE_TEXTS, st.sampled_from([8, 30, 100]))
@settings(deadline=None)
def test_repeated_starts_finds_every_duplicate_window(strings, length):
    buffer = TextBuffer(strings)
    starts = [
        pos
        for start, end in zip(buffer.starts, buffer.ends)
        for pos in range(start, end - length + 1)
    ]
    counts = Counter(buffer.raw[pos : pos + length] for pos in starts)
    assert repeated_starts(buffer, length).tolist() == [
        pos for pos in starts if counts[buffer.raw[pos : pos + length]] > 1
    ]


@pytest.mark.parametrize(
    "length, bucket_entries", [(400, 1024), (400, 2), (50, 1), (8, 4)]
)
def test_remove_repeats_is_exact_for_any_bucket_size(spark, length, bucket_entries):
    rng = random.Random(1)
    passage = generate_text(100, 300)
    quotes = (
        passage[rng.randrange(500) :][: rng.randrange(300, 900)] for _ in range(40)
    )
    texts = [
        generate_text(i, 30) + quote + generate_text(-i, 9)
        for i, quote in enumerate(quotes)
    ]
    texts += [f"{i}|{passage[1000:1500]}|{i}" for i in range(30)]
    texts += [
        "<" + "0123456789" * 45 + ">",
        "z" * 400,
        "y" * 401,
        generate_text(7, 80) * 2,
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_results(
            remove_repeats(documents(spark, enumerate(texts)), length, bucket_entries)
        )
    assert actual == compute_expected_results(enumerate(texts), length)


def test_matches_respect_min_length_and_document_boundaries(spark):
    first, second, third = (
        random.Random(seed).randbytes(200).hex() for seed in range(3)
    )
    texts = [
        f"({first})",
        f"[{first}]",
        f"({second[1:]})",
        f"[{second[1:]}]",
        third[:200],
        third[200:],
        third,
    ]
    deduplicated_df = remove_repeats(documents(spark, enumerate(texts), partitions=1))
    assert {
        row.doc_id: row.kept_bytes
        for row in deduplicated_df.filter("size(spans) > 0").collect()
    } == {0: b"()", 1: b"[]"}


def test_remove_repeats_handles_duplicate_rows_across_batches(spark):
    text = generate_text(1, 200)
    rows = [
        row
        for i in range(40)
        for row in ((None, text), (7, text[300:]), (i, f"{i}|{text[i:900]}|{i}"))
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_results(
            remove_repeats(documents(spark, rows))
        ) == compute_expected_results(rows, 400)


def test_excerpts_of_duplicate_rows_are_deduplicated_within_bucket(monkeypatch):
    excerpt_counts = []
    passage = generate_text(1, 20).encode()

    def make_excerpt_batch(doc_id: int, text: bytes, num_rows: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"doc": doc_id, "digest": 0, "base": 0, "bucket": 5, "bytes": text}]
            * num_rows
        )

    def spy_repeated_starts(texts: TextBuffer, length: int):
        excerpt_counts.append(len(texts.sizes))
        return repeated_starts(texts, length)

    monkeypatch.setattr(repeats, "repeated_starts", spy_repeated_starts)
    batches = [
        *[make_excerpt_batch(1, b"(" + passage, 100)] * 50,
        make_excerpt_batch(2, b"[[" + passage, 1),
    ]
    spans = pa.concat_batches(
        list(repeats._find_adjacent_suffix_spans(batches, 50))
    ).to_pydict()
    assert excerpt_counts == [2]
    assert (spans["doc"], spans["start"], spans["end"]) == (
        [1, 2],
        [1, 2],
        [1 + len(passage), 2 + len(passage)],
    )


def test_deduplicate_substrings_drops_partial_utf8_characters(spark):
    shared = generate_text(1, 90)
    docs_df = documents(
        spark, [(1, f"one é{shared}é two"), (2, f"three ©{shared}è four"), (3, None)]
    )
    assert collect_by_key(deduplicate_substrings(docs_df)) == {
        1: ("one  two",),
        2: ("three  four",),
        3: ("",),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    deduplicated_df = remove_repeats(create_edge_case_documents(spark))
    assert collect_results(deduplicated_df) == compute_expected_results(
        EDGE_CASE_ROWS, 400
    )
    assert (
        deduplicated_df.first()["a.b"] == deduplicated_df.first().row == {"not": "mine"}
    )
    assert remove_repeats(create_edge_case_documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark):
    texts = load_texts("sf0.01")
    actual = queries.repeated_passages(spark, get_data_folder("sf0.01"))
    assert collect_by_key(actual) == {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            texts.items(), brute.remove_repeated_spans(texts.values(), 400)
        )
    }
