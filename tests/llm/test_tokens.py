"""Test that packed sequences and binary shards reproduce the token IDs from the tokenizers library exactly."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_texts,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_data_folder
from zonesense.llm import queries
from zonesense.llm.packing import pack_best_fit, pack_sequences, explode_sequence_pieces
from zonesense.llm.token_shards import read_token_shards, write_token_shards
from zonesense.llm.tokens import Vocabulary
from zonesense.sources.files import UnfinishedOutputError

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "'s",
    "'LL",
    "é",
    "漢",
    "\U0001f600",
    "12",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_best_fit(sizes: list[int], capacity: int, open_bins: int) -> list[int]:
    closed_loads, open_loads = [], []
    for size in sizes:
        if candidates := [load for load in open_loads if load + size <= capacity]:
            size += open_loads.pop(open_loads.index(max(candidates)))
        elif size < capacity and len(open_loads) == open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        (closed_loads if size == capacity else open_loads).append(size)
    return closed_loads + sorted(open_loads, reverse=True)


def compute_expected_pieces(rows, reference_encode, length: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = reference_encode(text)
        boundaries = sorted({0, *range(len(token_ids), 0, -length)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(np.array(token_ids[start:end], "<u4")),
            ] += 1
    return pieces


def assert_contiguous(pieces, length: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= length
    return len(sequence_lengths)


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(st.characters(max_codepoint=0x52F), max_size=5)
    ).map("".join)
)
@example("a<|endoftext|> b")
@example("x" + " " * 1_100_000 + "y")
@settings(deadline=None, max_examples=300)
def test_fast_encoder_matches_reference_tokenizer(encode, ids_of, text):
    assert encode(text).tolist() == ids_of(text)


def test_supports_special_tokens_as_plain_text_and_custom_vocabularies():
    assert 50256 not in Vocabulary.load(plain_specials=True).encoder()("<|endoftext|>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert Vocabulary.load(path, end_id=70_000).encoder()("Two  Words").tolist() == [
        *expected,
        70_000,
    ]
    assert Vocabulary.load(path, end_id=70_000).id_type == "<u4"


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(sizes, open_bins):
    bins = pack_best_fit(zip(sizes, sizes), 20, open_bins)
    assert list(map(sum, bins)) == reference_best_fit(sizes, 20, open_bins)


def test_packing_handles_edge_case_rows_and_empty_input(spark, vocabulary, ids_of):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64)]
    pieces = explode_sequence_pieces(
        pack_sequences(
            create_edge_case_documents(spark, rows), vocabulary, 64, open_bins=2
        )
    ).collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == compute_expected_pieces(rows, ids_of, 64)
    assert_contiguous(pieces, 64)
    assert (
        pack_sequences(create_edge_case_documents(spark, []), vocabulary).collect()
        == []
    )


def test_packed_pieces_query_has_at_most_one_percent_padding(spark, ids_of):
    pieces = queries.packed_pieces(spark, get_data_folder("sf0.01")).collect()
    assert Counter(piece[:5] for piece in pieces) == compute_expected_pieces(
        load_texts("sf0.01").items(), ids_of, 2048
    )
    assert (
        assert_contiguous(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )


def test_shards_round_trip_all_documents_and_support_resumed_reads(
    spark, vocabulary, ids_of, tmp_path
):
    texts = {i: generate_text(i, i * 13 % 90) for i in range(60)}
    folder = str(tmp_path / "out put")
    docs_df = documents(spark, texts.items())
    index = write_token_shards(
        docs_df, folder, vocabulary, length=32, shard_sequences=20, waves=3
    )
    index = index.orderBy("slot").collect()
    sequences = list(read_token_shards(folder))
    tokens_by_doc = defaultdict(dict)
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row, sequence in zip(index, sequences):
        stored_bytes = Path(folder, f"shard-{row.shard:07d}.bin").read_bytes()[
            row.byte_offset :
        ][:64]
        assert (
            stored_bytes == sequence.tobytes()
            and zlib.crc32(stored_bytes) == row.ids_crc32
        )
        positions = [
            (piece.doc_id, piece.start + offset)
            for piece in row.pieces
            for offset in range(piece.length)
        ]
        assert len(positions) == row.n_tokens
        for (doc_id, pos), token in zip(positions, sequence.tolist()):
            tokens_by_doc[doc_id][pos] = token
    assert tokens_by_doc == {
        doc_id: dict(enumerate(ids_of(text))) for doc_id, text in texts.items()
    }
    assert len(list(Path(folder).glob("*.bin"))) == math.ceil(len(index) / 20)
    assert (
        sum(
            row.pieces[-1].doc_id == next_row.pieces[0].doc_id
            for row, next_row in zip(index, index[1:])
        )
        < 20
    )
    for slot in (20, 47, len(index) - 1, len(index), 10**6):
        assert np.array_equal(list(read_token_shards(folder, slot)), sequences[slot:])


def test_seed_changes_only_sequence_order(spark, vocabulary, tmp_path):
    def write_and_read(name: str, seed: int) -> list[bytes]:
        docs_df = documents(spark, [(1, generate_text(1, 400))])
        write_token_shards(
            docs_df, str(tmp_path / name), vocabulary, length=16, seed=seed
        )
        return [
            sequence.tobytes() for sequence in read_token_shards(str(tmp_path / name))
        ]

    baseline = write_and_read("first", 1)
    same_seed = write_and_read("again", 1)
    other_seed = write_and_read("other", 2)
    assert baseline == same_seed != other_seed and sorted(baseline) == sorted(
        other_seed
    )


def test_shards_handle_edge_case_rows_and_empty_input(
    spark, vocabulary, ids_of, tmp_path
):
    index_df = write_token_shards(
        create_edge_case_documents(spark), str(tmp_path / "odd"), vocabulary
    )
    assert index_df.selectExpr("sum(n_tokens)").first()[0] == sum(
        len(ids_of(text)) for _, text in EDGE_CASE_ROWS
    )
    assert (
        write_token_shards(
            create_edge_case_documents(spark, []), str(tmp_path / "empty"), vocabulary
        ).collect()
        == []
    )
    assert list(read_token_shards(str(tmp_path / "empty"))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_edge_case_documents(spark), str(tmp_path / "odd"), vocabulary
        )
    with pytest.raises(UnfinishedOutputError):
        next(read_token_shards(str(tmp_path)))


def test_training_order_query_indexes_every_token(spark, ids_of):
    texts = load_texts("sf0.001")
    index = queries.training_order(spark, get_data_folder("sf0.001")).collect()
    assert sum(row.n_tokens for row in index) == sum(
        len(ids_of(text)) for text in texts.values()
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == texts.keys()
