"""Exact round-trip tests for tokenization and sequence packing."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsemill.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from pulsemill.llm.queries import VOCABULARY_FILE
from pulsemill.llm.tokens import WordEncoder, encoder, pack_ids, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"aZé1.,' \t\n\x0b\x1c\u00a0\u0301ΣİΑ語🙂",
    "'s",
    "the",
    "The",
    "<|endoftext|>",
]


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(n, 0, length, pack_ids([n] * length)) for n, length in enumerate(lengths)
    ]


def get_piece_lengths(sequences) -> list[list[int]]:
    return [[piece.length for piece in pieces] for pieces in sequences]


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = encoder(Path(tokenizer_file(name)).read_text("utf-8"))

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    @settings(deadline=None, max_examples=1000)
    def assert_ids_match(texts):
        assert list(encode(pa.array(["skipped", *texts])[1:])) == encode_texts(
            tokenizer, texts
        )

    assert_ids_match()


@pytest.mark.parametrize("max_bytes", [0, 2_000, 1_000_000])
def test_word_cache_respects_size_limit(max_bytes):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    word_encoder = WordEncoder(tokenizer, max_bytes)
    for seed in range(300):
        texts = [
            f"{generate_text(seed, 8)}?!",
            "",
            f" {generate_text(seed + 1, 8).title()}, ",
        ]
        assert list(
            word_encoder.encode(pa.array(texts, pa.large_string()))
        ) == encode_texts(tokenizer, texts)
        assert word_encoder.known.nbytes <= max_bytes + 1_000
    assert len(word_encoder.known["word"].unique()) == len(word_encoder.known)


def test_packs_by_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(PackingConfig(length=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(windows.pack(make_pieces(6, 7, 2, 5, 4, 23))) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(windows.close()) == [[5, 3]]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    windows = OpenWindows(PackingConfig(length=10, open_windows=2, max_padding=1))
    assert get_piece_lengths(windows.pack(make_pieces(6, 7, 8))) == [[7, 3]]
    assert get_piece_lengths(windows.close()) == [[6], [5]]


def test_packing_round_trips_all_tokens_including_edge_cases(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, rng.randint(1, 150)), "a") for n in range(100, 400)),
    ]
    config = PackingConfig(
        length=500, open_windows=8, max_padding=4, partitions_per_merge=2
    )
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file(VOCABULARY_FILE), config
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 500, pad_id=7).collect()
    }
    actual = Counter()
    for piece in pieces.collect():
        ids = memoryview(sequences[piece.sequence_id].ids).cast("I")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text, _ in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )
    assert sum(row.tokens for row in sequences.values()) == actual.total()
    assert sum(not 496 <= row.tokens <= 500 for row in sequences.values()) <= 2


def test_power_of_two_length_is_not_padded(spark):
    rows = [(n, 0, n, pack_ids([9] * n)) for n in (3, 4)]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    padded = dict(
        assemble_sequences(pieces, 6, pad_id=1).select("tokens", "ids").collect()
    )
    assert padded == {3: pack_ids([9, 9, 9, 1, 1, 1]), 4: pack_ids([9] * 4)}


def test_empty_input(no_docs):
    assert pack_documents(no_docs, tokenizer_file(VOCABULARY_FILE)).collect() == []
