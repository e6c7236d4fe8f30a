"""Tests for vectorized word splitting and hashing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm.arrays import iter_chunks
from pulsemill.llm.words import WordSpans
from tests.llm.corpus import LONG_TEXT

TEXTS = st.lists(st.text("abAÉé9 \t\n.,—\u00a0。語", max_size=20), max_size=6)


def decode_words(spans: WordSpans) -> list[list[str]]:
    words = [
        bytes(spans.data[a:b]).decode()
        for a, b in zip(spans.starts, spans.ends, strict=True)
    ]
    return [words[a:b] for a, b in zip(spans.bounds, spans.bounds[1:], strict=False)]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(WordSpans.plain(column)) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]
    assert decode_words(WordSpans.as_written(column)) == [
        re.findall(r"[^ \t\n]+", text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.plain(pa.array(texts, pa.large_string()))
    pairs = set(zip(sum(decode_words(spans), []), spans.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunking_does_not_split_or_drop_texts():
    texts = ["", LONG_TEXT, "a", LONG_TEXT, ""]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts
