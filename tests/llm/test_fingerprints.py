"""Tests for locally consistent parsing and the fingerprints derived from it."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsemill.llm.fingerprints import (
    fingerprint,
    fingerprint_texts,
    estimate_jaccard,
    parse_phrase_levels,
    extract_phrases,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

TEXTS = st.lists(st.text("ab c\x00é🙂", max_size=80), min_size=1, max_size=5)


def extract_spans(text: str) -> list[tuple[int, int, int]]:
    levels = parse_phrase_levels(pa.array([text]))
    return [
        span
        for hashes, _, *positions in levels
        for span in zip(hashes, *positions, strict=True)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_each_level_covers_its_texts_and_equal_hashes_imply_equal_phrases(texts):
    phrase_by_hash, counts = {}, {}
    for level in parse_phrase_levels(pa.array(texts)):
        phrases_by_text = {}
        for phrase_hash, index, start, length in zip(*level, strict=True):
            phrase = texts[index][start : start + length]
            assert phrase_by_hash.setdefault(phrase_hash, phrase) == phrase
            phrases_by_text.setdefault(index, []).append(phrase)
        assert all(
            "".join(phrases) == texts[index]
            for index, phrases in phrases_by_text.items()
        )
        counts |= {index: len(phrases) for index, phrases in phrases_by_text.items()}
    assert counts == {index: 1 for index, text in enumerate(texts) if text}


@given(TEXTS)
@settings(deadline=None)
def test_fingerprint_is_independent_of_batch(texts):
    unbatched = [fingerprint_texts(pa.array([text]))[0] for text in texts]
    assert list(fingerprint_texts(pa.array(texts))) == unbatched


@pytest.mark.parametrize("offset", [1, 2, 7, 500])
def test_interior_phrase_hashes_are_shift_invariant(offset):
    passage = generate_text(7, 2000)
    shifted_hashes = {
        h
        for h, _, _ in extract_spans(
            generate_text(8, 200)[:offset] + passage + generate_text(9)
        )
    }
    spans = extract_spans(passage)
    missing = [(start, length) for h, start, length in spans if h not in shifted_hashes]
    assert len(spans) > 5000 and len(missing) < 60
    assert all(
        length > 20 or not 300 < start < len(passage) - 300 for start, length in missing
    )


def test_runs_and_periodic_text_parse_in_few_levels():
    assert (
        len(list(parse_phrase_levels(pa.array(["a" * 100_000, "abc" * 30_000])))) <= 4
    )


def test_jaccard_estimate_tracks_text_overlap(spark):
    text = generate_text(1, 2000)
    candidates = [
        text,
        "x" + text,
        text[: len(text) // 2],
        generate_text(2, 2000),
        "",
        None,
    ]
    similarity_df = documents(spark, enumerate(candidates)).select(
        "doc_id",
        estimate_jaccard(fingerprint(), fingerprint(F.lit(text))),
        estimate_jaccard(*[fingerprint()] * 2),
    )
    _, similarities, self_similarities = zip(
        *sorted(similarity_df.collect()), strict=True
    )
    assert similarities == pytest.approx([1, 1, 0.5, 0, 0, 0], abs=0.12)
    assert set(self_similarities) == {1.0}
    assert (
        spark.range(1)
        .select(estimate_jaccard(F.lit(None), fingerprint(F.lit(""))))
        .first()[0]
        is None
    )


def test_edge_case_rows(odd_docs, no_docs):
    rows = odd_docs.select("text", fingerprint()).collect()
    pairs = {(text or "", signature) for text, signature in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert (
        no_docs.select(fingerprint()).collect()
        == extract_phrases(no_docs).collect()
        == []
    )


def test_last_character_of_long_text_changes_fingerprint():
    assert (
        len(set(fingerprint_texts(pa.array([LONG_TEXT + "a", LONG_TEXT + "b"])))) == 2
    )


def test_phrases_locate_a_shared_passage(spark):
    passage = generate_text(1, 300)
    texts = {
        1: f"{generate_text(2)} {passage}",
        None: f"é{passage} {generate_text(3)}",
        3: generate_text(4),
        4: None,
    }
    phrases_by_hash = {}
    for doc_id, _, start, length, phrase_hash in extract_phrases(
        documents(spark, texts.items())
    ).collect():
        phrases_by_hash.setdefault(phrase_hash, {})[doc_id] = texts[doc_id][
            start : start + length
        ]
    shared = [by_doc for by_doc in phrases_by_hash.values() if len(by_doc) > 1]
    assert shared and all(by_doc.keys() == {1, None} for by_doc in shared)
    assert all(by_doc[1] == by_doc[None] and by_doc[1] in passage for by_doc in shared)
