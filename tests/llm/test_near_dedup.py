"""Tests for weighted MinHash and near-duplicate clustering against a brute-force reference."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pulsemill.llm import near_dedup
from pulsemill.llm import weighted_minhash as minhash
from pulsemill.llm.arrays import mix64
from pulsemill.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
)
from tests.support import assert_rows_equal


def count_shingles(text: str) -> Counter:
    words = re.findall(r"\w+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(
    left: Counter, right: Counter, weight=lambda shingle: 1
) -> float:
    intersection, union = (
        sum(n * weight(s) for s, n in counts.items())
        for counts in (left & right, left | right)
    )
    return intersection / union


def brute_force_clusters(texts: list[str]) -> list[int]:
    counts = [count_shingles(text) for text in texts]
    doc_freq = Counter(shingle for shingles in counts for shingle in shingles)
    idf = {
        s: 1 - math.log(((n + 1) / (len(texts) + 1) + 0.01) / 1.01)
        for s, n in doc_freq.items()
    }
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        low, high = sorted((labels[a], labels[b]))
        is_candidate = low != high and not counts[a].keys().isdisjoint(counts[b])
        if is_candidate and jaccard_similarity(counts[a], counts[b], idf.get) >= 0.8:
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("size", [3, 200, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = mix64(np.arange(1, size + 1, dtype=np.uint64))
    left, right = rng.lognormal(size=(2, size))
    matches = minhash.compute_signature(
        hashes, left, 1000
    ) == minhash.compute_signature(hashes, right, 1000)
    exact = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert matches.mean() == pytest.approx(exact, abs=0.05)


def test_exact_similarities_count_repeated_shingles():
    long_text = generate_text(1, 5000)
    texts = [
        long_text,
        replace_words(long_text, *range(0, 5000, 40)),
        "a b " * 30,
        "A, b. " * 20,
        "a b",
        "z",
    ]
    actual = minhash.pairwise_weighted_jaccard(
        list(minhash.shingles(pa.array(texts), 5)), np.ones(minhash.FREQUENCY_BUCKETS)
    )
    counts = [count_shingles(text) for text in texts]
    assert actual == pytest.approx(
        np.array([[jaccard_similarity(a, b) for b in counts] for a in counts])
    )


def test_clusters_match_brute_force_when_candidate_groups_are_split(
    spark, small_shards
):
    rng = random.Random(0)
    original = generate_text(1, 300)
    footer = generate_text(2, 80)
    variants = [
        replace_words(original, *rng.sample(range(300), n % 7), mark=f"m{n}x")
        for n in range(42)
    ]
    # Pairs that are similar to each other, but too far from the cluster centre to link to it.
    outliers = [replace_words(text, 299) for text in variants[6::7]]
    chain = [
        replace_words(generate_text(3, 300), *range(0, 20 * step, 10))
        for step in range(10)
    ]
    unrelated = [f"{generate_text(100 + n, 30)} {footer}" for n in range(60)]
    texts = [*variants, *outliers, *chain, *unrelated]
    rng.shuffle(texts)
    labels = brute_force_clusters(texts)
    assert len({labels[texts.index(text)] for text in chain}) == 1
    assert_rows_equal(
        near_duplicate_classes(
            documents(spark, enumerate(texts)), NearDedupConfig(block_shingles=8000)
        ),
        [(n, label, labels.count(label), n == label) for n, label in enumerate(labels)],
    )


def test_large_candidate_groups_avoid_pairwise_block_comparison(spark, monkeypatch):
    row_counts, map_groups = [], near_dedup.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", map_groups_spy)
    near_duplicates = [f"{generate_text(1, 200)} end{n}" for n in range(300)]
    shared_passage_texts = [
        f"{generate_text(2, 200)} {generate_text(100 + n, 12)}" for n in range(300)
    ]
    docs = documents(spark, enumerate(near_duplicates + shared_passage_texts))
    clusters = near_duplicate_classes(docs, NearDedupConfig(block_shingles=20_000))
    assert_rows_equal(
        clusters.select("doc_id", "class_id"), [(n, n * (n >= 300)) for n in range(600)]
    )
    assert 550 < sum(row_counts) < 800


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, LONG_TEXT.upper() + " the end", "a"), (9, "?!", "a")]
    docs = documents(spark, rows)
    clustered = [(1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 3), (4, 3, 3), (None, 3, 3)]
    clustered += [(6, 6, 2), (8, 6, 2)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (5, 7, 7, 9, None, -(2**62))]
    assert_rows_equal(
        near_duplicate_classes(docs),
        [(*row, row[0] == row[1]) for row in clustered + singletons],
    )
    expected_rows = [rows[index] for index in (0, 3, 5, 6, 7, 8, 9, 11, 13)]
    assert_rows_equal(drop_near_duplicates(docs), documents(spark, expected_rows))


def test_empty_input(no_docs):
    assert near_duplicate_classes(no_docs).collect() == []
