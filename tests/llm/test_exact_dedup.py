"""Tests for the cuckoo filter, the digest index and exact deduplication."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsemill.llm import exact_dedup
from pulsemill.llm.arrays import mix64
from pulsemill.llm.cuckoo import CountingCuckooFilter, might_contain
from pulsemill.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    deduplicate_against_stored,
    find_exact_duplicates,
    text_digest,
)
from pulsemill.llm.queries import EXACT_COPIES_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_on_docs,
    generate_text,
)
from tests.support import assert_rows_equal

DIGESTS = mix64(np.arange(1, 120_001, dtype=np.uint64)).view(np.int64)

# A third of the rows share one text; the rest are exact or near duplicates of each other.
SKEWED_ROWS = [
    (100 + n, "hot" if n % 3 == 0 else f"Text {n % 20}{' ' * (n % 7 == 0)}")
    for n in range(90)
]


@given(
    st.lists(
        st.tuples(st.booleans(), st.sampled_from(DIGESTS[:40].tolist())), max_size=150
    )
)
@settings(deadline=None)
def test_filter_has_no_false_negatives(operations):
    cuckoo_filter = CountingCuckooFilter()
    expected = Counter()
    for is_insert, digest in operations:
        (cuckoo_filter.insert if is_insert else cuckoo_filter.delete)(digest)
        expected = (
            expected + Counter([digest]) if is_insert else expected - Counter([digest])
        )
        cuckoo_filter = CountingCuckooFilter(*cuckoo_filter.pack())
    fingerprints, _ = cuckoo_filter.pack()
    assert cuckoo_filter.holders == expected
    assert might_contain(fingerprints, np.array(list(expected), np.int64)).all()
    assert np.count_nonzero(np.frombuffer(fingerprints, np.uint16)) == len(expected)


def test_filter_resizes_with_bounded_size_and_false_positive_rate():
    cuckoo_filter, (present, absent) = CountingCuckooFilter(), np.split(
        DIGESTS, [15_000]
    )
    for digest in present.tolist():
        cuckoo_filter.insert(digest)
    fingerprints, _ = cuckoo_filter.pack()
    assert len(fingerprints) <= 4.5 * len(present)
    assert (
        might_contain(fingerprints, present).all()
        and might_contain(fingerprints, absent).mean() < 0.0003
    )


@pytest.mark.usefixtures("either_way")
def test_deduplicates_edge_case_and_skewed_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *SKEWED_ROWS])
    assert_rows_equal(
        find_exact_duplicates(docs_df), run_duckdb_on_docs(docs_df, EXACT_COPIES_SQL)
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = run_duckdb_on_docs(
        docs_df, "SELECT max(doc_id), coalesce(text, '') FROM documents GROUP BY 2"
    )
    assert_rows_equal(deduped_df.fillna("").select("doc_id", "text"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda: F.xxhash64(F.length("text")).alias("digest")
    )
    docs_df = documents(spark, SKEWED_ROWS)
    assert_rows_equal(
        find_exact_duplicates(docs_df), run_duckdb_on_docs(docs_df, EXACT_COPIES_SQL)
    )


def test_deleted_text_can_be_reinserted(spark):
    stored_df = documents(
        spark,
        [
            (1, generate_text(1)),
            (2, generate_text(2)),
            (3, generate_text(2)),
            (4, None),
        ],
    )
    is_deleted = F.col("doc_id") < 3
    index = DigestIndex.empty(spark, shards=2).insert(stored_df.select(text_digest()))
    index = index.delete(stored_df.filter(is_deleted).select(text_digest()))
    incoming_df = documents(
        spark,
        [(5, generate_text(1)), (6, generate_text(2)), (7, ""), (8, generate_text(3))],
    )
    hits_df = index.probe(incoming_df.select("doc_id", text_digest())).filter("hit")
    assert_rows_equal(hits_df.select("doc_id"), [(6,), (7,)])
    assert_rows_equal(
        deduplicate_against_stored(incoming_df, stored_df.filter(~is_deleted), index),
        incoming_df.filter("doc_id IN (5, 8)"),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
