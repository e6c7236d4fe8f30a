"""The minimal perfect hash, and the removal of repeated lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.llm.line_dedup import LineIndex, drop_repeated_lines
from pulsemill.llm.perfect_hash import PerfectHash
from pulsemill.llm.queries import REPEATED_LINES_SQL
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_on_docs,
    generate_text,
)
from tests.support import assert_rows_equal

BOILERPLATE_LINE = "Twenty code points é"


@pytest.mark.parametrize("size", [0, 1, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high = np.arange(size, dtype=np.uint64) // 2
    low = np.arange(size, dtype=np.uint64)
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(*np.ones((2, 2), np.uint64))


def test_removes_lines_repeated_across_documents(spark):
    short_line = BOILERPLATE_LINE[1:]
    rare_line = "a line that only two documents hold"
    docs = documents(
        spark,
        [
            (
                1,
                f"{BOILERPLATE_LINE}\n{short_line}\n\t twenty CODE points é\r\n{rare_line}\n{rare_line}",
            ),
            (
                2,
                f"{short_line}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE.upper()}\n{rare_line}\n",
            ),
            (3, BOILERPLATE_LINE),
            (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short_line}"),
            (5, None),
        ],
    )
    index = LineIndex.of(docs)
    assert_rows_equal(
        index.clean(docs),
        [
            (1, f"{short_line}\n{rare_line}\n{rare_line}", 5, 2),
            (2, f"{short_line}\n{BOILERPLATE_LINE.upper()}\n{rare_line}\n", 5, 1),
            (3, "", 1, 1),
            (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{short_line}", 3, 0),
            (5, "", 1, 0),
        ],
    )
    assert index.clean(docs, min_docs=5).filter("n_dropped > 0").isEmpty()


@pytest.mark.usefixtures("either_way")
def test_matches_reference_sql_on_skewed_lines(spark):
    rows = [
        (
            n,
            "\n".join(
                [BOILERPLATE_LINE, *(generate_text(n * k % 150, 8) for k in range(5))]
            ),
        )
        for n in range(60)
    ]
    docs = documents(spark, [*rows, (-1, f"{LONG_TEXT}\n{BOILERPLATE_LINE}")])
    cleaned = drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256)
    )
    assert_rows_equal(cleaned, run_duckdb_on_docs(docs, REPEATED_LINES_SQL))


@pytest.mark.usefixtures("either_way")
def test_duplicate_rows_are_counted_and_null_id_keeps_no_repeated_lines(spark):
    rows = [*EDGE_CASE_ROWS, (None, generate_text(2), "a")]
    expected = [
        (
            (doc_id, "", 1, 1)
            if text == generate_text(2) and doc_id != 2
            else (doc_id, text or "", (text or "").count("\n") + 1, 0)
        )
        for doc_id, text, _ in rows
    ]
    assert_rows_equal(drop_repeated_lines(documents(spark, rows)), expected)


def test_empty_input(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []
