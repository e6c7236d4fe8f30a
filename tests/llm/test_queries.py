"""Tests for the predefined queries on sample data, and end-to-end pipeline tests."""

import html
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulsemill.llm import queries
from pulsemill.llm.tokens import ID_BYTES, pack_ids, tokenizer_file
from pulsemill.session import checkpointed, get_shared_dir
from pulsemill.sources import files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_on_docs,
    generate_text,
    replace_words,
)
from tests.support import assert_rows_equal, get_sample_data_dir


@pytest.fixture(scope="module")
def source():
    return get_sample_data_dir("sf0.001")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["exact copies", "repeated lines"],
)
def test_query_matches_reference_sql(spark, source, query, sql):
    result = query(spark, source)
    expected = run_duckdb_on_docs(queries.read_table(spark, source), sql)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


def test_page_texts_match_article_content(spark, source):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read_table(spark, source, "pages").collect()
    texts = queries.page_texts(spark, source).select("page_id", "text")
    assert_rows_equal(
        texts, [(page.page_id, extract_article(page.html)) for page in pages]
    )


def test_packed_piece_checksums_match_token_ids(spark, source):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY_FILE))
    docs = queries.read_table(spark, source).collect()
    ids = {doc.doc_id: [*tokenizer.encode(doc.text).ids, 2] for doc in docs}
    pieces = queries.packed_pieces(spark, source).collect()
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(pack_ids(ids[doc_id][start : start + length]))
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 4080 + 1


def write_corpus(spark, directory, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The insult is synthetic.
    toxic = [(n, f"{generate_text(n)} quxhead", "a") for n in range(100, 120)]
    clean = [(n, generate_text(n), "ab"[n % 2]) for n in range(200, 260)]
    duplicates = [
        (300, generate_text(200), "b"),
        (301, replace_words(generate_text(201), 0), "a"),
    ]
    labels = [*((n, 1) for n in range(100, 115)), *((n, 0) for n in range(200, 250))]
    source_dir = write_corpus(
        spark, tmp_path, [*EDGE_CASE_ROWS, *toxic, *clean, *duplicates], labels
    )
    tables = [queries.read_table(spark, source_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(checkpointed(stage(spark, tables[-1], source_dir)))
    tables[-1] = tables[-1].filter("start = 0")
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        Counter(table.toArrow()["doc_id"].to_pylist()) for table in tables
    )
    assert raw - non_toxic == Counter(range(100, 120))
    assert non_toxic - exact_deduped == Counter([1, 1, 3, None, 200])
    assert exact_deduped - near_deduped == Counter([301])
    assert mixed <= near_deduped + near_deduped and mixed[300] == 2
    assert packed == mixed


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, source):
        return docs.filter(F.raise_error("stopped").isNull())

    rows = [
        (1, generate_text(1), "a"),
        (2, generate_text(1), "a"),
        (3, generate_text(3), "a"),
    ]
    source = write_corpus(spark, tmp_path, rows, [])
    argv = ["--source", source, "--target", f"{source}/prepared"]

    def run_pipeline(dedup, pack) -> str:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("dedup", dedup), ("packing", pack)]
        )
        corpus_pipeline.main(argv)
        return capsys.readouterr().out.strip()

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(corpus_pipeline.remove_exact_copies, failing_stage)
    output_dir = run_pipeline(failing_stage, corpus_pipeline.pack_sequences)
    assert run_pipeline(failing_stage, failing_stage) == output_dir
    (sequence,) = spark.read.parquet(output_dir).collect()
    assert (len(sequence.offsets), len(sequence.ids)) == (2, 4096 * ID_BYTES)


def test_pipeline_handles_empty_input_and_keeps_only_final_checkpoint(spark, tmp_path):
    def list_checkpoints() -> set[str]:
        return set(
            files.list_names(spark, f"{get_shared_dir(spark)}/pulsemill", "*/rows")
        )

    before = list_checkpoints()
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
    assert len(list_checkpoints() - before) == 1
