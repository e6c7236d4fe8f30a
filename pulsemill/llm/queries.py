"""Predefined queries that each apply one operator to a whole table with production settings.

Each query takes a session and a directory containing the ``documents``, ``labels``, ``pages`` and
``conversations`` Parquet tables. Queries expressible in SQL are followed by a DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.llm.chat import format_chats
from pulsemill.llm.exact_dedup import find_exact_duplicates
from pulsemill.llm.html_extraction import extract_main_text
from pulsemill.llm.line_dedup import drop_repeated_lines
from pulsemill.llm.mixing import MixConfig, cycled_weights, mix_usage
from pulsemill.llm.near_dedup import near_duplicate_classes
from pulsemill.llm.packing import pack_documents
from pulsemill.llm.quality import fit_quality, score_quality
from pulsemill.llm.tokens import tokenizer_file
from pulsemill.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, max_repeats=2)
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def read_severities(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``toxic`` label as the ``grade`` of each labelled ``doc_id``."""
    return read_table(spark, source, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )


def read_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Combine both labels into a ``grade``: 0 (low quality), 1 (well-formed but toxic), 2 (good)."""
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    return read_table(spark, source, "labels").select("doc_id", grade.alias("grade"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a toxicity model and return each document's expected severity and toxicity flag."""
    docs = read_table(spark, source)
    return score_toxicity(docs, fit_toxicity(docs, read_severities(spark, source)))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected grade, marking it as kept if it is likely above grade 0."""
    docs = read_table(spark, source)
    return score_quality(docs, fit_quality(docs, read_ratings(spark, source)))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_duplicate_classes(read_table(spark, source))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    return find_exact_duplicates(read_table(spark, source))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents; return line counts and the cleaned text's hash."""
    cleaned = drop_repeated_lines(read_table(spark, source), min_chars=20, min_docs=3)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, source, "pages"))


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Repair the roles of each conversation and format it as training text."""
    return format_chats(read_table(spark, source, "conversations"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document word usage for a mix of 150% of the corpus with source weights 5:2:1."""
    return mix_usage(
        read_table(spark, source), cycled_weights(SOURCE_WEIGHTS), MIX_CONFIG
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, source), tokenizer_file(VOCABULARY_FILE))
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
