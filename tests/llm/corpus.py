"""Small synthetic corpora for tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key digest hit row shard size score count copy block kind origin holder host wrapper part ids "
    "start length offset kept target toxic words conversation tie"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random words from a large vocabulary, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the words at ``positions`` with ``mark`` followed by the word index."""
    words = text.split(" ")
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(words)
    )


LONG_TEXT = generate_text(1, 120_000)

# Covers nulls in every column, empty, blank and very long texts, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, generate_text(2), "a"),
    (1, generate_text(2), "a"),
    (2, generate_text(2), "b"),
    (3, None, "a"),
    (4, "", None),
    (5, " \n\t", "b"),
    (6, LONG_TEXT, None),
    (7, generate_text(3), "b"),
    (7, generate_text(4), "b"),
    (None, generate_text(5), "a"),
    (None, None, None),
    (-(2**62), "🙂 one\x00two", "é"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus conflicting columns."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    )


def run_duckdb_on_docs(docs_df: DataFrame, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(sql).to_arrow_table()
