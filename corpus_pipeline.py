"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source directory. All but the last
preserve the ``documents`` schema. Documents upsampled by the mixing stage keep their original id.

Extra columns are passed through, and a null id or source is treated as a regular value. Null and
empty texts pass the toxicity filter, are deduplicated to one row, and are dropped during mixing, as
is any text without words. Duplicate rows are removed. Text is never truncated, and empty input
produces empty output.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsemill.llm import queries
from pulsemill.llm.exact_dedup import drop_exact_duplicates
from pulsemill.llm.mixing import cycled_weights, mix_documents
from pulsemill.llm.near_dedup import drop_near_duplicates
from pulsemill.llm.packing import assemble_sequences, pack_documents
from pulsemill.llm.tokens import tokenizer_file
from pulsemill.llm.toxicity import drop_toxic, fit_toxicity
from pulsemill.session import build_session, checkpointed, short_lived
from pulsemill.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = queries.read_severities(spark, sf_dir)
    return drop_toxic(docs, fit_toxicity(queries.read_table(spark, sf_dir), labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that contains words up to twice to match the source weights."""
    return mix_documents(
        docs, cycled_weights(queries.SOURCE_WEIGHTS), queries.MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return chunks with their ids and positions."""
    return queries.with_checksums(
        pack_documents(docs, tokenizer_file(queries.VOCABULARY_FILE))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet.

    Once a stage is checkpointed, its intermediate tables and the previous checkpoint are released.
    """
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        with short_lived(partial(stage, spark, docs, sf_dir)) as result:
            docs = checkpointed(result, replaces=[docs])
    return docs


def prepare(spark: SparkSession, source: str, target: str) -> str:
    """Write each stage's output under ``target`` and return the path of the padded sequences.

    An interrupted job resumes after its last completed stage, so different input requires a new
    ``target``. Partial output from incomplete stages is ignored, and nothing is ever deleted there.
    """
    docs = queries.read_table(spark, source)
    for name, stage in STAGES:
        stage_path = _get_or_compute_stage(
            spark, f"{target}/{name}", partial(stage, spark, docs, source)
        )
        docs = spark.read.parquet(stage_path)
    return _get_or_compute_stage(
        spark, f"{target}/sequences", partial(assemble_sequences, docs)
    )


def _get_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the completed output in ``folder``, computing it only if missing."""
    if success_marker := files.find_last_match(spark, f"{folder}/attempt-*/_SUCCESS"):
        return success_marker.removesuffix("/_SUCCESS")
    attempt_path = files.qualify_path(spark, f"{folder}/attempt-{uuid.uuid4().hex}")
    with short_lived(compute) as result:
        result.write.parquet(attempt_path)
    return attempt_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`prepare` from the command line and print the output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--target", required=True, help="the folder for the table of each stage"
    )
    args = parser.parse_args(argv)
    print(prepare(build_session(), args.source, args.target))


if __name__ == "__main__":
    main()
