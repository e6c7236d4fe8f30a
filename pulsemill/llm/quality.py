"""Quality scoring with cumulative-link regression on hashed word, shape and repetition features.

Feature values are the square root of the count divided by the document's word count, so length
alone does not raise the score. Empty or null text has no features: it gets the predictions for a
score of zero and is never selected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.arrays import combine_hashes, run_start_mask
from pulsemill.llm.cumulative_link import Penalty
from pulsemill.llm.ordinal import (
    FeatureExtractor,
    FeatureOccurrences,
    OrdinalModel,
    fit_ordinal,
)
from pulsemill.llm.tasks import text_or_empty
from pulsemill.llm.words import WordSpans

PENALTY = Penalty(ridge=0.01)

_MAX_SHAPE_LENGTH = 12


def _build_byte_classes() -> np.ndarray:
    """Map letters and digits to their character class, and each punctuation mark to itself."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


def _extract_quality_features(texts: pa.Array) -> FeatureOccurrences:
    words = WordSpans.as_written(texts)
    hashes = words.hashes()
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    lengths = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64)
    doc_word_hashes = combine_hashes(hashes, words.texts.view(np.uint64))
    repeats = (
        ~run_start_mask(doc_word_hashes)
        + 2 * _is_repeated_bigram(doc_word_hashes, words.texts)
    ).astype(np.uint64)
    feature_groups = [
        hashes,
        combine_hashes(shapes, 1),
        combine_hashes(lengths, 2),
        combine_hashes(repeats, 3),
    ]
    row_indices = np.tile(words.texts, len(feature_groups))
    return FeatureOccurrences(
        row_indices, np.concatenate(feature_groups), np.diff(words.bounds)
    )


def _is_repeated_bigram(word_hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Flag each word that ends a bigram seen earlier in the same text."""
    bigrams = combine_hashes(
        np.where(run_start_mask(texts), 0, np.roll(word_hashes, 1)), word_hashes
    )
    is_repeated = np.ones(len(word_hashes), bool)
    is_repeated[np.unique(bigrams, return_index=True)[1]] = False
    return is_repeated


def _sqrt_term_frequency(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / lengths)


FEATURE_EXTRACTOR = FeatureExtractor(_extract_quality_features, _sqrt_term_frequency)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_features: int = 1_000,
) -> OrdinalModel:
    """Fit a quality model on ``ratings`` (``doc_id``, ``grade``), where a higher grade is better.

    Any number of grades is supported. Training uses at most ``max_rows`` rated documents.
    """
    return fit_ordinal(
        docs, ratings, FEATURE_EXTRACTOR, PENALTY, max_rows, max_features
    )


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each input row.

    ``tail_probability`` is the probability of a grade of ``min_grade`` or higher. A document is
    kept if this is at least ``cutoff``. A model fitted without ratings predicts nulls and keeps
    every non-blank document.
    """
    score = F.col("score")
    probability = model.at_least(min_grade, score)
    return docs.select(
        "doc_id", _has_words().alias("words"), model.score().alias("score")
    ).select(
        "doc_id",
        model.expected(score).alias("expected_grade"),
        probability.alias("tail_probability"),
        (F.col("words") & _meets_quality_cutoff(probability, cutoff)).alias("kept"),
    )


def select_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` marks as kept, without a shuffle."""
    return docs.filter(
        _has_words()
        & _meets_quality_cutoff(model.at_least(min_grade, model.score()), cutoff)
    )


def _has_words() -> Column:
    return text_or_empty().rlike(r"\S")


def _meets_quality_cutoff(probability: Column, cutoff: float) -> Column:
    return F.coalesce(probability >= cutoff, F.lit(True))
