"""Toxicity severity scoring with cumulative-link regression on words and word stems.

Weights are non-negative and counts are not length-normalized, so surrounding benign text cannot
dilute toxic content. A lasso penalty sets most weights to zero, so long, clean documents do not
accumulate high scores either. Empty or null text gets the model's lowest severity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.cumulative_link import Penalty
from pulsemill.llm.ordinal import (
    FeatureExtractor,
    FeatureOccurrences,
    OrdinalModel,
    fit_ordinal,
)
from pulsemill.llm.words import WordSpans

# Stems let the model generalize from a word to its inflections and compounds.
STEM_BYTES = (4, 6, 8)

PENALTY = Penalty(ridge=0.01, lasso=0.5)


def _extract_words_and_stems(texts: pa.Array) -> FeatureOccurrences:
    words = WordSpans.plain(texts)
    row_indices, hashes = zip(
        (words.texts, words.hashes()), *map(words.stems, STEM_BYTES), strict=True
    )
    return FeatureOccurrences(
        np.concatenate(row_indices), np.concatenate(hashes), np.diff(words.bounds)
    )


def _log_term_frequency(counts: np.ndarray, _lengths: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


FEATURE_EXTRACTOR = FeatureExtractor(_extract_words_and_stems, _log_term_frequency)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 2_000,
) -> OrdinalModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``grade``): 0 is clean, higher is worse.

    Any number of grades is supported. Training uses at most ``max_rows`` labelled documents.
    """
    return fit_ordinal(docs, labels, FEATURE_EXTRACTOR, PENALTY, max_rows, max_features)


def score_toxicity(
    docs: DataFrame, model: OrdinalModel, min_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability`` and ``toxic`` per input row.

    ``toxic_probability`` is the probability of a grade of ``min_grade`` or higher. A document is
    flagged as toxic if this exceeds ``cutoff``. A model fitted without labels predicts nulls and
    flags no documents.
    """
    score = F.col("score")
    probability = model.at_least(min_grade, score)
    return docs.select("doc_id", model.score().alias("score")).select(
        "doc_id",
        model.expected(score).alias("expected_severity"),
        probability.alias("toxic_probability"),
        _is_toxic(probability, cutoff).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: OrdinalModel, min_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_toxicity` flags as toxic, without a shuffle."""
    return docs.filter(~_is_toxic(model.at_least(min_grade, model.score()), cutoff))


def _is_toxic(probability: Column, cutoff: float) -> Column:
    return F.coalesce(probability > cutoff, F.lit(False))
