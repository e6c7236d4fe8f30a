"""Ordinal regression on sparse text features, fitted on a bounded sample and applied to all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm import cumulative_link
from pulsemill.llm.arrays import iter_chunks
from pulsemill.llm.cumulative_link import Penalty, SparseRows
from pulsemill.llm.tasks import Batches, map_batches, map_columns, readable_text
from pulsemill.session import checkpointed

# Sized so that a feature id and its text's index within a chunk pack into one 64-bit integer.
FEATURE_BITS = 48
_PREFILTER_SIZE = 1 << 18

_SPARSE_ROW_SCHEMA = pa.schema(
    [
        ("grade", pa.int64()),
        ("columns", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float32())),
    ]
)


class FeatureOccurrences(NamedTuple):
    """The text index and 64-bit hash of each feature occurrence in a chunk, plus text lengths."""

    texts: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts sparse features from text.

    ``find`` returns the feature occurrences, and ``value`` computes a feature's value from its
    count and the text length.
    """

    find: Callable[[pa.Array], FeatureOccurrences]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def of(self, texts: pa.Array, vocabulary: Vocabulary | None = None) -> SparseRows:
        """Return one sparse row per text.

        Columns are indices into ``vocabulary`` if one is given, and feature ids otherwise.
        """
        rows, hashes, lengths = self.find(texts)
        columns = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        if vocabulary is not None:
            matched_indices, columns = vocabulary.locate(columns)
            rows = rows[matched_indices]
        packed_indices, counts = np.unique(
            rows << FEATURE_BITS | columns, return_counts=True
        )
        rows, columns = np.divmod(packed_indices, 1 << FEATURE_BITS)
        return SparseRows(rows, columns, self.value(counts, lengths[rows]))


@dataclass(frozen=True)
class Vocabulary:
    """A model's feature ids, sorted in ascending order."""

    ids: np.ndarray

    @cached_property
    def _gate(self) -> np.ndarray:
        return np.bincount(self.ids % _PREFILTER_SIZE, minlength=_PREFILTER_SIZE) > 0

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary indices of the in-vocabulary ``ids``.

        A bitmap prefilter avoids most of the binary searches.
        """
        candidates = np.flatnonzero(self._gate[ids & (_PREFILTER_SIZE - 1)])
        vocab_indices = np.searchsorted(self.ids[:-1], ids[candidates])
        is_match = self.ids[vocab_indices] == ids[candidates]
        return candidates[is_match], vocab_indices[is_match]


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with feature weights shared by all thresholds between adjacent ``grades``.

    A model trained on a single grade always predicts it. One trained on no labels predicts null.
    """

    features: FeatureExtractor
    ids: Sequence[int]
    weights: Sequence[float]
    grades: Sequence[int]
    thresholds: Sequence[float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the weighted sum of the features of the full text."""
        return map_columns(self._scores, "double", readable_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(np.array(self.ids, np.int64))
        weights = np.array(self.weights)
        scores = [np.empty(0)]
        for chunk in iter_chunks(texts):
            scores.append(
                self.features.of(chunk, vocabulary).times(weights, len(chunk))
            )
        return pa.array(np.concatenate(scores))

    def at_least(self, grade: int, score: Column) -> Column:
        """Return the probability that the grade is ``grade`` or higher."""
        if not self.grades:
            return F.lit(None).cast("double")
        num_below = sum(model_grade < grade for model_grade in self.grades)
        if num_below in (0, len(self.grades)):
            return F.lit(float(num_below == 0))
        return 1 / (1 + F.exp(self.thresholds[num_below - 1] - score))

    def expected(self, score: Column) -> Column:
        """Return the expected grade: the probability-weighted mean of the grades."""
        min_grade = F.lit(self.grades[0] if self.grades else None).cast("double")
        increments = (
            (high - low) * self.at_least(high, score)
            for low, high in pairwise(self.grades)
        )
        return sum(increments, min_grade)


def fit_ordinal(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureExtractor,
    penalty: Penalty,
    max_rows: int,
    max_features: int,
) -> OrdinalModel:
    """Fit an ordinal model to the integer ``grade`` of each ``doc_id`` in ``labels``.

    The training sample is the ``max_rows`` labels with the smallest hashes. Spark ranks all its
    features by correlation with the grade, then weights are fitted for the top ``max_features``, so
    these two parameters bound the size of the feature matrix. Labels containing nulls are ignored,
    and the sample is deduplicated by text and grade.
    """
    sample = checkpointed(_sample_labelled_docs(docs, labels, max_rows))
    grade_counts = dict(sample.groupBy("grade").count().collect())
    grades = sorted(grade_counts)
    if len(grades) < 2:
        return OrdinalModel(features, [], [], grades, [])
    vocabulary = _select_top_features(
        sample, grade_counts, features, max_features, penalty.lasso > 0
    )
    vectors = map_batches(
        sample, partial(_vectorise_batches, features, vocabulary), _SPARSE_ROW_SCHEMA
    )
    # A deterministic row order makes the floating-point sums, and hence the model, reproducible.
    table = (
        vectors.withColumn("order", F.xxhash64(*vectors.columns))
        .toArrow()
        .sort_by("order")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    matrix = SparseRows(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
    )
    ranks = np.searchsorted(grades, table["grade"].to_numpy())
    weights, thresholds = cumulative_link.fit(
        matrix, len(vocabulary.ids), ranks, penalty
    )
    nonzero = np.flatnonzero(weights)
    return OrdinalModel(
        features,
        vocabulary.ids[nonzero].tolist(),
        weights[nonzero].tolist(),
        grades,
        thresholds.tolist(),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col("grade").cast("long"))
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "grade").agg(
        F.max(readable_text()).alias("text")
    )
    return deduplicated.select("text", "grade").distinct()


def _select_top_features(
    sample: DataFrame,
    grade_counts: dict[int, int],
    features: FeatureExtractor,
    max_features: int,
    positive_only: bool,
) -> Vocabulary:
    """Select the features most correlated with the grade exceeding any one cut point.

    Only features that occur in at least two texts are eligible.
    """
    num_rows = sum(grade_counts.values())
    cuts = sorted(grade_counts)[:-1]
    moment_columns = [
        "total",
        "squares",
        *(f"above_{index}" for index in range(len(cuts))),
    ]
    schema = pa.schema(
        {"feature": pa.int64(), "texts": pa.int64()}
        | dict.fromkeys(moment_columns, pa.float64())
    )
    feature_stats = (
        map_batches(
            sample, partial(_compute_feature_moments, features, cuts, schema), schema
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ["texts", *moment_columns]))
    )
    sum_sq_dev = F.greatest(
        F.col("squares") - F.col("total") ** 2 / num_rows, F.lit(1e-9)
    )

    def compute_correlation(index: int, cut: int) -> Column:
        base_rate = (
            sum(count for grade, count in grade_counts.items() if grade > cut)
            / num_rows
        )
        comoment = F.col(f"above_{index}") - base_rate * F.col("total")
        return (comoment if positive_only else F.abs(comoment)) / F.sqrt(
            sum_sq_dev * base_rate * (1 - base_rate)
        )

    score = F.round(
        F.greatest(F.lit(0), *starmap(compute_correlation, enumerate(cuts))), 6
    )
    ranked_features = feature_stats.filter((F.col("texts") > 1) & (score > 0)).orderBy(
        score.desc(), "feature"
    )
    ids = sorted(
        row["feature"] for row in ranked_features.limit(max_features).collect()
    )
    return Vocabulary(np.array(ids, np.int64))


def _iter_labelled_chunks(batches: Batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        grades = batch["grade"].to_numpy()
        for texts in iter_chunks(batch["text"]):
            yield texts, grades[: len(texts)]
            grades = grades[len(texts) :]


def _compute_feature_moments(
    features: FeatureExtractor, cuts: list[int], schema: pa.Schema, batches: Batches
) -> Batches:
    for texts, grades in _iter_labelled_chunks(batches):
        rows, columns, values = features.of(texts)
        ids, inverse, counts = np.unique(
            columns, return_inverse=True, return_counts=True
        )
        moments = [values, values**2, *(values * (grades[rows] > cut) for cut in cuts)]
        sums = [np.bincount(inverse, terms) for terms in moments]
        yield pa.record_batch([ids, counts, *sums], schema=schema)


def _vectorise_batches(
    features: FeatureExtractor, vocabulary: Vocabulary, batches: Batches
) -> Batches:
    for texts, grades in _iter_labelled_chunks(batches):
        rows, columns, values = features.of(texts, vocabulary)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        flat_arrays = columns.astype(np.int32), values.astype(np.float32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        yield pa.record_batch([grades, *list_arrays], schema=_SPARSE_ROW_SCHEMA)
