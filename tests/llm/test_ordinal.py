"""Tests for cumulative-link regression and the toxicity and quality classifiers built on it."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.llm import cumulative_link, queries
from pulsemill.llm.cumulative_link import Penalty, SparseRows
from pulsemill.llm.quality import fit_quality, score_quality, select_quality
from pulsemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, get_sample_data_dir

# Synthetic insults, in order of increasing severity.
INSULTS = ["", "quxhead", "whackjob", "xyzzyface"]


def make_grades_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


def make_insulting_text(seed: int) -> str:
    return f"{generate_text(seed, 20 + seed % 50)} {INSULTS[seed % 4]} {generate_text(seed + 5000, 10)}"


def make_corrupted_text(seed: int) -> str:
    """Generate text with synthetic noise (uppercase and "!!"). Higher grades get less noise."""
    rng = random.Random(seed)
    noise_rate = (0.9, 0.5, 0.2, 0.0)[seed % 4]
    return " ".join(
        f"{w.upper()}!!" if rng.random() < noise_rate else w
        for w in generate_text(seed).split()
    )


@pytest.fixture(scope="module")
def severity(spark):
    docs = documents(spark, [(n, make_insulting_text(n)) for n in range(400)])
    return fit_toxicity(
        docs,
        make_grades_df(
            spark, [*((n, n % 4) for n in range(400)), (None, 1), (3, None)]
        ),
    )


@pytest.fixture(scope="module")
def quality(spark):
    docs = documents(spark, [(n, make_corrupted_text(n)) for n in range(500)])
    return fit_quality(
        docs,
        make_grades_df(spark, ((n, 10 * (n % 4)) for n in range(500))),
        max_rows=400,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    point = np.append(rng.normal(size=30), [-1, 0.2, 2])
    ranks = rng.integers(0, 4, 30)

    def loss(params: np.ndarray) -> tuple:
        return cumulative_link.log_loss(params[:30], params[30:], ranks)

    numerical_grad = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(33) * 1e-6
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(numerical_grad, abs=1e-5)


def test_known_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    features = rng.normal(size=(20_000, 3))
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = SparseRows(*np.nonzero(features), features.ravel())
    fitted = cumulative_link.fit(matrix, 3, ranks, Penalty(ridge=0.01))
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.07)
    assert (
        cumulative_link.fit(matrix, 3, ranks, Penalty(ridge=0.01, lasso=1))[0][1] == 0
    )


def test_predicts_severity_on_held_out_docs(spark, severity):
    docs = documents(spark, [(n, make_insulting_text(n)) for n in range(1000, 1100)])
    assert len(severity.thresholds) == 3 and severity.thresholds == sorted(
        severity.thresholds
    )
    for doc_id, expected_severity, _, is_toxic in score_toxicity(
        docs, severity, min_grade=2
    ).collect():
        assert round(expected_severity) == doc_id % 4 and is_toxic == (doc_id % 4 >= 2)


def test_detects_insult_in_long_benign_text(spark, severity):
    docs = documents(spark, [(1, LONG_TEXT), (2, f"{LONG_TEXT} XYZZYFACES!")])
    assert_rows_equal(drop_toxic(docs, severity).select("doc_id"), [(1,)])


def test_predicts_quality_on_held_out_docs(spark, quality):
    docs = documents(spark, [(n, make_corrupted_text(n)) for n in range(1000, 1200)])
    rows = score_quality(docs, quality, min_grade=20).collect()
    assert (
        np.mean([abs(row.expected_grade - 10 * (row.doc_id % 4)) < 5 for row in rows])
        >= 0.95
    )
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in rows]) >= 0.97


def test_edge_case_rows(odd_docs, no_docs, severity, quality):
    assert_rows_equal(drop_toxic(odd_docs, severity), odd_docs)
    scores = score_toxicity(odd_docs, severity)
    assert scores.dropna(subset="expected_severity").count() == len(EDGE_CASE_ROWS)
    selected = select_quality(odd_docs, quality, min_grade=0)
    assert_rows_equal(selected, odd_docs.filter(F.col("text").rlike("[a-z]")))
    assert_rows_equal(
        score_quality(odd_docs, quality, 0).filter("kept").select("doc_id"),
        selected.select("doc_id"),
    )
    assert (
        score_toxicity(no_docs, severity).isEmpty()
        and score_quality(no_docs, quality).isEmpty()
    )


def test_trains_on_edge_case_rows(spark, odd_docs):
    model = fit_quality(
        odd_docs,
        make_grades_df(spark, [(1, 1), (1, 1), (3, 0), (5, 0), (6, 1), (7, 1)]),
    )
    assert score_quality(odd_docs, model).filter("doc_id = 6").first()["kept"]


@pytest.mark.parametrize(("labels", "expected"), [([], None), ([(1, 0), (99, 1)], 0.0)])
def test_flags_nothing_when_trained_on_fewer_than_two_grades(
    spark, odd_docs, labels, expected
):
    scores = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, make_grades_df(spark, labels))
    )
    assert_rows_equal(scores.drop("doc_id").distinct(), [(expected, expected, False)])


@pytest.mark.parametrize(
    ("read", "fit", "score"),
    [
        (queries.read_severities, fit_toxicity, score_toxicity),
        (queries.read_ratings, fit_quality, score_quality),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, read, fit, score):
    source = get_sample_data_dir("sf0.01")
    held_out = F.col("doc_id") % 3 == 0
    docs = queries.read_table(spark, source)
    labels = read(spark, source)
    scores = score(docs, fit(docs, labels.filter(~held_out))).join(
        labels.filter(held_out), "doc_id"
    )
    outcomes = [(grade > 0, predicted) for *_, predicted, grade in scores.collect()]
    for label in (False, True):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in outcomes
                    if actual == label
                ]
            )
            >= 0.9
        )
