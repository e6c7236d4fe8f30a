"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import total
from pulsemill.models.fitting import fit_probability
from pulsemill.operators.events import aggregate_daily_usage
from pulsemill.periods import Period, date_literal


def churn_scores(
    feed: DataFrame, messages: DataFrame, cutoff: date, days: int = 14
) -> DataFrame:
    """Predict the churn probability of each user active in the ``days`` before ``cutoff``.

    A user churns if they are inactive for the next ``days``. The model is trained on the cohort from
    ``days`` earlier, whose labels are all known by the cutoff. Later rows only populate ``churned``,
    the ground truth for evaluation.
    """
    activity = aggregate_daily_usage(feed, messages)
    train_cohort = _build_cohort(activity, cutoff - timedelta(days), days)
    probability = fit_probability(
        train_cohort, _feature_columns(), F.col("churned"), penalty=0.01
    )
    return _build_cohort(activity, cutoff, days).select(
        "user_id", "active_days", "churned", probability.alias("churn_probability")
    )


def _build_cohort(activity: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Return features and churn labels for the users active in the ``days`` before ``cutoff``."""
    lookback = Period.before(cutoff, days)
    in_lookback = lookback.covers("day")
    days_ago = F.when(in_lookback, F.datediff(date_literal(cutoff), "day"))
    return (
        activity.filter(Period.starting(lookback.first, 2 * days).covers("day"))
        .groupBy("user_id")
        .agg(
            F.count_if(in_lookback).alias("active_days"),
            F.min(days_ago).alias("days_away"),
            total(F.col("feed_rows") + F.col("message_rows"), in_lookback).alias(
                "events"
            ),
            F.bool_and(in_lookback).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    return [
        F.col("active_days"),
        F.log("active_days"),
        F.col("days_away"),
        F.log(F.col("events") / F.col("active_days")),
    ]
