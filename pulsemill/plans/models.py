"""ML model plans. Predictive models also return the actual outcomes from a holdout period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsemill.models import abuse, churn, forecast, likes, recommendations, segments
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS, RUN_DATE
from pulsemill.sources.logs import FEED, read_logs


def _split_train_test_periods(
    period: Period, test_days: int = 7
) -> tuple[Period, Period]:
    test_period = Period.before(period.last + timedelta(1), test_days)
    return Period(period.first, test_period.first - timedelta(1)), test_period


def churn_prediction(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, days: int = 14
) -> DataFrame:
    """Predict per-user churn probability in the ``days`` before ``run_date`` from earlier data."""
    logs = read_logs(spark, source, Period.before(run_date, 3 * days))
    return churn.churn_scores(*logs, cutoff=run_date - timedelta(days), days=days)


def user_segments(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Cluster users into five behavioural segments, a dimension alongside gender, age and OS."""
    return segments.user_segments(*read_logs(spark, source, period))


def kpi_forecast(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Forecast feed DAU per slice for the last week of ``period``, training on earlier days."""
    train_period, test_period = _split_train_test_periods(period)
    return forecast.forecast_slices(
        FEED.read(spark, source, period), train_period, len(test_period)
    )


def like_propensity(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Predict like probability for each post a user first viewed in the last week of ``period``."""
    _, test_period = _split_train_test_periods(period)
    return likes.like_propensity(FEED.read(spark, source, period), test_period)


def post_recommendations(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Recommend ten posts per user for the last week of ``period``, training on earlier days."""
    train_period, test_period = _split_train_test_periods(period)
    return recommendations.recommend_posts(
        FEED.read(spark, source, train_period), test_period.first
    )


def post_ctr_smoothing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each post's like rate, smoothed so that posts with few views are comparable."""
    return likes.smoothed_post_rates(FEED.read(spark, source))


def behaviour_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score how far each account's activity rate, timing and contacts exceed normal usage."""
    return abuse.anomaly_scores(*read_logs(spark, source))
