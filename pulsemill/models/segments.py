"""Behavioural user segmentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import FEED_COUNTERS, total, sum_columns
from pulsemill.models.fitting import fit_clusters
from pulsemill.operators.events import aggregate_daily_usage
from pulsemill.session import checkpointed

FEATURE_COLUMNS = ("views", "likes", "messages_sent", "active_days")


def user_segments(
    feed: DataFrame, messages: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each user's usage features and k-means ``segment``, numbered by increasing activity.

    The features are heavy-tailed counts, so they are log-transformed and standardised first.
    """
    users = checkpointed(
        aggregate_daily_usage(feed, messages)
        .groupBy("user_id")
        .agg(
            *sum_columns(FEED_COUNTERS),
            total("message_rows").alias("messages_sent"),
            F.count("*").alias("active_days"),
        )
    )
    features = _standardise_features(users, [F.log1p(name) for name in FEATURE_COLUMNS])
    return users.withColumn(
        "segment", fit_clusters(users, features, num_segments, restarts=3)
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    moments = df.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments, strict=True)
    ]
