"""Shared column expressions and transformations for the feed and message logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import feed_counts, known

USAGE_COUNTS = ("feed_rows", "message_rows", "views", "likes")


def day() -> Column:
    """Return the event date, aliased as ``day``."""
    return F.to_date("time").alias("day")


def week_start() -> Column:
    """Return the Monday of the event's week, aliased as ``week_start``."""
    return F.trunc(F.to_date("time"), "week").alias("week_start")


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, recording each row's source in ``log``. Missing columns are set to null."""
    return feed.withColumn("log", F.lit("feed")).unionByName(
        messages.withColumn("log", F.lit("messages")), allowMissingColumns=True
    )


def usage_count_exprs() -> list[Column]:
    """Return the ``USAGE_COUNTS`` aggregate expressions for the output of :func:`union_logs`."""
    return [
        F.count_if(F.col("log") == "feed").alias("feed_rows"),
        F.count_if(F.col("log") == "messages").alias("message_rows"),
        *feed_counts(),
    ]


def get_user_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return events with a non-null user and time. Messages count only for their sender."""
    return union_logs(feed, messages).filter(known("user_id", "time"))


def aggregate_daily_usage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate ``USAGE_COUNTS`` per user and active day."""
    return (
        get_user_events(feed, messages)
        .groupBy(day(), "user_id")
        .agg(*usage_count_exprs())
    )


def filter_user_to_user_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose sender and receiver are non-null and different."""
    return messages.filter(F.col("user_id") != F.col("receiver_id"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``loaded_at``.

    Partial aggregation combines duplicates before the shuffle.
    """
    dedup_keys = [name for name in events.columns if name != "loaded_at"]
    return events.groupBy(*dedup_keys).agg(F.min("loaded_at").alias("loaded_at"))
