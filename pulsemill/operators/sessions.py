"""Sessionisation: split each user's events wherever inactivity exceeds a given gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import (
    DAY,
    MINUTE,
    interval,
    start_of_day,
    seconds_between,
    time_window_start,
)
from pulsemill.functions.metrics import feed_counts, sum_columns
from pulsemill.operators.events import get_user_events
from pulsemill.operators.ordering import compute_exact_percentiles
from pulsemill.session import checkpointed

SESSION_GAP = timedelta(minutes=30)

_SESSION_COLUMNS = ("user_id", "session_start", "session_end")


def build_partial_sessions(
    events: DataFrame, count_exprs: Sequence[Column], gap: timedelta
) -> DataFrame:
    """Aggregate each user's events into one partial session per tumbling window of length ``gap``.

    A user's events in one window always share a session. They are pre-aggregated before the
    shuffle, which reduces even the most active account to one row per window.
    """
    return (
        events.groupBy("user_id", time_window_start(gap).alias("slot"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("events"),
            *count_exprs,
        )
        .drop("slot")
    )


def merge_partial_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial or full sessions that overlap or are at most ``gap`` apart, summing counts."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("session_start") > max_previous_end + interval(gap)
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(
                name for name in sessions.columns if name not in _SESSION_COLUMNS
            ),
        )
        .drop("session")
    )


def build_app_sessions(
    feed: DataFrame, messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build sessions from feed actions and sent messages, with event counts by type."""
    count_exprs = [
        *feed_counts(),
        F.count_if(F.col("log") == "messages").alias("messages"),
    ]
    return merge_partial_sessions(
        build_partial_sessions(get_user_events(feed, messages), count_exprs, gap), gap
    )


def compute_session_kpis(sessions: DataFrame) -> DataFrame:
    """Compute session count, distinct users and exact duration percentiles by start date."""
    durations = checkpointed(
        sessions.select(
            F.to_date("session_start").alias("day"),
            "user_id",
            seconds_between("session_start", "session_end").alias("seconds"),
        )
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    daily_users = durations.groupBy("day").agg(
        F.count_distinct("user_id").alias("users")
    )
    return (
        compute_exact_percentiles(durations, ["day"], "seconds", percentiles)
        .join(daily_users, "day")
        .select(
            "day",
            F.col("size").alias("sessions"),
            "users",
            (F.col("size") / F.col("users")).alias("sessions_per_user"),
            (F.col("sum_value") / F.col("users")).alias("seconds_per_user"),
            *percentiles,
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent users per clock minute, and the first minute at that peak.

    Sessions are split at midnight, and each segment emits +1 at its start and -1 after its end.
    These deltas are summed per minute, so the running total spans at most 1,441 rows.
    """

    def get_minute_of_day(timestamp_col: str, default_minute: int) -> Column:
        is_same_day = F.to_date(timestamp_col) == F.col("day")
        return F.when(
            is_same_day, F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
        ).otherwise(default_minute)

    session_days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    boundaries = F.array(
        get_minute_of_day("session_start", 0),
        get_minute_of_day("session_end", DAY // MINUTE - 1) + 1,
    )
    peak_minute = F.min_by("minute", F.struct(-F.col("online"), "minute"))
    return (
        sessions.withColumn("day", F.explode(session_days))
        .select("day", F.posexplode(boundaries).alias("edge", "minute"))
        .groupBy("day", "minute")
        .agg(F.sum(F.when(F.col("edge") == 0, 1).otherwise(-1)).alias("step"))
        .withColumn(
            "online", F.sum("step").over(Window.partitionBy("day").orderBy("minute"))
        )
        .groupBy("day")
        .agg(
            F.max("online").alias("peak_users"),
            (start_of_day("day") + interval(MINUTE) * peak_minute).alias("peak_minute"),
        )
    )
