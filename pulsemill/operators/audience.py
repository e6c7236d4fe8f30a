"""Audience metrics: rolling active users, retention, streaks and the adoption funnel.

Window functions run on data reduced to one row per user and day or week, so partition sizes are
bounded by the date range regardless of how many events a user has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import interval
from pulsemill.functions.metrics import (
    FEED_COUNTERS,
    is_like,
    is_view,
    known,
    total,
    sum_columns,
)
from pulsemill.operators.events import (
    day,
    aggregate_daily_usage,
    get_user_events,
    week_start,
)
from pulsemill.operators.joins import lookup_join
from pulsemill.periods import Period, date_literal
from pulsemill.session import checkpointed

# Window lengths in days for daily, weekly and monthly active users.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

FUNNEL_WINDOW = timedelta(hours=168)


def _get_active_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return get_user_events(feed, messages).select("user_id", day()).distinct()


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact distinct user counts over the 1, 7 and 30 days ending on each active day.

    Each user is counted by their latest active day in the window, which stays the latest until
    their next active day. It is therefore enough to count user-days by the gap to the next active
    day, then explode these few aggregates, rather than individual users, over the days they cover.
    """
    max_window_days = max(ACTIVE_WINDOWS.values())
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_counts = (
        _get_active_days(feed, messages)
        .select(
            "day",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)).alias(
                "wait"
            ),
        )
        .groupBy("day", "wait")
        .agg(F.count("*").alias("users"))
    )
    offset = F.col("age")
    return (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy(F.date_add("day", offset).alias("day"))
        .agg(
            *[
                total("users", offset < days).alias(name)
                for name, days in ACTIVE_WINDOWS.items()
            ]
        )
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def compute_product_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate daily users and activity by segment: feed only, messenger only or both."""
    segment = (
        F.when(F.col("message_rows") == 0, "feed_only")
        .when(F.col("feed_rows") == 0, "messenger_only")
        .otherwise("both")
    )
    share = F.col("users") / F.sum("users").over(Window.partitionBy("day"))
    return (
        aggregate_daily_usage(feed, messages)
        .groupBy("day", segment.alias("segment"))
        .agg(
            F.count("*").alias("users"),
            *sum_columns(FEED_COUNTERS),
            total("message_rows").alias("messages"),
        )
        .select(
            "day",
            "segment",
            "users",
            share.alias("share"),
            "views",
            "likes",
            "messages",
        )
    )


def retention(feed: DataFrame, messages: DataFrame, period: Period) -> DataFrame:
    """Compute day-N retention per product, with cohorts by first active day within ``period``."""
    product = (
        F.when(F.col("log") == "feed", "feed").otherwise("messenger").alias("product")
    )
    cohort_day = F.min("day").over(Window.partitionBy("product", "user_id"))
    retained_counts = (
        get_user_events(feed, messages)
        .filter(period.covers())
        .select(product, "user_id", day())
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy(
            "product", "cohort_day", F.datediff("day", "cohort_day").alias("day_number")
        )
        .agg(F.count("*").alias("users"))
    )
    # The collected map is bounded: each cohort has at most one entry per day of the period.
    retention_curve = F.map_from_entries(
        F.collect_list(F.struct("day_number", "users"))
    )
    day_numbers = F.sequence(
        F.lit(0), F.datediff(date_literal(period.last), "cohort_day")
    )
    return (
        retained_counts.groupBy("product", "cohort_day")
        .agg(retention_curve.alias("curve"))
        .withColumn("day_number", F.explode(day_numbers))
        .select(
            "product",
            "cohort_day",
            "day_number",
            F.col("curve")[0].alias("cohort_users"),
            F.coalesce(F.try_element_at("curve", "day_number"), F.lit(0)).alias(
                "retained_users"
            ),
        )
        .withColumn("retention", F.col("retained_users") / F.col("cohort_users"))
    )


def compute_weekly_growth_accounting(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Count weekly new, retained and returned users, and those churned since the previous week."""
    if period.first.weekday() or len(period) % 7:
        raise ValueError("The period must run from a Monday to a Sunday.")
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = F.col("absence")
    weekly_counts = (
        get_user_events(feed, messages)
        .filter(period.covers())
        .select("user_id", week_start())
        .distinct()
        .withColumn("absence", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
        )
    )
    week_spine = feed.sparkSession.range(1).select(
        F.explode(period.days(7)).alias("week_start")
    )
    # An unpartitioned window is safe here because there is only one row per week.
    prev_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week_start")
    )
    return (
        week_spine.join(weekly_counts, "week_start", "left")
        .fillna(0)
        .withColumn("gone_users", prev_active_users - F.col("retained_users"))
    )


def compute_streaks(feed: DataFrame, messages: DataFrame, period: Period) -> DataFrame:
    """Compute each user's active day count, longest streak and streak at the end of ``period``."""
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        _get_active_days(feed, messages)
        .filter(period.covers("day"))
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy("user_id", "run")
        .agg(
            F.count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
        total("length", F.col("end") == date_literal(period.last)).alias(
            "current_streak"
        ),
    )


def power_user_curve(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count users by number of active days, with their total views, likes and messages."""
    count_cols = [*FEED_COUNTERS, "message_rows"]
    return (
        aggregate_daily_usage(feed, messages)
        .groupBy("user_id")
        .agg(F.count("*").alias("active_days"), *sum_columns(count_cols))
        .groupBy("active_days")
        .agg(F.count("*").alias("users"), *sum_columns(count_cols))
        .withColumnRenamed("message_rows", "messages")
    )


def compute_adoption_funnel(
    feed: DataFrame, messages: DataFrame, window: timedelta = FUNNEL_WINDOW
) -> DataFrame:
    """Count users who view, then like, then message within ``window`` of their first view."""
    feed = feed.filter(known("user_id", "time"))
    window_end = F.col("viewed_at") + interval(window)
    users = (
        feed.filter(is_view()).groupBy("user_id").agg(F.min("time").alias("viewed_at"))
    )
    users = _add_funnel_step(
        users, feed.filter(is_like()), "viewed_at", window_end, "liked_at"
    )
    users = _add_funnel_step(users, messages, "liked_at", window_end, "messaged_at")
    return (
        users.groupBy(F.to_date("viewed_at").alias("cohort_day"))
        .agg(
            F.count("*").alias("viewed"),
            F.count("liked_at").alias("liked"),
            F.count("messaged_at").alias("messaged"),
        )
        .withColumn("conversion", F.col("messaged") / F.col("viewed"))
    )


def _add_funnel_step(
    users: DataFrame,
    events: DataFrame,
    start_col: str,
    window_end: Column,
    output_col: str,
) -> DataFrame:
    """Add the time of each user's first event in ``[start_col, window_end)`` as ``output_col``.

    Events of high-volume users are not shuffled: their time bounds are broadcast, and partial
    aggregation emits only the earliest match from each task.
    """
    users = checkpointed(users)
    first_events = (
        lookup_join(events.select("user_id", "time"), users, "user_id")
        .filter((F.col("time") >= F.col(start_col)) & (F.col("time") < window_end))
        .groupBy("user_id")
        .agg(F.min("time").alias(output_col))
    )
    return users.join(first_events, "user_id", "left")
