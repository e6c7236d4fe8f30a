"""Engagement by user and hour: percentiles, top users, outliers and anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import HOUR, interval, start_of_day
from pulsemill.functions.metrics import COUNTERS, feed_counts, sum_columns
from pulsemill.operators.activity import aggregate_complete_user_activity
from pulsemill.operators.events import day, aggregate_daily_usage
from pulsemill.operators.ordering import get_top_n_per_group, compute_exact_percentiles
from pulsemill.periods import Period

BASELINE_DAYS = 7


def engagement_percentiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of views and likes per feed user and messages per sender."""
    is_feed_user = F.col("feed_rows") > 0
    is_sender = F.col("message_rows") > 0
    metrics = [
        F.when(is_feed_user, F.col("views")).alias("views"),
        F.when(is_feed_user, F.col("likes")).alias("likes"),
        F.when(is_sender, F.col("message_rows")).alias("messages"),
    ]
    metric_values = (
        aggregate_daily_usage(feed, messages)
        .unpivot("day", metrics, "metric", "value")
        .dropna()
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return compute_exact_percentiles(
        metric_values, ["day", "metric"], "value", percentiles
    ).select(
        "day",
        "metric",
        F.col("size").alias("users"),
        *percentiles,
        "max_value",
        (F.col("sum_value") / F.col("size")).alias("mean_value"),
    )


def outlier_accounts(
    feed: DataFrame, messages: DataFrame, factor: int = 10
) -> DataFrame:
    """Return users above ``factor`` times the daily median event count, with their event share."""
    event_count = (F.col("feed_rows") + F.col("message_rows")).alias("events")
    user_counts = aggregate_daily_usage(feed, messages).select(
        "day", "user_id", event_count
    )
    daily_stats = compute_exact_percentiles(
        user_counts, ["day"], "events", {"median_events": 50}
    )
    share = F.col("events") / F.col("sum_value")
    return (
        user_counts.join(F.broadcast(daily_stats), "day")
        .filter(F.col("events") > factor * F.col("median_events"))
        .select("day", "user_id", "events", "median_events", share.alias("share"))
    )


def get_top_users(feed: DataFrame, messages: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users per day and counter, breaking ties by ascending user ID."""
    metric_values = (
        aggregate_complete_user_activity(feed, messages)
        .withColumnRenamed("event_date", "day")
        .unpivot(["day", "user_id"], list(COUNTERS), "metric", "value")
        .filter(F.col("value") > 0)
    )
    top_users = get_top_n_per_group(
        metric_values, ["day", "metric"], [F.desc("value"), "user_id"], n
    )
    return top_users.select("day", "metric", "position", "user_id", "value")


def compute_hourly_metrics(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Count feed users, views, likes and messages per ``day`` and ``hour``, zero-filling gaps."""
    time_keys = [day(), F.hour("time").alias("hour")]
    hourly_feed = (
        feed.filter(period.covers())
        .groupBy(*time_keys)
        .agg(F.count_distinct("user_id").alias("users"), *feed_counts())
    )
    hourly_messages = (
        messages.filter(period.covers())
        .groupBy(*time_keys)
        .agg(F.count("user_id").alias("messages"))
    )
    hour_spine = (
        feed.sparkSession.range(1)
        .select(F.explode(period.days()).alias("day"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    return (
        hourly_feed.unionByName(hourly_messages, allowMissingColumns=True)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("day", "hour")
        .agg(*sum_columns(["users", "views", "likes", "messages"]))
    )


def intraday_anomalies(
    feed: DataFrame, messages: DataFrame, period: Period, z_threshold: int = 3
) -> DataFrame:
    """Flag anomalies by comparing each hour with the same hour of the previous seven days.

    The first seven days of ``period`` are used only as a baseline. An hour is an anomaly if it is
    more than ``z_threshold`` sample standard deviations from the mean. The comparison is rearranged
    to use exact integer arithmetic, so rounding errors cannot affect the result.
    """
    n = BASELINE_DAYS
    baseline = Window.partitionBy("metric", "hour").orderBy("day").rowsBetween(-n, -1)
    value = F.col("value").cast("decimal(15, 0)")
    value_sum = F.sum(value).over(baseline)
    sum_of_squares = F.sum(value * value).over(baseline)
    scaled_diff = n * value - value_sum
    scaled_var = n * sum_of_squares - value_sum * value_sum
    return (
        compute_hourly_metrics(feed, messages, period)
        .unpivot(["day", "hour"], None, "metric", "value")
        .select(
            (start_of_day("day") + interval(HOUR) * F.col("hour")).alias("hour_start"),
            "metric",
            "value",
            (value_sum.cast("double") / n).alias("baseline_mean"),
            F.sqrt(scaled_var.cast("double") / (n * (n - 1))).alias("baseline_sd"),
            (
                scaled_diff * scaled_diff * (n - 1) > scaled_var * (z_threshold**2 * n)
            ).alias("is_anomaly"),
        )
        .filter(Period(period.first + timedelta(n), period.last).covers("hour_start"))
    )
