"""Post performance: daily top posts, view-to-like attribution and attention decay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import DAY, seconds_between
from pulsemill.functions.metrics import ctr, feed_counts, is_like, is_view, known
from pulsemill.operators.events import day
from pulsemill.operators.joins import lookup_join
from pulsemill.operators.ordering import get_top_n_per_group, with_previous


def get_top_posts(feed: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's most viewed posts, breaking ties by most likes, then by lowest id.

    Distinct viewers do not affect the ranking, so they are counted only for the top posts. The top
    posts are broadcast, as there are at most ``n`` per calendar day.
    """
    post_day_keys = ["day", "post_id"]
    actions = feed.filter(known("post_id", "time")).select(
        day(), "post_id", "user_id", "action"
    )
    viewed_posts = (
        actions.groupBy(*post_day_keys).agg(*feed_counts()).filter(F.col("views") > 0)
    )
    top_posts = get_top_n_per_group(
        viewed_posts, ["day"], [F.desc("views"), F.desc("likes"), "post_id"], n
    )
    return (
        actions.filter(is_view())
        .join(F.broadcast(top_posts), post_day_keys)
        .groupBy("day", "position", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .select("*", ctr())
    )


def like_attribution(feed: DataFrame) -> DataFrame:
    """Match each distinct like to the user's latest view of that post at or before it, if any."""
    user_post_keys = ["user_id", "post_id"]
    actions = feed.filter(known(*user_post_keys, "time") & (is_view() | is_like()))
    events = actions.select(*user_post_keys, "time", is_like().alias("is_like"))
    # with_previous already deduplicates rows, so the likes need no separate deduplication.
    return (
        with_previous(
            events,
            user_post_keys,
            ["is_like"],
            F.when(~F.col("is_like"), F.col("time")),
        )
        .filter("is_like")
        .select(
            *user_post_keys,
            F.col("time").alias("like_time"),
            F.col("previous").alias("view_time"),
            seconds_between("previous", "time").alias("seconds_to_like"),
        )
    )


def compute_attention_decay(feed: DataFrame) -> DataFrame:
    """Compute posts, views, likes and CTR by post age: 24-hour periods since its first event."""
    events = feed.filter(known("post_id", "time")).select("post_id", "time", "action")
    first_event_times = events.groupBy("post_id").agg(F.min("time").alias("born"))
    age_days = F.floor(seconds_between("born", "time") / DAY.total_seconds()).cast(
        "int"
    )
    counts_by_age = (
        lookup_join(events, first_event_times, "post_id")
        .groupBy(age_days.alias("age_days"))
        .agg(F.count_distinct("post_id").alias("posts"), *feed_counts())
    )
    cumulative_window = Window.orderBy("age_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("views").over(cumulative_window), F.sum("views").over(total_window)
    )
    return counts_by_age.select("*", ctr(), share.alias("cumulative_view_share"))
