"""The user dimension, derived from event attributes and counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.metrics import feed_counts, sum_columns
from pulsemill.functions.slices import ATTRIBUTES
from pulsemill.operators.events import day, get_user_events

PROFILE_COUNTERS = ("views", "likes", "messages_sent")


def build_attribute_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user attributes, each version valid until the next begins.

    Each day uses its latest row. Ties go to the greatest attribute values, with nulls lowest.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        get_user_events(feed, messages)
        .groupBy("user_id", day(), *ATTRIBUTES)
        .agg(F.max("time").alias("time"))
        .repartition("user_id")
        .groupBy("user_id", "day")
        .agg(F.max(F.struct("time", *ATTRIBUTES)).dropFields("time").alias("state"))
        .withColumn("state_before", F.lag("state").over(user_window))
        .filter(~F.col("state").eqNullSafe(F.col("state_before")))
        .select(
            "user_id",
            F.row_number().over(user_window).alias("version"),
            "state.*",
            F.col("day").alias("valid_from"),
            F.lead("day").over(user_window).alias("valid_to"),
        )
    )


def build_daily_profiles(
    events: DataFrame, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Build a partial profile per user, day and ``keys`` from ``events.get_user_events`` rows."""
    return (
        events.groupBy("user_id", day(), *keys)
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            *feed_counts(),
            F.count_if(F.col("log") == "messages").alias("messages_sent"),
        )
        .withColumn("days_seen", F.array("day"))
        .drop("day")
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Combine partial profiles into one per user.

    Profiles store their distinct active dates, so a late event never double-counts an active day.
    The array is bounded at one entry per calendar day.
    """
    days_seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list("days_seen"))))
    return (
        profiles.groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *sum_columns(PROFILE_COUNTERS),
            days_seen.alias("days_seen"),
        )
        .withColumn("active_days", F.size("days_seen").cast("long"))
    )


def in_panel(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that selects a deterministic sample of ``fraction`` of all users.

    Membership depends only on a seeded hash of the user id, so it is stable across logs and runs,
    and a smaller sample is a subset of a larger one with the same seed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The share of users must lie between 0 and 1, not {fraction}."
        )
    num_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(f"panel {seed}"), "user_id"), F.lit(num_buckets))
    return F.col("user_id").isNotNull() & (bucket < round(fraction * num_buckets))
