"""Per-user activity counters and the report that aggregates them by gender, age and OS.

The report follows three rules that keep it comparable with its stored history:

* Message counters include only users who both sent and received messages in the period.
* If a user sends with several attribute combinations, their received counts are repeated for each.
* ``users_sent`` and ``users_received`` are sums of per-user distinct contact counts, not distinct
  counts over the whole slice.

The first two rules do not apply to :func:`aggregate_complete_user_activity`, and
:func:`reconcile_message_counts` measures their effect.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import (
    COUNTERS,
    FEED_COUNTERS,
    MESSAGE_COUNTERS,
    is_like,
    is_view,
    known,
    total,
    sum_columns,
)
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.operators.events import week_start


class Grain(Enum):
    """The time grain of a report. Each value is the name of the period start column."""

    DAY = "event_date"
    WEEK = "week_start"

    def start(self) -> Column:
        """Return the start date of the period that contains the event."""
        return (
            week_start() if self is Grain.WEEK else F.to_date("time").alias(self.value)
        )


def build_feed_indicators(feed: DataFrame, grain: Grain = Grain.DAY) -> DataFrame:
    """Return the period, user, attributes and 0/1 view and like indicators of each feed event."""
    return feed.filter(known("time")).select(
        grain.start(),
        "user_id",
        *ATTRIBUTES,
        F.when(is_view(), 1).otherwise(0).alias("views"),
        F.when(is_like(), 1).otherwise(0).alias("likes"),
    )


def aggregate_feed_activity(
    feed: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count views and likes per day, user and ``attributes``. Groups with neither get zeros."""
    grouped = build_feed_indicators(feed).groupBy("event_date", "user_id", *attributes)
    return grouped.agg(*sum_columns(FEED_COUNTERS))


def build_message_edges(messages: DataFrame, grain: Grain = Grain.DAY) -> DataFrame:
    """Return sender-to-receiver edges with the period, sender attributes and ``messages`` count.

    Edges need not be unique, so callers can safely pre-aggregate them or append more rows.
    """
    return messages.filter(known("time")).select(
        grain.start(), "user_id", *ATTRIBUTES, "receiver_id", F.lit(1).alias("messages")
    )


def count_sent_messages(
    edges: DataFrame, grain: Grain = Grain.DAY, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count sent messages and distinct receivers per period, non-null sender and ``attributes``."""
    return (
        edges.filter(known("user_id"))
        .groupBy(grain.value, "user_id", *attributes)
        .agg(
            F.sum("messages").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )


def count_received_messages(edges: DataFrame, grain: Grain = Grain.DAY) -> DataFrame:
    """Count messages and distinct senders per period and non-null receiver (as ``user_id``)."""
    return (
        edges.filter(known("receiver_id"))
        .groupBy(grain.value, "receiver_id")
        .agg(
            F.sum("messages").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )


def count_two_way_messages(edges: DataFrame, grain: Grain = Grain.DAY) -> DataFrame:
    """Compute the four message counters for users who both sent and received in a period."""
    join_keys = [grain.value, "user_id"]
    joined = count_sent_messages(edges, grain).join(
        count_received_messages(edges, grain), join_keys
    )
    return joined.select(*join_keys, *MESSAGE_COUNTERS, *ATTRIBUTES)


def _sum_counters(counter_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union and sum partial counters, emulating a null-safe full outer join in one aggregation."""
    unioned = counter_dfs[0]
    for df in counter_dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(*sum_columns(COUNTERS))


def aggregate_user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the six counters per day, user and attributes, applying the report's rules."""
    counter_dfs = [
        build_feed_indicators(feed),
        count_two_way_messages(build_message_edges(messages)),
    ]
    return _sum_counters(counter_dfs, ["event_date", "user_id", *ATTRIBUTES])


def aggregate_complete_user_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the six counters per day for every non-null user, without double counting."""
    edges = build_message_edges(messages)
    counter_dfs = [
        aggregate_feed_activity(feed.filter(known("user_id")), attributes=()),
        count_sent_messages(edges, attributes=()),
        count_received_messages(edges),
    ]
    return _sum_counters(counter_dfs, ["event_date", "user_id"])


def activity_report(
    feed: DataFrame,
    messages: DataFrame,
    grain: Grain = Grain.DAY,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Aggregate the six counters per period and slice.

    Views and likes are additive across users, so the feed, by far the larger log, is partially
    aggregated by attribute combination in the scan stage and is never shuffled by user.
    """
    indicators = build_feed_indicators(feed, grain)
    edges = build_message_edges(messages, grain)
    return aggregate_activity_report(indicators, edges, grain, dimensions)


def aggregate_activity_report(
    indicators: DataFrame,
    edges: DataFrame,
    grain: Grain = Grain.DAY,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Build the activity report from raw or pre-aggregated feed indicators and message edges.

    See :func:`build_feed_indicators` and :func:`build_message_edges` for the input schemas.
    """
    attribute_counts = _sum_counters(
        [indicators, count_two_way_messages(edges, grain)], [grain.value, *ATTRIBUTES]
    )
    return (
        attribute_counts.select(grain.value, explode_slices(dimensions), *COUNTERS)
        .groupBy(grain.value, *SLICE_COLUMNS)
        .agg(*sum_columns(COUNTERS))
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` with a ``change`` column: inserted, updated or unchanged."""
    keys = ["event_date", *SLICE_COLUMNS]
    old_report = before.select(
        *[F.col(key).alias(f"old_{key}") for key in keys],
        F.struct(*COUNTERS).alias("old_counters"),
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"old_{key}")) for key in keys]
    change_type = (
        F.when(F.col("old_counters").isNull(), "inserted")
        .when(F.col("old_counters") == F.struct(*COUNTERS), "unchanged")
        .otherwise("updated")
    )
    return after.join(old_report, join_condition, "left").select(
        *keys, *COUNTERS, change_type.alias("change")
    )


def reconcile_message_counts(messages: DataFrame) -> DataFrame:
    """Reconcile the log's daily message counts with the totals produced by the report's rules."""
    edges = build_message_edges(messages)
    sent_counts = edges.groupBy("event_date", "user_id", *ATTRIBUTES).agg(
        F.count("user_id").alias("sent")
    )
    received_counts = edges.groupBy(
        "event_date", F.col("receiver_id").alias("user_id")
    ).agg(F.count("receiver_id").alias("received"))
    user_counts = (
        sent_counts.unionByName(received_counts, allowMissingColumns=True)
        .groupBy(F.col("event_date").alias("day"), "user_id")
        .agg(
            F.count("sent").alias("attribute_sets"), *sum_columns(["sent", "received"])
        )
    )
    sent, received = F.col("sent"), F.col("received")
    daily_totals = user_counts.groupBy("day").agg(
        total(sent).alias("sent"),
        total(sent, received == 0).alias("sent_lost"),
        total(received).alias("received"),
        total(received, sent == 0).alias("received_lost"),
        total(received * (F.col("attribute_sets") - 1), sent > 0).alias(
            "received_repeated"
        ),
    )
    return daily_totals.withColumns(
        {
            "reported_sent": sent - F.col("sent_lost"),
            "reported_received": received
            - F.col("received_lost")
            + F.col("received_repeated"),
        }
    )
