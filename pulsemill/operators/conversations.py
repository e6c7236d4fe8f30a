"""Messenger metrics: conversation pairs, new contacts, reply times and message flow."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.clock import DAY, interval, start_of_day, seconds_between
from pulsemill.functions.metrics import known
from pulsemill.functions.slices import ATTRIBUTES
from pulsemill.operators.events import (
    filter_user_to_user_messages,
    day,
    get_user_events,
)
from pulsemill.operators.ordering import compute_exact_percentiles, with_previous
from pulsemill.periods import Period
from pulsemill.session import checkpointed

PAIR_COLUMNS = ("user_a", "user_b")


def unordered_pair_columns() -> list[Column]:
    """Return a message's participants as ``user_a`` (smaller ID) and ``user_b`` (larger ID)."""
    return [
        F.least("user_id", "receiver_id").alias("user_a"),
        F.greatest("user_id", "receiver_id").alias("user_b"),
    ]


def conversation_pairs(messages: DataFrame) -> DataFrame:
    """Compute message counts per direction, lifetime and reciprocity for each user pair."""
    is_from_a = F.col("user_id") < F.col("receiver_id")
    return (
        filter_user_to_user_messages(messages)
        .filter(known("time"))
        .groupBy(*unordered_pair_columns())
        .agg(
            F.count_if(is_from_a).alias("messages_ab"),
            F.count_if(~is_from_a).alias("messages_ba"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_distinct(F.to_date("time")).alias("active_days"),
        )
        .withColumn(
            "is_mutual", (F.col("messages_ab") > 0) & (F.col("messages_ba") > 0)
        )
    )


def count_new_contacts(
    messages: DataFrame, period: Period, reply_window: timedelta = 7 * DAY
) -> DataFrame:
    """Count user pairs by the day of their first message in ``period``, and those answered in time.

    ``answer_rate`` is null unless the day ``is_final``, meaning that the ``reply_window`` of any
    message sent that day ends within the period.
    """
    is_final = period.covers(start_of_day("day") + interval(reply_window))
    is_from_a = F.col("user_id") < F.col("receiver_id")
    opened_at = F.least("first_ab", "first_ba")
    is_answered = F.abs(F.col("first_ab") - F.col("first_ba")) <= interval(reply_window)
    return (
        filter_user_to_user_messages(messages)
        .filter(period.covers())
        .groupBy(*unordered_pair_columns())
        .agg(
            F.min(F.when(is_from_a, F.col("time"))).alias("first_ab"),
            F.min(F.when(~is_from_a, F.col("time"))).alias("first_ba"),
        )
        .groupBy(F.to_date(opened_at).alias("day"))
        .agg(F.count("*").alias("opened"), F.count_if(is_answered).alias("answered"))
        .withColumn(
            "answer_rate", F.when(is_final, F.col("answered") / F.col("opened"))
        )
        .withColumn("is_final", is_final)
    )


def replies(messages: DataFrame, max_delay: timedelta = DAY) -> DataFrame:
    """Return messages that directly follow one from the other participant within ``max_delay``."""
    valid_messages = filter_user_to_user_messages(messages).filter(known("time"))
    pair_messages = valid_messages.select(*unordered_pair_columns(), "user_id", "time")
    return (
        with_previous(
            pair_messages, PAIR_COLUMNS, ["user_id"], F.struct("user_id", "time")
        )
        .filter(F.col("previous.user_id") != F.col("user_id"))
        .filter(F.col("time") <= F.col("previous.time") + interval(max_delay))
        .select(
            "user_id", "time", seconds_between("previous.time", "time").alias("seconds")
        )
    )


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Compute daily reply and replier counts, with the exact median and p90 reply delay."""
    reply_delays = checkpointed(replies(messages).select(day(), "user_id", "seconds"))
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    replier_counts = reply_delays.groupBy("day").agg(
        F.count_distinct("user_id").alias("repliers")
    )
    return (
        compute_exact_percentiles(reply_delays, ["day"], "seconds", percentiles)
        .join(replier_counts, "day")
        .select("day", F.col("size").alias("replies"), "repliers", *percentiles)
    )


def compute_message_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages and senders by sender and receiver value of gender, age and OS.

    A message holds only the sender's attributes. Receiver attributes come from an as-of join to the
    receiver's latest event at or before the message, and are null if there is no such event.
    """
    receiver_events = get_user_events(feed, messages).select(
        F.col("user_id").alias("receiver_id"), "time", *ATTRIBUTES
    )
    valid_messages = messages.filter(known("user_id", "receiver_id", "time")).select(
        "receiver_id", "time", *ATTRIBUTES, "user_id"
    )
    timeline = valid_messages.unionByName(receiver_events, allowMissingColumns=True)
    receiver_attributes = F.when(~known("user_id"), F.struct(*ATTRIBUTES))
    flow_structs = [
        F.struct(
            F.lit(attribute).alias("dimension"),
            F.col(attribute).cast("string").alias("sender_value"),
            F.col("previous")[attribute].cast("string").alias("receiver_value"),
        )
        for attribute in ATTRIBUTES
    ]
    # Receiver events have a null user_id, so they sort before messages with the same timestamp.
    return (
        with_previous(
            timeline, ["receiver_id"], ["user_id", *ATTRIBUTES], receiver_attributes
        )
        .filter(known("user_id"))
        .select(F.inline(F.array(*flow_structs)), "user_id", "copies")
        .groupBy("dimension", "sender_value", "receiver_value")
        .agg(
            F.sum("copies").alias("messages"),
            F.count_distinct("user_id").alias("senders"),
        )
    )
