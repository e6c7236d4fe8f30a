"""Incrementally update the activity report from both streams, including arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.metrics import (
    COUNTERS,
    MESSAGE_COUNTERS,
    known,
    total,
    sum_columns,
)
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.jobs.activity_report import report_table
from pulsemill.operators.activity import build_feed_indicators, build_message_edges
from pulsemill.session import checkpointed, release_checkpoints
from pulsemill.sources.logs import FEED, MESSAGES
from pulsemill.sources.schemas import USER_ATTRIBUTES
from pulsemill.sources.tables import Table, collect_distinct_values
from pulsemill.streaming.core import read_stream, start

# Compact a date partition of the contacts table once it spans more than this many batches.
BATCHES_PER_FOLD = 16

_USER_DAY = ["event_date", "user_id"]
# Grouping key for message counts: date, user, direction and contact, plus attributes if ``sent``.
_CONTACT = {
    "event_date": "date",
    "user_id": "bigint",
    "sent": "boolean",
    "contact": "bigint",
    **USER_ATTRIBUTES,
}


def start_activity_report(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that upserts the activity report for every event date in each micro-batch.

    There is no watermark, so streaming state could never be evicted. Per-contact message counts
    are stored in a table instead, where inactive dates add no overhead. Each batch recomputes only
    the affected users and adds the deltas to the stored report.
    """
    report = report_table(spark, target)
    contacts = Table(
        spark, f"{target}/_contacts", {**_CONTACT, "messages": "bigint"}, "event_date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if contacts.progress() == batch_id:
            return
        sums = [F.sum(name).alias(name) for name in ("views", "likes", "messages")]
        totals_df = checkpointed(batch_df.groupBy(*_CONTACT).agg(*sums))
        days = collect_distinct_values(totals_df, "event_date")
        new_df = totals_df.filter(known("messages"))
        # Commit the report first, because its deltas depend on the contacts before this batch.
        if report.progress() != batch_id:
            deltas_df = compute_message_deltas(
                contacts.read(days), new_df.select(*contacts.schema)
            )
            combined_df = (
                totals_df.filter(known("views"))
                .unionByName(deltas_df, allowMissingColumns=True)
                .select("event_date", explode_slices(ATTRIBUTES), *COUNTERS)
                .unionByName(report.read(days))
            )
            report.replace(
                combined_df.groupBy("event_date", *SLICE_COLUMNS).agg(
                    *sum_columns(COUNTERS)
                ),
                days,
                batch_id,
            )
        contacts.append(new_df, batch_id)
        contacts.merge_files(BATCHES_PER_FOLD)
        release_checkpoints(totals_df)

    actions_df = build_feed_indicators(read_stream(spark, source, FEED)).drop("user_id")
    messages_df = expand_edges_by_user(
        build_message_edges(read_stream(spark, source, MESSAGES))
    )
    return start(
        actions_df.unionByName(messages_df, allowMissingColumns=True),
        target,
        write_batch,
        every,
    )


def expand_edges_by_user(edges_df: DataFrame) -> DataFrame:
    """Expand each edge into a sender row and a receiver row, dropping null user IDs."""
    sent = F.col("sent")
    return (
        edges_df.withColumn("sent", F.explode(F.lit([True, False])))
        .select(
            "event_date",
            F.when(sent, F.col("user_id"))
            .otherwise(F.col("receiver_id"))
            .alias("user_id"),
            sent,
            F.when(sent, F.col("receiver_id"))
            .otherwise(F.col("user_id"))
            .alias("contact"),
            *(F.when(sent, F.col(name)).alias(name) for name in ATTRIBUTES),
            "messages",
        )
        .filter(known("user_id"))
    )


def compute_message_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute counter deltas for the users affected by new :func:`expand_edges_by_user` rows."""
    affected_df = existing_df.join(
        new_df.select(*_USER_DAY).distinct(), _USER_DAY, "semi"
    )
    is_old = F.col("is_old")
    counts_df = (
        affected_df.withColumn("is_old", F.lit(True))
        .unionByName(new_df.withColumn("is_old", F.lit(False)))
        .groupBy(*_CONTACT)
        .agg(
            total("messages", is_old).alias("before"), total("messages").alias("after")
        )
        .groupBy(*_USER_DAY, "sent", *ATTRIBUTES)
        .agg(*map(_message_counts_struct, ("before", "after")))
    )
    received_counts = F.struct("before", "after").alias("got")
    received_df = counts_df.filter(~F.col("sent")).select(*_USER_DAY, received_counts)
    was_counted = (F.col("before.messages") > 0) & (F.col("got.before.messages") > 0)

    def compute_delta(counter: str) -> Column:
        metric, direction = counter.split("_")
        prefix = "got." if direction == "received" else ""
        before = F.when(was_counted, F.col(f"{prefix}before.{metric}")).otherwise(0)
        return (F.col(f"{prefix}after.{metric}") - before).alias(counter)

    two_way_df = counts_df.filter("sent").join(received_df, _USER_DAY)
    return two_way_df.select(
        *_USER_DAY, *ATTRIBUTES, *map(compute_delta, MESSAGE_COUNTERS)
    )


def _message_counts_struct(count: str) -> Column:
    user_count = F.count_if(known("contact") & (F.col(count) > 0))
    return F.struct(F.sum(count).alias("messages"), user_count.alias("users")).alias(
        count
    )
