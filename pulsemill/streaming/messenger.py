"""Streaming message aggregations: lifetime totals per user and burst alerts."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions import clock
from pulsemill.functions.metrics import MESSAGE_COUNTERS, known, total, sum_columns
from pulsemill.sources.logs import MESSAGES
from pulsemill.sources.schemas import to_ddl
from pulsemill.sources.tables import Table
from pulsemill.streaming.core import (
    MAX_DELAY,
    merge_batch,
    read_stream,
    aggregate_with_new_flag,
    start,
    with_watermark,
)

BURST_WINDOW = timedelta(minutes=10)
BURST_SLIDE = timedelta(minutes=5)
BURST_RECEIVER_THRESHOLD = 10

CONTACT_TOTALS_SCHEMA = dict.fromkeys(["user_id", *MESSAGE_COUNTERS], "bigint")
BURSTS_SCHEMA = {
    "user_id": "bigint",
    "window_start": "timestamp_ntz",
    "receivers": "bigint",
    "messages": "bigint",
}


def _with_new_pairs(messages_df: DataFrame, lag: timedelta) -> DataFrame:
    """Union the messages with their distinct rows, which are flagged as ``new_pair``.

    Update mode does not support chained aggregations, so this uses ``dropDuplicates``. That would
    shuffle all duplicates of a hot key to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    deduped_df = messages_df.mapInArrow(
        deduplicate_batches, to_ddl(dict(messages_df.dtypes))
    )
    pairs_df = (
        with_watermark(deduped_df, lag)
        .dropDuplicates()
        .withColumn("new_pair", F.lit(True))
    )
    return (
        with_watermark(messages_df, lag)
        .withColumn("new_pair", F.lit(False))
        .unionByName(pairs_df)
    )


def contact_table(
    spark: SparkSession, target: str, buckets: int | None = None
) -> Table:
    """Return the output table of :func:`start_contact_totals`, with one row per user."""
    return Table.of_users(spark, target, CONTACT_TOTALS_SCHEMA, buckets)


def start_contact_totals(
    spark: SparkSession,
    source: str,
    target: str,
    every: timedelta | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain each user's lifetime message counts and exact distinct contact counts.

    State holds rows per sender-receiver pair and per user, never a set of contacts. Each batch
    rewrites the ``buckets`` that contain updated users.
    """
    # An edge with a null endpoint holds the running total for the user at its other endpoint.
    endpoints = [
        ("user_id", "receiver_id"),
        ("user_id", F.lit(None)),
        (F.lit(None), "receiver_id"),
    ]
    edge = F.explode(F.array_distinct(F.array(*starmap(F.array, endpoints)))).alias(
        "link"
    )
    edges_df = aggregate_with_new_flag(
        read_stream(spark, source, MESSAGES).select(edge),
        [F.col("link")[0].alias("sender"), F.col("link")[1].alias("receiver")],
        F.count("*").alias("messages"),
    )
    table = contact_table(spark, target, buckets)
    is_sender = F.col("side") == 0
    is_pair = known("sender", "receiver")

    def merge_totals(df: DataFrame) -> DataFrame:
        max_aggs = [
            F.max(name).alias(name) for name in ("messages_received", "messages_sent")
        ]
        return df.groupBy("user_id", "bucket").agg(
            *max_aggs, *sum_columns(["users_received", "users_sent"])
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.select(
                "*",
                F.posexplode(F.array("sender", "receiver")).alias("side", "user_id"),
            )
            .filter(known("user_id"))
            .groupBy("user_id", table.user_bucket())
            .agg(
                total("messages", ~is_sender & ~is_pair).alias("messages_received"),
                total("messages", is_sender & ~is_pair).alias("messages_sent"),
                F.count_if(~is_sender & is_pair & F.col("is_new")).alias(
                    "users_received"
                ),
                F.count_if(is_sender & is_pair & F.col("is_new")).alias("users_sent"),
            )
        )
        merge_batch(table, updates_df, batch_id, merge_totals)

    return start(edges_df, target, write_batch, every)


def burst_table(spark: SparkSession, target: str) -> Table:
    """Return the output table of :func:`start_burst_alerts`."""
    return Table(spark, target, {**BURSTS_SCHEMA, "day": "date"}, "day")


def start_burst_alerts(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Alert on senders who message ten or more distinct receivers in a sliding ten-minute window.

    An alert is written as soon as the threshold is reached, and updated as more messages arrive.
    """
    window_start = clock.to_instant(clock.time_window_start(BURST_WINDOW, BURST_SLIDE))
    messages_df = (
        read_stream(spark, source, MESSAGES)
        .filter(known("user_id", "receiver_id") & clock.arrived_within(MAX_DELAY))
        .select(window_start.alias("event_time"), "user_id", "receiver_id")
    )
    alerts_df = (
        _with_new_pairs(messages_df, lag=MAX_DELAY + BURST_WINDOW)
        .groupBy("event_time", "user_id")
        .agg(
            F.count_if("new_pair").alias("receivers"),
            F.count_if(~F.col("new_pair")).alias("messages"),
        )
        .filter(F.col("receivers") >= BURST_RECEIVER_THRESHOLD)
        .withColumn("window_start", clock.from_instant("event_time"))
        .withColumn("day", F.to_date("window_start"))
    )
    table = burst_table(spark, target)
    keys = ["user_id", "window_start"]
    return start(
        alerts_df, target, lambda batch_df, _: table.upsert(batch_df, keys), every
    )
