"""Streaming detection of messages that receive no reply within an hour.

A stream self-join would pair up all the messages in a busy conversation. Instead, each clock hour
is resolved from two timestamps: the last reply in that hour and the first reply in the next.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions import clock
from pulsemill.functions.metrics import known
from pulsemill.operators.events import filter_user_to_user_messages
from pulsemill.session import cached
from pulsemill.sources.logs import MESSAGES
from pulsemill.sources.tables import Table
from pulsemill.streaming.core import (
    MAX_DELAY,
    batch_watermark,
    read_stream,
    start,
    with_watermark,
)

REPLY_TIMEOUT = timedelta(hours=1)

UNANSWERED_SCHEMA = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp_ntz",
}

_KEYS = ("user_id", "receiver_id", "hour")
_WATERMARK_DELAY = MAX_DELAY + REPLY_TIMEOUT


def unanswered_table(spark: SparkSession, target: str) -> Table:
    """Return the output table of :func:`start_unanswered`. Pending messages have a null ``day``."""
    return Table(
        spark,
        target,
        {**UNANSWERED_SCHEMA, "hour": "timestamp_ntz", "day": "date"},
        "day",
    )


def start_unanswered(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of messages with no reply within an hour, including those still pending."""
    table = unanswered_table(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            day = F.when(
                F.col("hour") < batch_watermark(updates_df, "hour", _WATERMARK_DELAY),
                F.to_date("hour"),
            )
            if table.progress() != batch_id:
                candidates_df = table.read([None]).unionByName(
                    updates_df, allowMissingColumns=True
                )
                table.replace(
                    _filter_unanswered(candidates_df).withColumn("day", day),
                    [None],
                    batch_id,
                )

    messages_df = (
        filter_user_to_user_messages(read_stream(spark, source, MESSAGES))
        .filter(clock.arrived_within(MAX_DELAY))
        .withColumn("hour", clock.time_window_start(REPLY_TIMEOUT))
        .select(*_KEYS, "time")
    )
    combined_df = messages_df.unionByName(
        _aggregate_replies(messages_df), allowMissingColumns=True
    )
    return start(combined_df, target, write_batch, every)


def _aggregate_replies(messages_df: DataFrame) -> DataFrame:
    """Return the last same-hour and first next-hour reply per updated sender, receiver and hour.

    Each message also updates its own group, so replies that arrived before it are emitted again.
    """
    roles = F.array(
        _build_role_struct("question", "user_id", "receiver_id", hours_back=0),
        _build_role_struct("answer", "receiver_id", "user_id", hours_back=0),
        _build_role_struct("next answer", "receiver_id", "user_id", hours_back=1),
    )
    return (
        with_watermark(messages_df.select(F.inline(roles), "time"), _WATERMARK_DELAY)
        .groupBy("event_time", "user_id", "receiver_id")
        .agg(
            F.max(_time_for_role("answer")).alias("last_answer"),
            F.min(_time_for_role("next answer")).alias("next_answer"),
        )
        .withColumn("hour", clock.from_instant("event_time"))
        .drop("event_time")
    )


def _build_role_struct(
    role: str, sender_col: str, receiver_col: str, hours_back: int
) -> Column:
    hour = F.col("hour") - clock.interval(hours_back * REPLY_TIMEOUT)
    return F.struct(
        F.lit(role).alias("role"),
        F.col(sender_col).alias("user_id"),
        F.col(receiver_col).alias("receiver_id"),
        clock.to_instant(hour).alias("event_time"),
    )


def _time_for_role(role: str) -> Column:
    return F.when(F.col("role") == role, F.col("time"))


def _filter_unanswered(candidates_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_KEYS)
    sent_at = F.col("time")
    replied_same_hour = F.max("last_answer").over(window) > sent_at
    replied_next_hour = F.min("next_answer").over(window) <= sent_at + clock.interval(
        REPLY_TIMEOUT
    )
    return (
        candidates_df.distinct()
        .withColumn(
            "answered", (replied_same_hour | replied_next_hour).eqNullSafe(True)
        )
        .filter(known("time") & ~F.col("answered"))
    )
