"""Deduplicated ingestion and sessionization of the feed stream."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.clock import arrived_within
from pulsemill.functions.metrics import feed_counts, known
from pulsemill.operators.sessions import (
    SESSION_GAP,
    build_partial_sessions,
    merge_partial_sessions,
)
from pulsemill.session import cached
from pulsemill.sources.logs import FEED, get_event_table, with_event_date
from pulsemill.sources.schemas import FEED_EVENT, FEED_LOG
from pulsemill.sources.tables import Table, collect_distinct_values
from pulsemill.streaming.core import MAX_DELAY, batch_watermark, read_stream, start

# Maximum time after an event during which the source may redeliver it.
REDELIVERY_HORIZON = timedelta(hours=168)

SESSIONS_SCHEMA = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "events": "bigint",
    "views": "bigint",
    "likes": "bigint",
}


class LandingTables(NamedTuple):
    """Accepted events partitioned by event date, and rejected rows with a ``reason`` by load date."""

    events: Table
    quarantine: Table


def get_landing_tables(spark: SparkSession, target: str) -> LandingTables:
    """Return the output tables of :func:`start_feed_landing`; ``target`` is a valid feed source."""
    quarantine_schema = {**FEED_LOG, "reason": "string", "load_date": "date"}
    return LandingTables(
        get_event_table(spark, f"{target}/{FEED.name}", FEED_EVENT),
        Table(spark, f"{target}/quarantine", quarantine_schema, "load_date"),
    )


def start_feed_landing(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each feed event to a table exactly once, and quarantine rows with invalid timestamps.

    The events table serves as the deduplication state. A redelivered event keeps its event time,
    so a batch is compared only with the date partitions that its accepted rows belong to.
    """
    reason = (
        F.when(~known("time"), "no_time")
        .when(F.col("time") > F.col("loaded_at"), "future_time")
        .when(~arrived_within(REDELIVERY_HORIZON), "too_late")
    )
    feed_df = read_stream(spark, source, FEED).withColumn("reason", reason)
    is_invalid = known("reason")
    event_table, quarantine_table = get_landing_tables(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if event_table.progress() != batch_id:
            event_table.append(
                _get_new_events(batch_df.filter(~is_invalid), event_table), batch_id
            )
        if quarantine_table.progress() != batch_id:
            invalid_df = batch_df.filter(is_invalid).withColumn(
                "load_date", F.to_date("loaded_at")
            )
            quarantine_table.append(invalid_df, batch_id)

    return start(feed_df, target, write_batch, every)


def _get_new_events(incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct incoming events not yet in ``table``, with their ``event_date``.

    One aggregation deduplicates within and across batches, and combines hot keys before the shuffle.
    """
    existing_df = table.read(
        collect_distinct_values(with_event_date(incoming_df), "event_date")
    )
    return with_event_date(
        incoming_df.select(*FEED_EVENT, F.lit(True).alias("is_new"))
        .unionByName(existing_df.select(*FEED_EVENT, F.lit(False).alias("is_new")))
        .groupBy(*FEED_EVENT)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def session_table(spark: SparkSession, target: str) -> Table:
    """Return the output table of :func:`start_feed_sessions`. Open sessions have no ``end_date``."""
    return Table(spark, target, {**SESSIONS_SCHEMA, "end_date": "date"}, "end_date")


def start_feed_sessions(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of feed reading sessions, including open sessions.

    ``session_window`` emits a session only after it closes, so the open sessions in the table
    serve as the state instead, and each batch is merged with them.
    """
    table = session_table(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() == batch_id:
            return
        with cached(
            build_partial_sessions(batch_df, feed_counts(), SESSION_GAP)
        ) as incoming_df:
            open_df = table.read([None]).select(*SESSIONS_SCHEMA)
            sessions_df = merge_partial_sessions(
                open_df.unionByName(incoming_df), SESSION_GAP
            )
            watermark = batch_watermark(
                incoming_df, "session_end", MAX_DELAY + SESSION_GAP
            )
            end_date = F.when(
                F.col("session_end") < watermark, F.to_date("session_end")
            )
            table.replace(
                sessions_df.withColumn("end_date", end_date), [None], batch_id
            )

    is_valid = known("user_id") & arrived_within(MAX_DELAY)
    actions_df = (
        read_stream(spark, source, FEED)
        .filter(is_valid)
        .select("user_id", "time", "action")
    )
    return start(actions_df, target, write_batch, every)
