"""Streaming daily and 15-minute metrics, with exact distinct user counts.

Each job runs a single aggregation, with one small state row per user and open window, plus one per
window for its running totals. Each micro-batch increments the stored counts by its new users, so
its cost depends only on the batch size.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions import clock
from pulsemill.functions.metrics import FEED_COUNTERS, ctr, feed_counts, total
from pulsemill.operators.events import union_logs
from pulsemill.sources.logs import FEED, LOGS
from pulsemill.sources.tables import Table
from pulsemill.streaming.core import (
    MAX_DELAY,
    merge_batch,
    read_stream,
    aggregate_with_new_flag,
    start,
    with_watermark,
)

QUARTER_HOUR = timedelta(minutes=15)

FEED_KPIS_SCHEMA = {
    "day": "date",
    "dau": "bigint",
    "likes": "bigint",
    "views": "bigint",
    "ctr": "double",
}
APP_INTRADAY_SCHEMA = {
    "window_start": "timestamp_ntz",
    "users": "bigint",
    "views": "bigint",
    "likes": "bigint",
    "ctr": "double",
    "sender_users": "bigint",
    "messages": "bigint",
}


def _assign_windows(
    events: DataFrame, window_start: Column, watermark_delay: timedelta
) -> DataFrame:
    return with_watermark(
        events.withColumn("event_time", clock.to_instant(window_start)), watermark_delay
    )


def _aggregate_window_counts(events: DataFrame) -> DataFrame:
    """Aggregate counts by window, log and ``member`` (a user ID, or null for the totals row)."""
    member_key = F.explode(F.array_distinct(F.array(F.lit(None), "user_id")))
    exploded_events = events.withColumn("member", member_key)
    counts = [*feed_counts(), F.count("user_id").alias("signed")]
    return aggregate_with_new_flag(
        exploded_events, ["event_time", "log", "member"], *counts
    )


def _compute_window_updates(window_counts: DataFrame) -> DataFrame:
    """Return per-window new user counts and running totals for the logs present in a micro-batch."""
    is_feed = F.col("log") == FEED.label
    is_total = F.isnull("member")
    is_new_user = F.col("is_new") & ~is_total
    return (
        window_counts.groupBy(clock.from_instant("event_time").alias("window_start"))
        .agg(
            F.count_if(is_new_user & is_feed).alias("users"),
            F.count_if(is_new_user & ~is_feed).alias("sender_users"),
            *(total(name, is_total).alias(name) for name in FEED_COUNTERS),
            total("signed", is_total & ~is_feed).alias("messages"),
        )
        .withColumn("day", F.to_date("window_start"))
    )


def _merge_kpis(
    keys: list[str], added: list[str], running: list[str], rows: DataFrame
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in added]
    latest_totals = [F.max(name).alias(name) for name in running]
    return rows.groupBy(*keys).agg(*sums, *latest_totals).select("*", ctr())


def feed_kpi_table(spark: SparkSession, target: str) -> Table:
    """Return the output table of :func:`start_feed_kpis`."""
    return Table(spark, target, FEED_KPIS_SCHEMA, "day", small=True)


def start_feed_kpis(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that updates daily feed DAU, likes, views and CTR until the next morning's report."""
    is_accepted = (F.col("time") <= F.col("loaded_at")) & ~clock.missed_cutoff(
        clock.REPORT_TIME
    )
    events = (
        read_stream(spark, source, FEED)
        .filter(is_accepted)
        .withColumn("log", F.lit(FEED.label))
    )
    window_counts = _aggregate_window_counts(
        _assign_windows(events, clock.start_of_day("time"), clock.DAY)
    )
    table = feed_kpi_table(spark, target)
    merge = partial(_merge_kpis, ["day"], ["dau"], [*FEED_COUNTERS])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            table,
            _compute_window_updates(batch).withColumnRenamed("users", "dau"),
            batch_id,
            merge,
        )

    return start(window_counts, target, write_batch, every)


def app_intraday_table(spark: SparkSession, target: str) -> Table:
    """Return the output table of :func:`start_app_intraday`."""
    return Table(
        spark, target, {**APP_INTRADAY_SCHEMA, "day": "date"}, "day", small=True
    )


def start_app_intraday(
    spark: SparkSession, source: str, target: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that updates feed and messenger metrics in 15-minute windows.

    Each log has its own watermark, so one may lag behind the other without losing rows.
    """
    streams = [
        _assign_windows(
            read_stream(spark, source, log).filter(clock.arrived_within(MAX_DELAY)),
            clock.time_window_start(QUARTER_HOUR),
            MAX_DELAY,
        )
        for log in LOGS
    ]
    table = app_intraday_table(spark, target)
    merge = partial(
        _merge_kpis,
        ["window_start", "day"],
        ["users", "sender_users"],
        [*FEED_COUNTERS, "messages"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, _compute_window_updates(batch), batch_id, merge)

    return start(
        _aggregate_window_counts(union_logs(*streams)), target, write_batch, every
    )
