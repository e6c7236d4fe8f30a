"""Jobs that ingest the standby collector's text exports into typed tables."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.jobs.activity_report import reload_days
from pulsemill.periods import Period
from pulsemill.session import cached
from pulsemill.sources import schemas
from pulsemill.sources.exports import (
    STATUS_OK,
    parse_feed_lines,
    parse_message_lines,
    read_export,
)
from pulsemill.sources.logs import (
    FEED,
    MESSAGES,
    get_event_table,
    with_event_and_load_dates,
    with_event_date,
)
from pulsemill.sources.tables import Table, collect_distinct_values

QUARANTINE = {**schemas.EXPORT_LINES, "status": "string"}

MAX_BROADCAST_HASHES = 2_000_000


class IngestOutput(NamedTuple):
    """Output tables: valid events partitioned by day, and rejected lines partitioned by status."""

    events: Table
    quarantine: Table

    def read(self) -> DataFrame:
        """Return the ID and status of every line, with typed fields for the valid ones."""
        valid_df = (
            self.events.read().drop("event_date").withColumn("status", F.lit(STATUS_OK))
        )
        rejected_df = self.quarantine.read().select("line_id", "status")
        return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def ingest_feed_export(spark: SparkSession, export: str, target: str) -> IngestOutput:
    """Ingest a tab-separated export of the feed log and quarantine invalid lines."""
    return _ingest(
        parse_feed_lines(read_export(spark, export)), schemas.FEED_EVENT, target
    )


def ingest_message_export(
    spark: SparkSession, export: str, target: str
) -> IngestOutput:
    """Ingest a JSON Lines export of the message log and quarantine invalid lines."""
    return _ingest(
        parse_message_lines(read_export(spark, export)), schemas.MESSAGE_EVENT, target
    )


def _ingest(
    parsed_df: DataFrame, event_schema: schemas.Schema, target: str
) -> IngestOutput:
    """Write valid and rejected lines, skipping existing line IDs so that reruns are idempotent."""
    spark = parsed_df.sparkSession
    output = IngestOutput(
        get_event_table(
            spark, f"{target}/events", {"line_id": "bigint", **event_schema}
        ),
        Table(spark, f"{target}/quarantine", QUARANTINE, "status"),
    )
    is_valid = F.col("status") == STATUS_OK
    raw_if_rejected = F.when(~is_valid, F.col("line"))
    with cached(
        with_event_date(parsed_df).withColumn("line", raw_if_rejected)
    ) as lines_df:
        _append_new_lines(output.events, lines_df.filter(is_valid))
        _append_new_lines(output.quarantine, lines_df.filter(~is_valid))
    return output


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    if table.partitions():
        stored_df = table.read(collect_distinct_values(lines, table.partition_by))
        lines = lines.join(stored_df, "line_id", "anti")
    table.append(lines)


def copy_feed_events(spark: SparkSession, source: str, target: str) -> Table:
    """Copy the feed log, without load timestamps, to a table that exports can be merged into."""
    table = _feed_event_table(spark, target)
    if not table.partitions():
        table.append(with_event_date(FEED.read(spark, source)))
    return table


def merge_feed_export(spark: SparkSession, export: str, target: str) -> Table:
    """Deduplicate an export's valid events and insert those missing from the feed event table."""
    table = _feed_event_table(spark, target)
    valid_df = parse_feed_lines(read_export(spark, export)).filter(
        F.col("status") == STATUS_OK
    )
    with cached(with_event_date(valid_df).select(*table.schema)) as incoming_df:
        table.append(_find_new_events(table, incoming_df))
    return table


def _feed_event_table(spark: SparkSession, folder: str) -> Table:
    return get_event_table(spark, f"{folder}/{FEED.name}", schemas.FEED_EVENT)


def recover_exports(
    spark: SparkSession, recovered_at: datetime, dumps: str, logs: str, target: str
) -> Table:
    """Backfill the stored logs with events found only in the exports, then correct the report.

    Recovered events get ``recovered_at`` as their load time. Parsed exports and quarantined lines
    are kept under ``recoveries`` in the logs directory. The report is recomputed for every
    completed day with events in the exports, so a retry produces the same logs and the same report.
    """
    recovery_dir = f"{logs}/recoveries/{recovered_at:%Y%m%dT%H%M%S}"
    affected_days = set()
    for log, export_name, ingest_fn in (
        (FEED, "feed_export", ingest_feed_export),
        (MESSAGES, "message_export", ingest_message_export),
    ):
        table = Table.open(spark, f"{logs}/{log.name}")
        staging_table = ingest_fn(
            spark, f"{dumps}/{export_name}.parquet", f"{recovery_dir}/{export_name}"
        ).events
        missing_df = _find_new_events(table, staging_table.read().drop("line_id"))
        loaded_at = F.lit(recovered_at.isoformat()).cast("timestamp_ntz")
        table.append(
            with_event_and_load_dates(missing_df.withColumn("loaded_at", loaded_at))
        )
        affected_days |= {
            day
            for day in staging_table.partitions()
            if day in Period.all_before(recovered_at.date())
        }
    return reload_days(spark, affected_days, logs, target)


def _find_new_events(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct incoming events missing from ``table``, reading only affected partitions.

    Events are compared with a group-by, which is null-safe and collapses any number of duplicates
    before the shuffle.
    """
    stored_df = table.read(collect_distinct_values(incoming_df, "event_date")).select(
        *incoming_df.columns
    )
    return (
        incoming_df.withColumn("is_stored", F.lit(False))
        .unionByName(
            _prefilter_stored_events(stored_df, incoming_df).withColumn(
                "is_stored", F.lit(True)
            )
        )
        .groupBy(*incoming_df.columns)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .filter(~F.col("is_stored"))
    )


def _prefilter_stored_events(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """For small exports, semi-join stored events on broadcast row hashes to reduce the shuffle."""
    if incoming_df.count() > MAX_BROADCAST_HASHES:
        return stored_df
    row_hash = F.xxhash64(*incoming_df.columns)
    hashes_df = F.broadcast(incoming_df.select(row_hash.alias("hash")).distinct())
    return stored_df.join(hashes_df, row_hash == F.col("hash"), "semi")
