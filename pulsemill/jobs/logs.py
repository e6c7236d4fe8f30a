"""Jobs that write both logs partitioned by event date and load date, for any other job to read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.operators.events import deduplicate_events
from pulsemill.operators.users import in_panel
from pulsemill.periods import Period
from pulsemill.session import checkpointed, release_checkpoints
from pulsemill.sources.logs import LOGS, with_event_and_load_dates
from pulsemill.sources.tables import Table, collect_distinct_values


def copy_logs(spark: SparkSession, source: str, target: str) -> None:
    """Copy every row of both logs, including duplicates. A rerun overwrites the output."""
    for log in LOGS:
        log.table(spark, target).overwrite(
            with_event_and_load_dates(log.read(spark, source))
        )


def compact_logs(spark: SparkSession, source: str, target: str) -> None:
    """Write a deduplicated copy of both logs. A rerun overwrites the output."""
    for log in LOGS:
        log.table(spark, target).overwrite(
            with_event_and_load_dates(deduplicate_events(log.read(spark, source)))
        )


def load_arrivals(
    spark: SparkSession, load_date: date, source: str, target: str
) -> None:
    """Incrementally load and deduplicate both logs, up to and including ``load_date``.

    The first run loads the full history. Later runs reread the previous run's load date to pick up
    rows that arrived after it ran. Only the affected event date partitions are read. The load is
    idempotent, and its result always matches that of :func:`compact_logs`.
    """
    for log in LOGS:
        table = log.table(spark, target)
        last_load_date = date.fromisoformat(table.progress() or date.min.isoformat())
        start_date = min(last_load_date, load_date)
        watermark = max(last_load_date, load_date).isoformat()
        incoming_df = with_event_and_load_dates(
            log.read_loads(spark, source, Period(start_date, load_date))
        )
        if table.partitions():
            _merge_arrivals(table, incoming_df, watermark)
        else:
            table.append(
                with_event_and_load_dates(
                    deduplicate_events(incoming_df.drop("load_date"))
                ),
                watermark,
            )


def _merge_arrivals(table: Table, incoming_df: DataFrame, watermark: str) -> None:
    """Append new events. Rewrite a day only if an incoming duplicate has an earlier load time."""
    stored_df = table.read(collect_distinct_values(incoming_df, "event_date"))
    key_cols = [name for name in table.schema if name not in ("loaded_at", "load_date")]
    changes_df = checkpointed(
        stored_df.withColumnRenamed("loaded_at", "stored_at")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.min("loaded_at").alias("loaded_at"), F.min("stored_at").alias("stored_at")
        )
        .filter(F.isnull("stored_at") | (F.col("loaded_at") < F.col("stored_at")))
    )
    output_df = changes_df.drop("stored_at")
    if stale_days := collect_distinct_values(
        changes_df.filter(F.isnotnull("stored_at")), "event_date"
    ):
        output_df = deduplicate_events(
            output_df.unionByName(table.read(stale_days).drop("load_date"))
        )
    table.replace(with_event_and_load_dates(output_df), stale_days, watermark)
    release_checkpoints(changes_df)


def sample_panel(
    spark: SparkSession, source: str, target: str, share: float = 0.1, seed: int = 0
) -> None:
    """Write all rows for a deterministic sample of users. A rerun overwrites the output."""
    for log in LOGS:
        sampled_df = log.read(spark, source).filter(in_panel(share, seed))
        log.table(spark, target).overwrite(with_event_and_load_dates(sampled_df))
