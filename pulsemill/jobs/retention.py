"""Data retention jobs that delete expired events and dormant accounts from the stored logs.

Both jobs finish by deleting the retired files written by the current run. They return the retired
directories of earlier runs, also listed by ``folders --retired``. These still contain the old rows
until the storage owner removes them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.metrics import feed_counts, known, sum_columns
from pulsemill.operators.events import union_logs
from pulsemill.operators.joins import lookup_join
from pulsemill.periods import Period
from pulsemill.session import checkpointed, release_checkpoints
from pulsemill.sources.logs import FEED, LOGS, MESSAGES, read_logs
from pulsemill.sources.schemas import USER_ATTRIBUTES
from pulsemill.sources.tables import PartitionValue, Table, collect_distinct_values

ARCHIVE_KEYS = {"log": "string", "day": "date", "user_id": "bigint", **USER_ATTRIBUTES}
ARCHIVE_COUNTS = dict.fromkeys(["rows", "views", "likes"], "bigint")


def archive_table(spark: SparkSession, archive: str) -> Table:
    """Return the archive table of expired event counts by log, day, user and user attributes."""
    return Table(spark, archive, {**ARCHIVE_KEYS, **ARCHIVE_COUNTS}, "day")


def daily_counts(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Aggregate raw events to the archive schema, using the load date when ``time`` is null."""
    day = F.to_date(F.coalesce("time", "loaded_at"))
    grouped = (
        union_logs(feed_df, messages_df).withColumn("day", day).groupBy(*ARCHIVE_KEYS)
    )
    return grouped.agg(F.count("*").alias("rows"), *feed_counts())


def expire_events(
    spark: SparkSession, run_date: date, logs: str, archive: str, days_to_keep: int = 30
) -> list[str]:
    """Roll up events older than ``days_to_keep`` days into archive counts, then delete them.

    Whole partitions expire at once, so retained rows are never read or rewritten. The archive is
    committed first, together with the list of directories just counted, so a retry does not
    double-count them. Late-arriving rows for an archived day are added to its counts.

    For logs maintained by ``load_arrivals``, rows from the latest load date are deferred to a later
    run, because that job rereads the date and would reinsert them.
    """
    cutoff = run_date - timedelta(days_to_keep)
    tables = [Table.open(spark, f"{logs}/{log.name}") for log in LOGS]
    counts_table = archive_table(spark, archive)
    expired_partitions = [_list_expired_partitions(table, cutoff) for table in tables]
    expired_dirs = list(map(Table.folders, tables, expired_partitions))
    archived_dirs = set(counts_table.progress() or ())
    pending_dirs = [
        sorted(set(table_dirs) - archived_dirs) for table_dirs in expired_dirs
    ]
    if any(pending_dirs):
        new_counts_df = checkpointed(
            daily_counts(*map(Table.read_folders, tables, pending_dirs))
        )
        days = collect_distinct_values(new_counts_df, "day")
        grouped = (
            counts_table.read(days).unionByName(new_counts_df).groupBy(*ARCHIVE_KEYS)
        )
        counts_table.replace(
            grouped.agg(*sum_columns(ARCHIVE_COUNTS)), days, sum(expired_dirs, [])
        )
        release_checkpoints(new_counts_df)
    for table, partitions in zip(tables, expired_partitions, strict=True):
        if partitions:
            table.drop(partitions)
    return [path for table in tables for path in table.discard_retired()]


def _list_expired_partitions(
    table: Table, cutoff: date
) -> list[tuple[PartitionValue, PartitionValue]]:
    return [
        (day, load_date)
        for day, load_date in table.subpartitions()
        if _is_before(day or load_date, cutoff) and str(load_date) != table.progress()
    ]


def _is_before(day: PartitionValue, cutoff: date) -> bool:
    """Return whether ``day`` is before ``cutoff``.

    Dates outside Python's supported range are strings, with a leading plus sign if in the future.
    """
    return not day.startswith("+") if isinstance(day, str) else day < cutoff


def erase_dormant_accounts(
    spark: SparkSession, run_date: date, logs: str, dormant_days: int = 30
) -> list[str]:
    """Delete the events of accounts inactive for ``dormant_days`` and null out their receiver IDs.

    Only affected partitions are rewritten. The message log is updated first, atomically, so a retry
    finds exactly the remaining accounts in the feed log and no account list has to be persisted.

    The raw source is not modified. Erase the accounts there too, or a later load may reintroduce a
    receiver ID.
    """
    tables = [Table.open(spark, f"{logs}/{log.name}") for log in (MESSAGES, FEED)]
    before_cutoff = Period.all_before(run_date - timedelta(dormant_days))
    dormant_df = checkpointed(
        union_logs(*read_logs(spark, logs))
        .filter(known("user_id"))
        .groupBy("user_id")
        .agg(before_cutoff.covers(F.max("loaded_at")).alias("dormant"))
        .filter("dormant")
    )
    for table in tables:
        is_affected = F.col("deleted") | F.col("blanked")
        if days := collect_distinct_values(
            _flag_dormant_rows(table.read(), dormant_df).filter(is_affected),
            "event_date",
        ):
            table.replace(
                _flag_dormant_rows(table.read(days), dormant_df).filter(
                    F.isnull("deleted")
                ),
                days,
            )
    release_checkpoints(dormant_df)
    return [path for table in tables for path in table.discard_retired()]


def _flag_dormant_rows(df: DataFrame, dormant_df: DataFrame) -> DataFrame:
    """Flag dormant users' rows as ``deleted``; null out dormant receivers and set ``blanked``."""
    df = lookup_join(df, dormant_df.toDF("user_id", "deleted"), "user_id", "left")
    if "receiver_id" not in df.columns:
        return df.withColumn("blanked", F.lit(False))
    df = lookup_join(
        df, dormant_df.toDF("receiver_id", "blanked"), "receiver_id", "left"
    )
    return df.withColumn(
        "receiver_id", F.when(F.isnull("blanked"), F.col("receiver_id"))
    )
