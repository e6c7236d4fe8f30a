"""Jobs that load and repair the activity report table, which is partitioned by day.

Every write is atomic, so a scheduler can retry a job after any failure.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.clock import LOAD_TIME, missed_cutoff
from pulsemill.operators.activity import activity_report
from pulsemill.operators.events import union_logs
from pulsemill.operators.quality import audit_report
from pulsemill.periods import Period
from pulsemill.sources.logs import (
    FEED,
    LOGS,
    read_logs,
    read_report_history,
    with_event_date,
)
from pulsemill.sources.schemas import ACTIVITY_REPORT
from pulsemill.sources.tables import Table, collect_distinct_values

REPORT_NAME = "activity_report"


def report_table(spark: SparkSession, target: str) -> Table:
    """Return the report table at ``target``, creating it with its declared schema if needed."""
    table = Table(spark, target, ACTIVITY_REPORT, "event_date", small=True)
    table.create()
    return table


def publish_report(
    spark: SparkSession,
    target: str,
    database: str = "pulsemill",
    table_name: str = REPORT_NAME,
) -> Table:
    """Register the report in the SQL catalog under a name that stays current after later loads.

    The name is persisted with the table. With a shared metastore it is visible to all sessions.
    Otherwise, call this again in each new session; doing so reads and writes no rows.
    """
    table = report_table(spark, target)
    table.publish_as(database, table_name)
    return table


def import_history(spark: SparkSession, source: str, target: str) -> Table:
    """Seed the report from the legacy system's table, unless the report already has rows."""
    table = report_table(spark, target)
    if not table.partitions():
        table.append(read_report_history(spark, source))
    return table


def load_yesterday(
    spark: SparkSession, run_date: date, source: str, target: str
) -> Table:
    """Append the day before ``run_date`` to the report.

    Rerunning a completed date appends duplicates; use :func:`replace_days` to reload a day.
    """
    report_df = activity_report(*read_logs(spark, source, Period.yesterday(run_date)))
    table = report_table(spark, target)
    table.append(report_df)
    return table


def replace_days(
    spark: SparkSession,
    period: Period,
    source: str,
    target: str,
    on_time_only: bool = False,
) -> Table:
    """Backfill or reload the days in ``period`` in one pass. Days without events are cleared.

    With ``on_time_only``, late-arriving rows are excluded to reproduce each day's nightly load.
    """
    log_dfs = read_logs(spark, source, period)
    if on_time_only:
        log_dfs = [df.filter(~missed_cutoff(LOAD_TIME)) for df in log_dfs]
    table = report_table(spark, target)
    table.replace(
        activity_report(*log_dfs), [day for day in table.partitions() if day in period]
    )
    return table


def catch_up(
    spark: SparkSession,
    run_date: date,
    source: str,
    target: str,
    days_per_step: int = 60,
) -> Table:
    """Backfill every day before ``run_date`` that has events but no report rows.

    Days are appended oldest first in batches of ``days_per_step``, so a failure loses at most one
    batch.
    """
    table = report_table(spark, target)
    missing_days = sorted(
        _list_log_days(spark, source, Period.all_before(run_date)) - table.partitions()
    )
    for start in range(0, len(missing_days), days_per_step):
        batch_days = missing_days[start : start + days_per_step]
        table.append(activity_report(*read_logs(spark, source, batch_days)))
    return table


def correct_late_days(
    spark: SparkSession,
    period: Period,
    source: str,
    target: str,
    loaded_since: date = date.min,
) -> Table:
    """Upsert the days in ``period`` that received late-arriving rows after their nightly load.

    A late message can affect any slice of its day, and distinct contact counts are not additive, so
    each affected day is fully recomputed. The logs must therefore contain all events in ``period``.
    Pass the date of the last correction as ``loaded_since`` to skip days it already covered.
    """
    load_dfs = [
        log.read_loads(spark, source, Period(loaded_since, date.max)) for log in LOGS
    ]
    late_df = union_logs(*load_dfs).filter(period.covers() & missed_cutoff(LOAD_TIME))
    return reload_days(
        spark,
        collect_distinct_values(with_event_date(late_df), "event_date"),
        source,
        target,
    )


def reload_days(
    spark: SparkSession, days: Collection[date], source: str, target: str
) -> Table:
    """Recompute the report partitions for ``days``. The logs must contain all of their events."""
    table = report_table(spark, target)
    if days:
        table.replace(activity_report(*read_logs(spark, source, days)), days)
    return table


def repair(spark: SparkSession, period: Period, source: str, target: str) -> Table:
    """Repair the days that fail the audit. The logs must contain all events in ``period``.

    Failed days within ``period`` are recomputed. Older days only have exact duplicates removed;
    conflicting versions of a row are all kept, since there is no way to tell which is correct.
    """
    table = report_table(spark, target)
    audit_df = audit_report(table.read(), FEED.read(spark, source, period), period.last)
    failed_days = collect_distinct_values(
        audit_df.filter(F.col("status") != "ok"), "event_date"
    )
    reloadable_days = failed_days & _list_log_days(spark, source, period)
    reloaded_df = activity_report(*read_logs(spark, source, reloadable_days))
    table.replace(
        table.read(failed_days - reloadable_days).distinct().unionByName(reloaded_df),
        failed_days,
    )
    return table


def _list_log_days(spark: SparkSession, source: str, period: Period) -> set[date]:
    return {day for log in LOGS for day in log.days(spark, source, period)}
