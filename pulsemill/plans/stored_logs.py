"""Stored log lifecycle: incremental loads, recovery from exports, retention and erasure."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.clock import LOAD_TIME
from pulsemill.functions.metrics import known, total, sum_columns
from pulsemill.jobs import retention
from pulsemill.jobs.activity_report import replace_days
from pulsemill.jobs.ingest import recover_exports
from pulsemill.jobs.logs import copy_logs, load_arrivals
from pulsemill.operators.activity import diff_reports
from pulsemill.operators.events import union_logs
from pulsemill.periods import Period
from pulsemill.plans.defaults import RUN_DATE
from pulsemill.plans.loading import FEED_EXPORT_INGEST_SQL, MESSAGE_EXPORT_INGEST_SQL
from pulsemill.plans.report_loads import ACTIVITY_REPORT_BACKFILL_SQL, report_diff_sql
from pulsemill.plans.sql_parts import COMBINED_LOGS, LIKES, VIEWS
from pulsemill.session import checkpointed, new_scratch_path
from pulsemill.sources.logs import (
    get_load_dates,
    read_logs,
    with_event_and_load_dates,
    with_event_date,
)

_RETENTION_CUTOFF = f"DATE '{RUN_DATE - timedelta(30)}'"


def _copy_logs(spark: SparkSession, source: str) -> str:
    logs_path = new_scratch_path(spark, "stored-logs")
    copy_logs(spark, source, logs_path)
    return logs_path


def action_log_incremental_load(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Incrementally load both logs, starting three days back, and count by event and load date."""
    target = new_scratch_path(spark, "stored-logs")
    first_run_date = run_date - timedelta(3)
    for load_date in sorted(
        {
            first_run_date,
            *get_load_dates(spark, source, Period(first_run_date, date.max)),
        }
    ):
        load_arrivals(spark, load_date, source, target)
    return (
        with_event_and_load_dates(union_logs(*read_logs(spark, target)))
        .groupBy("log", "event_date", "load_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


ACTION_LOG_INCREMENTAL_LOAD_SQL = f"""
SELECT log, time::DATE AS event_date, first_loaded_at::DATE AS load_date, count(*) AS events,
       count(DISTINCT user_id) AS users, max(first_loaded_at) AS last_loaded_at
FROM (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at FROM {COMBINED_LOGS} GROUP BY ALL)
GROUP BY 1, 2, 3
"""


def export_recovery_etl(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recover events from both exports and return the report with each row's change type."""
    logs_path = _copy_logs(spark, source)
    target = new_scratch_path(spark, "activity-report")
    before_df = replace_days(
        spark, Period.all_before(run_date), logs_path, target
    ).read()
    recovered_at = datetime.combine(run_date, time()) + LOAD_TIME
    return diff_reports(
        before_df,
        recover_exports(spark, recovered_at, source, logs_path, target).read(),
    )


def _recovered_sql(log_table: str, ingest_sql: str) -> str:
    return f"""(
    SELECT * EXCLUDE (loaded_at) FROM {log_table} UNION ALL (
        SELECT * EXCLUDE (line_id, status) FROM ({ingest_sql}) WHERE status = 'ok'
        EXCEPT SELECT * EXCLUDE (loaded_at) FROM {log_table}))"""


EXPORT_RECOVERY_ETL_SQL = report_diff_sql(
    ACTIVITY_REPORT_BACKFILL_SQL,
    f"""
WITH feed_actions AS {_recovered_sql("main.feed_actions", FEED_EXPORT_INGEST_SQL)},
     message_actions AS {_recovered_sql("main.message_actions", MESSAGE_EXPORT_INGEST_SQL)}
SELECT * FROM ({ACTIVITY_REPORT_BACKFILL_SQL})""",
)


def action_log_retention(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive events older than 30 days as counts, then compute daily metrics across all days."""
    logs_path = _copy_logs(spark, source)
    archive_path = new_scratch_path(spark, "archive")
    retention.expire_events(spark, run_date, logs_path, archive_path)
    retained_df = retention.daily_counts(*read_logs(spark, logs_path))
    is_retained = F.col("is_kept")
    archived_df = retention.archive_table(spark, archive_path).read()
    return (
        retained_df.withColumn("is_kept", F.lit(True))
        .unionByName(archived_df.withColumn("is_kept", F.lit(False)))
        .groupBy("log", "day")
        .agg(
            total("rows", is_retained).alias("rows_kept"),
            total("rows", ~is_retained).alias("rows_expired"),
            F.count_if(~is_retained).alias("archive_rows"),
            F.count_distinct("user_id").alias("users"),
            *sum_columns(["views", "likes"]),
            total("rows", (F.col("log") == "messages") & known("user_id")).alias(
                "messages"
            ),
        )
    )


ACTION_LOG_RETENTION_SQL = f"""
SELECT log, day, count(*) FILTER (NOT old) AS rows_kept, count(*) FILTER (old) AS rows_expired,
       count(DISTINCT (user_id, gender, age, os)) FILTER (old) AS archive_rows,
       count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(user_id) FILTER (log = 'messages') AS messages
FROM (
    SELECT *, coalesce(time, loaded_at)::DATE AS day, day < {_RETENTION_CUTOFF} AS old FROM {COMBINED_LOGS})
GROUP BY 1, 2
"""


def dormant_account_erasure(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Erase accounts dormant for 30 days and count the erased and retained data per log and day."""
    logs_path = _copy_logs(spark, source)
    retention.erase_dormant_accounts(spark, run_date, logs_path)
    before_df, after_df = (
        with_event_date(union_logs(*read_logs(spark, path))).withColumn(
            "after", F.lit(is_after)
        )
        for path, is_after in ((source, False), (logs_path, True))
    )
    is_after = F.col("after")
    group_keys = ["log", "event_date"]
    pair_counts_df = checkpointed(
        before_df.union(after_df)
        .groupBy(*group_keys, "user_id", "receiver_id", "after")
        .count()
    )
    signed_count = F.when(is_after, -F.col("count")).otherwise(F.col("count"))
    sender_counts_df = pair_counts_df.groupBy(*group_keys, "user_id").agg(
        total(signed_count).alias("rows_deleted"),
        F.when(F.bool_or(is_after), total(signed_count, known("receiver_id"))).alias(
            "rows_blanked"
        ),
        total("count", is_after).alias("rows_kept"),
        (F.bool_or(is_after) & known("user_id")).cast("long").alias("users"),
    )
    retained_groups = pair_counts_df.filter(is_after).groupBy(*group_keys)
    receiver_counts_df = retained_groups.agg(
        F.count_distinct("receiver_id").alias("receivers")
    )
    partial_counts_df = sender_counts_df.drop("user_id").unionByName(
        receiver_counts_df, allowMissingColumns=True
    )
    return partial_counts_df.groupBy(*group_keys).agg(
        *sum_columns(partial_counts_df.columns[len(group_keys) :])
    )


DORMANT_ACCOUNT_ERASURE_SQL = f"""
WITH dormant AS (
    SELECT user_id FROM {COMBINED_LOGS} GROUP BY 1 HAVING max(loaded_at) < {_RETENTION_CUTOFF}
), marked AS (
    SELECT *, coalesce(user_id IN (FROM dormant), false) AS deleted,
           coalesce(receiver_id IN (FROM dormant), false) AS blanked
    FROM {COMBINED_LOGS}
)
SELECT log, time::DATE AS event_date, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (blanked AND NOT deleted) AS rows_blanked,
       count(*) FILTER (NOT deleted) AS rows_kept,
       count(DISTINCT user_id) FILTER (NOT deleted) AS users,
       count(DISTINCT receiver_id) FILTER (NOT deleted AND NOT blanked) AS receivers
FROM marked GROUP BY 1, 2
"""
