"""Data quality checks for the event logs and the stored report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import quality
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS, RUN_DATE
from pulsemill.plans.sql_parts import COMBINED_LOGS, LIKES, VIEWS
from pulsemill.sources.logs import FEED, read_logs, read_report_history


def log_quality_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that fail each validation rule, per log and load date."""
    return quality.compute_log_quality(*read_logs(spark, source))


LOG_QUALITY_DAILY_SQL = f"""
WITH deliveries AS (
    SELECT *, row_number() OVER (
        PARTITION BY log, user_id, post_id, receiver_id, time, action, gender, age, os
        ORDER BY loaded_at) AS delivery
    FROM {COMBINED_LOGS}
), verdicts AS (
    SELECT log, loaded_at::DATE AS load_date,
           unnest(['null_user', 'null_time', 'future_time', 'null_attribute', 'unknown_os',
                   'long_os', 'repeated', if(log = 'feed', 'unknown_action', 'null_receiver')])
               AS rule,
           unnest([user_id IS NULL, time IS NULL, time > loaded_at,
                   gender IS NULL OR age IS NULL OR os IS NULL, os NOT IN ('Android', 'iOS'),
                   length(os) > 50, delivery > 1,
                   if(log = 'feed', coalesce(action NOT IN ('view', 'like'), true),
                      receiver_id IS NULL)]) AS failed
    FROM deliveries
)
SELECT log, load_date, rule, count(*) FILTER (failed) AS failed_rows, count(*) AS total_rows
FROM verdicts GROUP BY ALL
"""


def late_arrival_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the late-arriving rows and users missed by each day's 11:00 report and 23:00 load."""
    return quality.count_late_arrivals(*read_logs(spark, source))


LATE_ARRIVAL_IMPACT_SQL = f"""
SELECT log, time::DATE AS event_date, count(*) AS total_rows, count(DISTINCT user_id) AS users,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 35 HOUR) AS rows_after_report,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 47 HOUR) AS rows_after_load,
       users - count(DISTINCT user_id) FILTER (loaded_at < time::DATE + INTERVAL 35 HOUR)
           AS users_missed
FROM {COMBINED_LOGS} WHERE time IS NOT NULL GROUP BY 1, 2
"""


def feed_report_restatements(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Track restatements of each day's feed metrics across the eight reports that include it."""
    return quality.compute_report_restatements(FEED.read(spark, source), run_date)


FEED_REPORT_RESTATEMENTS_SQL = f"""
SELECT time::DATE AS day, run_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views,
       {LIKES} AS likes
FROM (SELECT *, time::DATE + unnest(generate_series(1, 8))::INT AS run_date FROM feed_actions)
WHERE run_date <= DATE '{RUN_DATE}' AND loaded_at < run_date + INTERVAL 11 HOUR GROUP BY 1, 2
"""


def report_history_audit(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Audit the stored report for missing, duplicated, partially written or stale days."""
    history_period = Period.all_before(run_date)
    report_df = read_report_history(spark, source)
    feed_df = FEED.read(spark, source, history_period)
    return quality.audit_report(report_df, feed_df, history_period.last)


REPORT_HISTORY_AUDIT_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(first_day, DATE '{COMPLETE_DAYS.last}', INTERVAL 1 DAY))::DATE
        AS event_date
    FROM (SELECT min(event_date) AS first_day FROM report_history)
), stored AS (
    SELECT event_date, count(*) AS n, count(DISTINCT (dimension, dimension_value)) AS slices,
           sum(views) FILTER (dimension = 'gender') AS views
    FROM report_history GROUP BY 1
), sums AS (
    SELECT event_date, dimension, [coalesce(x, 0) FOR x IN [sum(views), sum(likes),
           sum(messages_received), sum(messages_sent), sum(users_received), sum(users_sent)]] AS six
    FROM (SELECT event_date, unnest(['gender', 'age', 'os']) AS dimension FROM calendar)
    LEFT JOIN report_history USING (event_date, dimension) GROUP BY 1, 2
), balance AS (
    SELECT event_date, count(DISTINCT six) AS versions FROM sums GROUP BY 1
), logged AS (
    SELECT time::DATE AS event_date, {VIEWS} AS log_views FROM feed_actions GROUP BY 1
)
SELECT event_date, coalesce(n, 0) AS stored_rows, coalesce(n - slices, 0) AS surplus_rows,
       coalesce(views, 0)::BIGINT AS stored_views, log_views,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > slices THEN 'repeated'
            WHEN versions > 1 THEN 'unbalanced' WHEN log_views <> stored_views THEN 'stale'
            ELSE 'ok' END AS status
FROM balance LEFT JOIN stored USING (event_date) LEFT JOIN logged USING (event_date)
"""
