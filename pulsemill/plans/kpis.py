"""Daily KPIs for the feed, the messenger and the whole app."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import kpis
from pulsemill.periods import Period
from pulsemill.plans.defaults import REPORT_WINDOW, RUN_DATE, TIME_ZONES
from pulsemill.plans.sql_parts import (
    COMBINED_LOGS,
    IN_REPORT_WINDOW,
    LIKES,
    VIEWS,
    YESTERDAY,
    unpivot_dimensions_sql,
)
from pulsemill.sources.catalog import register_logs, run_sql
from pulsemill.sources.logs import FEED, MESSAGES, read_logs

FEED_METRICS = f"""
    count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
    likes / nullif(views, 0) AS ctr"""

_APP_METRICS = f"""
    count(DISTINCT user_id) FILTER (log = 'feed') AS users, {LIKES} AS likes, {VIEWS} AS views,
    likes / nullif(users, 0) AS likes_per_user, views / nullif(users, 0) AS views_per_user,
    likes / nullif(views, 0) AS ctr,
    count(DISTINCT user_id) FILTER (log = 'messages') AS sender_users,
    count(user_id) FILTER (log = 'messages') AS messages,
    messages / nullif(sender_users, 0) AS messages_per_user"""


def feed_kpi_snapshot(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return yesterday's feed DAU, likes, views and CTR as exactly one row."""
    return kpis.compute_feed_snapshot(
        FEED.read(spark, source, Period.yesterday(run_date))
    )


FEED_KPI_SNAPSHOT_SQL = f"""
SELECT max(time::DATE) AS day, {FEED_METRICS} FROM feed_actions WHERE {YESTERDAY}
"""


def feed_kpi_trend(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute feed DAU, likes, views and CTR for each day in ``period``."""
    return kpis.compute_feed_kpis(FEED.read(spark, source, period))


FEED_KPI_TREND_SQL = f"""
SELECT time::DATE AS day, {FEED_METRICS} FROM feed_actions WHERE {IN_REPORT_WINDOW} GROUP BY 1
"""


def feed_engagement_trend(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute feed KPIs for each day in ``period``, including likes and views per user."""
    return kpis.compute_feed_engagement(FEED.read(spark, source, period))


FEED_ENGAGEMENT_TREND_SQL = f"""
SELECT day, dau AS users, likes, views, likes / nullif(dau, 0) AS likes_per_user,
       views / nullif(dau, 0) AS views_per_user, ctr
FROM ({FEED_KPI_TREND_SQL})
"""


def message_trend(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute distinct senders, messages and messages per sender for each day in ``period``."""
    return kpis.compute_message_kpis(MESSAGES.read(spark, source, period))


MESSAGE_TREND_SQL = f"""
SELECT time::DATE AS day, count(DISTINCT user_id) AS sender_users, count(user_id) AS messages,
       messages / nullif(sender_users, 0) AS messages_per_user
FROM message_actions WHERE {IN_REPORT_WINDOW} GROUP BY 1
"""

MESSAGE_TREND_QUERY = """
SELECT event_date AS day,
       count(DISTINCT user_id) AS sender_users,
       count(user_id) AS messages,
       try_divide(messages, sender_users) AS messages_per_user
FROM IDENTIFIER(:db || '.message_actions')
WHERE event_date BETWEEN to_date(:first_day) AND to_date(:last_day)
GROUP BY day
"""


def sql_source(
    spark: SparkSession,
    source: str,
    period: Period = REPORT_WINDOW,
    database: str = "pulsemill",
) -> DataFrame:
    """Compute the message trend with a SQL query parameterized by database and date range."""
    register_logs(spark, source, database, [MESSAGES])
    date_params = {
        "first_day": period.first.isoformat(),
        "last_day": period.last.isoformat(),
    }
    return run_sql(spark, MESSAGE_TREND_QUERY, database, date_params)


SQL_SOURCE_SQL = MESSAGE_TREND_SQL


def app_trend(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute feed and messenger KPIs for the days in ``period`` with rows in both logs."""
    return kpis.compute_app_kpis(*read_logs(spark, source, period))


APP_TREND_SQL = f"""
SELECT * FROM ({FEED_ENGAGEMENT_TREND_SQL}) JOIN ({MESSAGE_TREND_SQL}) USING (day)
"""


def app_kpi_history(spark: SparkSession, source: str) -> DataFrame:
    """Compute feed and messenger KPIs for every day with rows in either log."""
    return kpis.app_kpi_history(*read_logs(spark, source))


APP_KPI_HISTORY_SQL = f"""
SELECT time::DATE AS day, {_APP_METRICS}, count(DISTINCT user_id) AS app_users
FROM {COMBINED_LOGS} WHERE time IS NOT NULL GROUP BY 1
"""


def kpi_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily app KPIs for each gender, age and OS."""
    return kpis.kpis_by_slice(*read_logs(spark, source))


KPI_BY_DIMENSION_SQL = f"""
SELECT time::DATE AS day, dimension, dimension_value, {_APP_METRICS}
FROM {unpivot_dimensions_sql(COMBINED_LOGS)} WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""


def activity_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a weekly cube of distinct users and activity over gender, age and OS."""
    return kpis.weekly_cube(*read_logs(spark, source))


ACTIVITY_CUBE_SQL = f"""
SELECT week_start,
       ['gender,age,os', 'gender,age', 'gender,os', 'gender', 'age,os', 'age', 'os', 'all']
           [grouping(gender, age, os) + 1] AS grouped_by,
       gender, age, os, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(user_id) FILTER (log = 'messages') AS messages
FROM (SELECT *, date_trunc('week', time)::DATE AS week_start FROM {COMBINED_LOGS})
WHERE time IS NOT NULL GROUP BY week_start, CUBE (gender, age, os)
"""


def feed_kpi_local_days(
    spark: SparkSession, source: str, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Compute feed KPIs by local date in each reporting time zone."""
    return kpis.compute_feed_kpis_by_time_zone(FEED.read(spark, source), time_zones)


FEED_KPI_LOCAL_DAYS_SQL = f"""
SELECT time_zone, timezone(time_zone, timezone('UTC', time))::DATE AS day, {FEED_METRICS}
FROM (SELECT *, unnest({list(TIME_ZONES)}) AS time_zone FROM feed_actions)
WHERE time IS NOT NULL GROUP BY 1, 2
"""


def kpi_period_change(spark: SparkSession, source: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes in daily KPIs."""
    return kpis.compute_period_changes(*read_logs(spark, source))


KPI_PERIOD_CHANGE_SQL = f"""
WITH days AS (
    SELECT time::DATE AS day, log, {_APP_METRICS}
    FROM {COMBINED_LOGS} WHERE time IS NOT NULL GROUP BY 1, 2
), series AS (
    SELECT day, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
           unnest([users, views, likes, ctr]) AS value
    FROM days WHERE log = 'feed'
    UNION ALL
    SELECT day, unnest(['sender_users', 'messages']), unnest([sender_users, messages])
    FROM days WHERE log = 'messages'
)
SELECT s.*, d.value AS day_before, w.value AS week_before,
       s.value / nullif(d.value, 0) - 1 AS day_change,
       s.value / nullif(w.value, 0) - 1 AS week_change
FROM series s
LEFT JOIN series d ON d.metric = s.metric AND d.day = s.day - 1
LEFT JOIN series w ON w.metric = s.metric AND w.day = s.day - 7
"""
