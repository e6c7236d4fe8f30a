"""Plans for the morning reports and their two components: text digests and chart series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.morning_reports import write_app_report, write_feed_report
from pulsemill.operators.reports import APP_REPORT, FEED_REPORT
from pulsemill.periods import Period
from pulsemill.plans.defaults import REPORT_WINDOW, RUN_DATE
from pulsemill.plans.kpis import (
    APP_TREND_SQL,
    FEED_KPI_TREND_SQL,
    app_trend,
    feed_kpi_trend,
)
from pulsemill.session import new_scratch_path


def feed_digest(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format yesterday's feed metrics as a one-line digest."""
    yesterday = Period.yesterday(run_date)
    return FEED_REPORT.digest(feed_kpi_trend(spark, source, yesterday), yesterday.last)


FEED_DIGEST_SQL = f"""
SELECT day, concat('date=', day, '; dau=', dau, '; ctr=', coalesce(ctr::VARCHAR, 'n/a'),
                   '; likes=', likes, '; views=', views) AS message
FROM ({FEED_KPI_TREND_SQL}) WHERE day = DATE '{REPORT_WINDOW.last}'
"""


def app_digest(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format yesterday's feed and messenger metrics as a one-line digest."""
    yesterday = Period.yesterday(run_date)
    return APP_REPORT.digest(app_trend(spark, source, yesterday), yesterday.last)


APP_DIGEST_SQL = f"""
SELECT day, concat('date=', day, '; feed_dau=', users, '; messenger_dau=', sender_users,
                   '; ctr=', coalesce((round_even(ctr * 100, 0) / 100)::VARCHAR, 'n/a'),
                   '; likes=', likes, '; views=', views, '; messages=', messages) AS message
FROM ({APP_TREND_SQL}) WHERE day = DATE '{REPORT_WINDOW.last}'
"""


def feed_chart_series(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Return the data points for the feed report's four charts."""
    return FEED_REPORT.series(feed_kpi_trend(spark, source, period))


FEED_CHART_SERIES_SQL = f"""
SELECT day, unnest(['dau', 'ctr', 'views', 'likes']) AS panel,
       unnest(['dau', 'ctr', 'views', 'likes']) AS metric, unnest([dau, ctr, views, likes]) AS value
FROM ({FEED_KPI_TREND_SQL})
"""


def app_chart_series(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Return the data points for the nine series in the app report's four charts."""
    return APP_REPORT.series(app_trend(spark, source, period))


APP_CHART_SERIES_SQL = f"""
SELECT day,
       unnest(['dau', 'dau', 'ctr', 'events', 'events', 'events',
               'per_user', 'per_user', 'per_user']) AS panel,
       unnest(['users', 'sender_users', 'ctr', 'likes', 'views', 'messages',
               'likes_per_user', 'views_per_user', 'messages_per_user']) AS metric,
       unnest([users, sender_users, ctr, likes, views, messages,
               likes_per_user, views_per_user, messages_per_user]) AS value
FROM ({APP_TREND_SQL})
"""


def feed_report(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the feed report for delivery and return its chart data and yesterday's digest."""
    target = new_scratch_path(spark, "feed-report")
    return write_feed_report(spark, run_date, source, target).read(run_date)


FEED_REPORT_SQL = f"""
SELECT * FROM ({FEED_CHART_SERIES_SQL}) LEFT JOIN ({FEED_DIGEST_SQL}) USING (day)
"""


def app_report(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the app report for delivery and return its chart data and yesterday's digest."""
    target = new_scratch_path(spark, "app-report")
    return write_app_report(spark, run_date, source, target).read(run_date)


APP_REPORT_SQL = f"""
SELECT * FROM ({APP_CHART_SERIES_SQL}) LEFT JOIN ({APP_DIGEST_SQL}) USING (day)
"""
