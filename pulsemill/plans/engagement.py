"""Distribution of activity across users and hours."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import engagement
from pulsemill.periods import Period
from pulsemill.plans.activity import USER_ACTIVITY_COMPLETE_SQL
from pulsemill.plans.defaults import COMPLETE_DAYS, RUN_DATE
from pulsemill.plans.sql_parts import COMBINED_LOGS, LIKES, USER_EVENTS, VIEWS
from pulsemill.sources.logs import read_logs


def engagement_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily percentiles of views, likes and messages per user."""
    return engagement.engagement_percentiles(*read_logs(spark, source))


ENGAGEMENT_PERCENTILES_SQL = f"""
WITH counts AS (
    SELECT day, user_id, log, {VIEWS} AS views, {LIKES} AS likes, count(*) AS n
    FROM {USER_EVENTS} GROUP BY ALL
), sorted AS (
    SELECT day, metric, count(*) AS users, list(value ORDER BY value) AS v, avg(value) AS mean_value
    FROM (
        SELECT day, 'views' AS metric, views AS value FROM counts WHERE log = 'feed'
        UNION ALL SELECT day, 'likes', likes FROM counts WHERE log = 'feed'
        UNION ALL SELECT day, 'messages', n FROM counts WHERE log = 'messages')
    GROUP BY 1, 2
)
SELECT day, metric, users, v[(users * 50 + 99) // 100] AS p50, v[(users * 90 + 99) // 100] AS p90,
       v[(users * 99 + 99) // 100] AS p99, v[users] AS max_value, mean_value
FROM sorted
"""


def outlier_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts whose daily event count exceeds ten times that day's median."""
    return engagement.outlier_accounts(*read_logs(spark, source))


OUTLIER_ACCOUNTS_SQL = f"""
SELECT day, user_id, events, quantile_disc(events, 0.5) OVER w AS median_events,
       events / sum(events) OVER w AS share
FROM (SELECT day, user_id, count(*) AS events FROM {USER_EVENTS} GROUP BY ALL)
WINDOW w AS (PARTITION BY day) QUALIFY events > 10 * median_events
"""


def top_users_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten users per day for each of the six activity counters."""
    return engagement.get_top_users(*read_logs(spark, source))


TOP_USERS_DAILY_SQL = f"""
SELECT event_date AS day, metric,
       (row_number() OVER (PARTITION BY event_date, metric ORDER BY value DESC, user_id))::INT
           AS position,
       user_id, value
FROM (UNPIVOT ({USER_ACTIVITY_COMPLETE_SQL}) ON COLUMNS(* EXCLUDE (event_date, user_id))
      INTO NAME metric VALUE value)
WHERE value > 0 QUALIFY position <= 10
"""


def intraday_anomalies(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Flag anomalies in hourly activity against the same hour of the previous seven days."""
    return engagement.intraday_anomalies(*read_logs(spark, source, period), period)


INTRADAY_ANOMALIES_SQL = f"""
WITH hours AS (
    SELECT unnest(range(TIMESTAMP '{COMPLETE_DAYS.first}', TIMESTAMP '{RUN_DATE}', INTERVAL 1 HOUR))
        AS hour_start
), counts AS (
    SELECT hour_start, count(DISTINCT user_id) FILTER (log = 'feed') AS users, {VIEWS} AS views,
           {LIKES} AS likes, count(user_id) FILTER (log = 'messages') AS messages
    FROM hours LEFT JOIN {COMBINED_LOGS} ON date_trunc('hour', time) = hour_start GROUP BY 1
), series AS (
    UNPIVOT counts ON users, views, likes, messages INTO NAME metric VALUE value
)
SELECT s.hour_start, s.metric, s.value, avg(b.value) AS baseline_mean,
       stddev_samp(b.value) AS baseline_sd,
       2 * sum(s.value - b.value) * sum(s.value - b.value)
           > 21 * (7 * sum(b.value * b.value) - sum(b.value) * sum(b.value)) AS is_anomaly
FROM series s JOIN series b
  ON b.metric = s.metric AND hour(b.hour_start) = hour(s.hour_start)
 AND s.hour_start::DATE - b.hour_start::DATE BETWEEN 1 AND 7
WHERE s.hour_start >= DATE '{COMPLETE_DAYS.first + timedelta(7)}' GROUP BY 1, 2, 3
"""
