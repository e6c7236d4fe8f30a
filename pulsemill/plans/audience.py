"""Audience size, segmentation and retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import audience
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS, COMPLETE_WEEKS, RUN_DATE
from pulsemill.plans.sql_parts import (
    IN_COMPLETE_DAYS,
    LIKES,
    USER_EVENTS,
    VIEWS,
    period_filter_sql,
)
from pulsemill.sources.logs import read_logs


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute the app's exact DAU, WAU, MAU and stickiness."""
    return audience.rolling_active_users(*read_logs(spark, source))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (SELECT DISTINCT day, user_id FROM {USER_EVENTS})
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY 1
"""


def product_overlap_daily(spark: SparkSession, source: str) -> DataFrame:
    """Segment daily active users by product usage: feed only, messenger only or both."""
    return audience.compute_product_overlap(*read_logs(spark, source))


PRODUCT_OVERLAP_DAILY_SQL = f"""
WITH labelled AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY day) AS audience,
           CASE WHEN count(DISTINCT log) OVER (PARTITION BY day, user_id) = 2 THEN 'both'
                WHEN log = 'feed' THEN 'feed_only' ELSE 'messenger_only' END AS segment
    FROM {USER_EVENTS}
)
SELECT day, segment, count(DISTINCT user_id) AS users, users / max(audience) AS share,
       {VIEWS} AS views, {LIKES} AS likes, count(*) FILTER (log = 'messages') AS messages
FROM labelled GROUP BY 1, 2
"""


def retention_cohorts(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Compute day-N feed and messenger retention, with cohorts defined by first active day."""
    return audience.retention(*read_logs(spark, source, period), period)


RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT if(log = 'feed', 'feed', 'messenger') AS product, user_id, day,
           min(day) OVER (PARTITION BY log, user_id) AS cohort_day
    FROM {USER_EVENTS} WHERE {IN_COMPLETE_DAYS}
), cohorts AS (
    SELECT product, cohort_day, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY 1, 2
), grid AS (
    SELECT *, unnest(generate_series(0, DATE '{COMPLETE_DAYS.last}' - cohort_day))::INT
        AS day_number
    FROM cohorts
)
SELECT g.product, g.cohort_day, day_number, cohort_users, count(user_id) AS retained_users,
       retained_users / cohort_users AS retention
FROM grid g LEFT JOIN active a
  ON a.product = g.product AND a.cohort_day = g.cohort_day AND a.day = g.cohort_day + day_number
GROUP BY 1, 2, 3, 4
"""


def weekly_audience_flow(
    spark: SparkSession, source: str, period: Period = COMPLETE_WEEKS
) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.compute_weekly_growth_accounting(
        *read_logs(spark, source, period), period
    )


WEEKLY_AUDIENCE_FLOW_SQL = f"""
WITH weeks AS (
    SELECT unnest(generate_series(
        DATE '{COMPLETE_WEEKS.first}', DATE '{COMPLETE_WEEKS.last}', INTERVAL 7 DAY))::DATE
        AS week_start
), states AS (
    SELECT week_start, user_id, bool_or(day >= week_start) AS this_week,
           bool_or(day BETWEEN week_start - 7 AND week_start - 1) AS last_week,
           bool_or(day < week_start) AS earlier
    FROM weeks LEFT JOIN (SELECT * FROM {USER_EVENTS} WHERE {period_filter_sql(COMPLETE_WEEKS)})
      ON day < week_start + 7
    GROUP BY 1, 2
)
SELECT week_start, count(*) FILTER (this_week) AS active_users,
       count(*) FILTER (this_week AND NOT earlier) AS new_users,
       count(*) FILTER (this_week AND last_week) AS retained_users,
       count(*) FILTER (this_week AND earlier AND NOT last_week) AS returned_users,
       count(*) FILTER (last_week AND NOT this_week) AS gone_users
FROM states GROUP BY 1
"""


def activity_streaks(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Compute each user's active day count and their longest and current daily streaks."""
    return audience.compute_streaks(*read_logs(spark, source, period), period)


ACTIVITY_STREAKS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, day FROM {USER_EVENTS} WHERE {IN_COMPLETE_DAYS}
), starts AS (
    SELECT * FROM active EXCEPT SELECT user_id, day + 1 FROM active
), so_far AS (
    SELECT a.user_id, a.day, s.day AS began, a.day - s.day + 1 AS streak
    FROM active a ASOF JOIN starts s ON a.user_id = s.user_id AND a.day >= s.day
)
SELECT user_id, count(*) AS active_days, max(streak) AS longest_streak,
       first(began ORDER BY streak DESC, began) AS longest_start,
       max(if(day = DATE '{COMPLETE_DAYS.last}', streak, 0)) AS current_streak
FROM so_far GROUP BY 1
"""


def power_user_curve(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, lookback_days: int = 28
) -> DataFrame:
    """Aggregate users and their activity by number of active days in the lookback window."""
    return audience.power_user_curve(
        *read_logs(spark, source, Period.before(run_date, lookback_days))
    )


POWER_USER_CURVE_SQL = f"""
SELECT active_days, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (log = 'messages') AS messages
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id) AS active_days
    FROM {USER_EVENTS} WHERE {period_filter_sql(Period.before(RUN_DATE, 28))})
GROUP BY 1
"""


def messenger_adoption_funnel(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Count users who convert from first view to like to sent message within a week."""
    return audience.compute_adoption_funnel(*read_logs(spark, source, period))


MESSENGER_ADOPTION_FUNNEL_SQL = f"""
WITH acts AS (
    SELECT * FROM {USER_EVENTS} WHERE {IN_COMPLETE_DAYS}
), one AS (
    SELECT user_id, min(time) AS viewed_at, viewed_at + INTERVAL 168 HOUR AS deadline
    FROM acts WHERE action = 'view' GROUP BY 1
), two AS (
    SELECT *, (SELECT min(time) FROM acts WHERE acts.user_id = one.user_id AND action = 'like'
               AND time >= viewed_at AND time < deadline) AS liked_at
    FROM one
), three AS (
    SELECT *, EXISTS (SELECT 1 FROM acts WHERE acts.user_id = two.user_id AND log = 'messages'
                      AND time >= liked_at AND time < deadline) AS wrote
    FROM two
)
SELECT viewed_at::DATE AS cohort_day, count(*) AS viewed, count(liked_at) AS liked,
       count(*) FILTER (wrote) AS messaged, messaged / viewed AS conversion
FROM three GROUP BY 1
"""
