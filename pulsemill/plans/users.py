"""Plans for user profiles, attribute history and sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.logs import sample_panel
from pulsemill.jobs.profiles import PROFILE_SCHEMA, build_profiles, update_profiles
from pulsemill.operators.events import union_logs, usage_count_exprs
from pulsemill.operators.sessions import (
    build_app_sessions,
    compute_peak_concurrency,
    compute_session_kpis,
)
from pulsemill.operators.users import build_attribute_history
from pulsemill.plans.defaults import RUN_DATE
from pulsemill.plans.sql_parts import LIKES, USER_EVENTS, VIEWS
from pulsemill.session import new_scratch_path
from pulsemill.sources.logs import read_logs


def user_profile_upsert(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build lifetime user profiles three days before ``run_date``, then apply daily upserts."""
    target = new_scratch_path(spark, "profiles")
    build_profiles(spark, run_date - timedelta(3), source, target)
    # The source logs are static, so every load date is complete.
    return (
        update_profiles(spark, date.max, source, target).read().select(*PROFILE_SCHEMA)
    )


USER_PROFILE_UPSERT_SQL = f"""
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT day) AS active_days, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (log = 'messages') AS messages_sent
FROM {USER_EVENTS} GROUP BY 1
"""


def user_attribute_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's gender, age and OS, with validity dates."""
    return build_attribute_history(*read_logs(spark, source))


LATEST_FIRST = (
    "time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST"
)

USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH states AS (
    SELECT user_id, day, gender, age, os FROM {USER_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY {LATEST_FIRST}) = 1
), changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY user_id ORDER BY day)
    QUALIFY lag(day) OVER w IS NULL OR lag(gender) OVER w IS DISTINCT FROM gender
         OR lag(age) OVER w IS DISTINCT FROM age OR lag(os) OVER w IS DISTINCT FROM os
)
SELECT user_id, (row_number() OVER w)::INT AS version, gender, age, os, day AS valid_from,
       lead(day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY day)
"""


def user_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's feed actions and sent messages, splitting on gaps over 30 minutes."""
    return build_app_sessions(*read_logs(spark, source))


def sessions_sql(predicate: str = "true") -> str:
    """Build a query that sessionizes the user events matching ``predicate``."""
    return f"""
WITH paused AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE
        AS after_pause
    FROM {USER_EVENTS} WHERE {predicate}
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY time) AS pauses
    FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       {VIEWS} AS views, {LIKES} AS likes, count(*) FILTER (log = 'messages') AS messages
FROM numbered GROUP BY user_id, pauses
"""


USER_SESSIONS_SQL = sessions_sql()


def session_kpis_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily session frequency and duration metrics."""
    return compute_session_kpis(user_sessions(spark, source))


SESSION_KPIS_DAILY_SQL = f"""
SELECT session_start::DATE AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sessions / users AS sessions_per_user, sum(span) / users AS seconds_per_user,
       list(span ORDER BY span)[(sessions * 50 + 99) // 100] AS p50_seconds,
       list(span ORDER BY span)[(sessions * 90 + 99) // 100] AS p90_seconds
FROM (
    SELECT *, (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS span
    FROM ({USER_SESSIONS_SQL}))
GROUP BY 1
"""


def peak_concurrency_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily peak concurrent users for server capacity planning."""
    return compute_peak_concurrency(user_sessions(spark, source))


PEAK_CONCURRENCY_DAILY_SQL = f"""
WITH online AS (
    SELECT user_id, unnest(generate_series(
        date_trunc('minute', session_start), session_end, INTERVAL 1 MINUTE)) AS peak_minute
    FROM ({USER_SESSIONS_SQL})
)
SELECT peak_minute::DATE AS day, count(DISTINCT user_id) AS peak_users, peak_minute
FROM online GROUP BY peak_minute
QUALIFY row_number() OVER (PARTITION BY day ORDER BY peak_users DESC, peak_minute) = 1
"""


def user_panel_sample(
    spark: SparkSession, source: str, fraction: float = 0.1
) -> DataFrame:
    """Sample a deterministic user panel and count each user's stored rows from each log."""
    target = new_scratch_path(spark, "panel")
    sample_panel(spark, source, target, fraction)
    user_counts_df = (
        union_logs(*read_logs(spark, target))
        .groupBy("user_id")
        .agg(*usage_count_exprs())
    )
    return user_counts_df.select("user_id", "feed_rows", "message_rows")
