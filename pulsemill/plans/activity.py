"""The six activity counters, aggregated by user and by dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.functions.slices import ATTRIBUTES
from pulsemill.operators import activity
from pulsemill.periods import Period
from pulsemill.plans.defaults import RUN_DATE
from pulsemill.plans.sql_parts import LIKES, VIEWS, YESTERDAY, unpivot_dimensions_sql
from pulsemill.sources.logs import FEED, MESSAGES, read_logs


def _counter_ctes(
    predicate: str = "time IS NOT NULL", period: str = "time::DATE"
) -> str:
    """Build a ``WITH`` clause of per-user counters over log rows matching ``predicate``."""
    return f"""
WITH feed AS (
    SELECT {period} AS event_date, user_id, {LIKES} AS likes, {VIEWS} AS views, gender, age, os
    FROM feed_actions WHERE {predicate} GROUP BY ALL
), sent AS (
    SELECT {period} AS event_date, user_id, count(*) AS messages_sent,
           count(DISTINCT receiver_id) AS users_sent, gender, age, os
    FROM message_actions WHERE {predicate} AND user_id IS NOT NULL GROUP BY ALL
), received AS (
    SELECT {period} AS event_date, m.receiver_id AS user_id, count(*) AS messages_received,
           count(DISTINCT m.user_id) AS users_received
    FROM message_actions m WHERE {predicate} AND m.receiver_id IS NOT NULL GROUP BY 1, 2
), two_way AS (
    SELECT event_date, user_id, messages_received, messages_sent, users_received, users_sent,
           gender, age, os
    FROM sent JOIN received USING (event_date, user_id)
), per_user AS (
    SELECT coalesce(f.event_date, m.event_date) AS event_date,
           coalesce(f.user_id, m.user_id) AS user_id, coalesce(f.gender, m.gender) AS gender,
           coalesce(f.age, m.age) AS age, coalesce(f.os, m.os) AS os,
           coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages_received, 0) AS messages_received,
           coalesce(messages_sent, 0) AS messages_sent,
           coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
    FROM feed f FULL JOIN two_way m
      ON f.event_date = m.event_date AND f.user_id IS NOT DISTINCT FROM m.user_id
     AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age
     AND f.os IS NOT DISTINCT FROM m.os
)"""


def report_sql(predicate: str = "time IS NOT NULL", period: str = "time::DATE") -> str:
    """Build the activity report query over log rows matching ``predicate``."""
    return f"""{_counter_ctes(predicate, period)}
SELECT event_date, dimension, dimension_value,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_received)::BIGINT AS messages_received,
       sum(messages_sent)::BIGINT AS messages_sent,
       sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
FROM {unpivot_dimensions_sql("per_user")} GROUP BY ALL
"""


def feed_user_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count likes and views by day, user and user attributes."""
    users = activity.aggregate_feed_activity(FEED.read(spark, source))
    return users.select("event_date", "user_id", "likes", "views", *ATTRIBUTES)


FEED_USER_DAILY_SQL = f"{_counter_ctes()} SELECT * FROM feed"


def messages_sent_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count messages and distinct receivers by day, sender and sender attributes."""
    senders = activity.count_sent_messages(
        activity.build_message_edges(MESSAGES.read(spark, source))
    )
    return senders.select(
        "event_date", "user_id", "messages_sent", "users_sent", *ATTRIBUTES
    )


MESSAGES_SENT_DAILY_SQL = f"{_counter_ctes()} SELECT * FROM sent"


def messages_received_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count messages and distinct senders by day and receiver."""
    return activity.count_received_messages(
        activity.build_message_edges(MESSAGES.read(spark, source))
    )


MESSAGES_RECEIVED_DAILY_SQL = f"{_counter_ctes()} SELECT * FROM received"


def message_user_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count daily messages and contacts by direction for users who sent and received that day."""
    return activity.count_two_way_messages(
        activity.build_message_edges(MESSAGES.read(spark, source))
    )


MESSAGE_USER_DAILY_SQL = f"{_counter_ctes()} SELECT * FROM two_way"


def user_activity_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-user rows that the activity report aggregates, for all days."""
    return activity.aggregate_user_activity(*read_logs(spark, source))


USER_ACTIVITY_DAILY_SQL = f"{_counter_ctes()} SELECT * FROM per_user"


def user_activity_complete(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily per-user counters, including users who only send or only receive."""
    return activity.aggregate_complete_user_activity(*read_logs(spark, source))


USER_ACTIVITY_COMPLETE_SQL = f"""
SELECT time::DATE AS event_date, user_id, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (side = 'in') AS messages_received,
       count(*) FILTER (side = 'out') AS messages_sent,
       count(DISTINCT other) FILTER (side = 'in') AS users_received,
       count(DISTINCT other) FILTER (side = 'out') AS users_sent
FROM (
    SELECT time, user_id, action, 'feed' AS side, NULL AS other FROM feed_actions
    UNION ALL SELECT time, user_id, NULL, 'out', receiver_id FROM message_actions
    UNION ALL SELECT time, receiver_id, NULL, 'in', user_id FROM message_actions)
WHERE time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""


def dimension_report(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Compute yesterday's activity report without writing it."""
    logs = read_logs(spark, source, Period.yesterday(run_date))
    return activity.activity_report(*logs, dimensions=dimensions)


DIMENSION_REPORT_SQL = report_sql(YESTERDAY)


def activity_by_gender(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate yesterday's activity counters by gender."""
    return dimension_report(spark, source, run_date, ["gender"])


ACTIVITY_BY_GENDER_SQL = (
    f"SELECT * FROM ({DIMENSION_REPORT_SQL}) WHERE dimension = 'gender'"
)


def activity_by_age(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate yesterday's activity counters by exact age."""
    return dimension_report(spark, source, run_date, ["age"])


ACTIVITY_BY_AGE_SQL = f"SELECT * FROM ({DIMENSION_REPORT_SQL}) WHERE dimension = 'age'"


def activity_by_os(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate yesterday's activity counters by operating system."""
    return dimension_report(spark, source, run_date, ["os"])


ACTIVITY_BY_OS_SQL = f"SELECT * FROM ({DIMENSION_REPORT_SQL}) WHERE dimension = 'os'"


def activity_report_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weekly report from the logs, as daily distinct contacts are not additive."""
    return activity.activity_report(
        *read_logs(spark, source), grain=activity.Grain.WEEK
    )


ACTIVITY_REPORT_WEEKLY_SQL = f"""
SELECT event_date AS week_start, * EXCLUDE (event_date)
FROM ({report_sql(period="date_trunc('week', time)::DATE")})
"""


def message_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the report's daily message totals with the message log."""
    return activity.reconcile_message_counts(MESSAGES.read(spark, source))


MESSAGE_COUNT_RECONCILIATION_SQL = f"""{_counter_ctes()}, judged AS (
    SELECT time::DATE AS day, user_id, receiver_id,
           (SELECT count(*) FROM received r
            WHERE r.event_date = m.time::DATE AND r.user_id = m.user_id) AS sender_rows,
           (SELECT count(*) FROM sent s
            WHERE s.event_date = m.time::DATE AND s.user_id = m.receiver_id) AS receiver_rows
    FROM message_actions m WHERE time IS NOT NULL
), reported AS (
    SELECT event_date AS day, sum(messages_sent) AS all_sent, sum(messages_received) AS all_received
    FROM two_way GROUP BY ALL
)
SELECT day, count(user_id) AS sent, count(user_id) FILTER (sender_rows = 0) AS sent_lost,
       count(receiver_id) AS received,
       count(receiver_id) FILTER (receiver_rows = 0) AS received_lost,
       sum(greatest(receiver_rows - 1, 0))::BIGINT AS received_repeated,
       coalesce(max(all_sent), 0)::BIGINT AS reported_sent,
       coalesce(max(all_received), 0)::BIGINT AS reported_received
FROM judged LEFT JOIN reported USING (day) GROUP BY day
"""
