"""Messenger conversation metrics."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import conversations
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS
from pulsemill.plans.sql_parts import IN_COMPLETE_DAYS, USER_EVENTS
from pulsemill.plans.users import LATEST_FIRST
from pulsemill.sources.logs import MESSAGES, read_logs


def conversation_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute message counts per direction, lifetime and reciprocity for each user pair."""
    return conversations.conversation_pairs(MESSAGES.read(spark, source))


CONVERSATION_PAIRS_SQL = """
SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
       count(*) FILTER (user_id < receiver_id) AS messages_ab,
       count(*) FILTER (user_id > receiver_id) AS messages_ba,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT time::DATE) AS active_days,
       count(DISTINCT user_id) = 2 AS is_mutual
FROM message_actions WHERE user_id <> receiver_id AND time IS NOT NULL GROUP BY 1, 2
"""


def new_contacts_daily(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Count new conversations per day and how many received a reply within a week."""
    return conversations.count_new_contacts(
        MESSAGES.read(spark, source, period), period
    )


NEW_CONTACTS_DAILY_SQL = f"""
WITH sent AS (
    SELECT * FROM message_actions WHERE user_id <> receiver_id AND {IN_COMPLETE_DAYS}
), openers AS (
    SELECT * FROM sent QUALIFY row_number() OVER (
        PARTITION BY least(user_id, receiver_id), greatest(user_id, receiver_id) ORDER BY time) = 1
), outcomes AS (
    SELECT time::DATE AS day, day + 7 <= DATE '{COMPLETE_DAYS.last}' AS is_final, EXISTS (
        SELECT 1 FROM sent a WHERE a.user_id = o.receiver_id
        AND a.receiver_id = o.user_id AND a.time <= o.time + INTERVAL 7 DAY) AS was_answered
    FROM openers o
)
SELECT day, count(*) AS opened, count(*) FILTER (was_answered) AS answered,
       if(is_final, answered / opened, NULL) AS answer_rate, is_final
FROM outcomes GROUP BY day, is_final
"""


def reply_times_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily reply counts with the median and 90th percentile reply time."""
    return conversations.compute_reply_times(MESSAGES.read(spark, source))


REPLY_TIMES_DAILY_SQL = """
WITH turns AS (
    SELECT DISTINCT user_id, receiver_id, time
    FROM message_actions WHERE user_id <> receiver_id AND time IS NOT NULL
), answers AS (
    SELECT time::DATE AS day, user_id, epoch_us(time) - epoch_us(lag(time) OVER w) AS micros
    FROM turns WINDOW w AS (
        PARTITION BY least(user_id, receiver_id), greatest(user_id, receiver_id)
        ORDER BY time, user_id)
    QUALIFY lag(user_id) OVER w <> user_id AND micros <= 86400000000
), days AS (
    SELECT day, count(*) AS replies, count(DISTINCT user_id) AS repliers,
           list(micros // 1000000 ORDER BY micros) AS delays
    FROM answers GROUP BY 1
)
SELECT day, replies, repliers, delays[(replies * 50 + 99) // 100] AS p50_seconds,
       delays[(replies * 90 + 99) // 100] AS p90_seconds
FROM days
"""


def message_flow_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate message flow by gender, age and OS, using receiver attributes as of send time."""
    return conversations.compute_message_flow(*read_logs(spark, source))


MESSAGE_FLOW_BY_DIMENSION_SQL = f"""
WITH sightings AS (
    SELECT * FROM {USER_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY {LATEST_FIRST}) = 1
), flows AS (
    SELECT m.user_id, unnest(['gender', 'age', 'os']) AS dimension,
           unnest([m.gender::VARCHAR, m.age::VARCHAR, m.os]) AS sender_value,
           unnest([s.gender::VARCHAR, s.age::VARCHAR, s.os]) AS receiver_value
    FROM message_actions m
    ASOF LEFT JOIN sightings s ON s.user_id = m.receiver_id AND m.time >= s.time
    WHERE m.user_id IS NOT NULL AND m.receiver_id IS NOT NULL AND m.time IS NOT NULL
)
SELECT dimension, sender_value, receiver_value, count(*) AS messages,
       count(DISTINCT user_id) AS senders
FROM flows GROUP BY ALL
"""
