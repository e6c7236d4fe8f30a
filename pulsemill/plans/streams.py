"""Plans that run each streaming job over a replay of the stored logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.activity_report import report_table
from pulsemill.plans.activity import report_sql
from pulsemill.plans.kpis import FEED_METRICS
from pulsemill.plans.sql_parts import COMBINED_LOGS, LIKES, VIEWS
from pulsemill.plans.users import sessions_sql
from pulsemill.session import new_scratch_path
from pulsemill.sources.logs import FEED, LOGS, MESSAGES, EventLog
from pulsemill.sources.schemas import FEED_EVENT
from pulsemill.streaming import feed, kpis, messenger, unanswered
from pulsemill.streaming.activity_report import start_activity_report
from pulsemill.streaming.replay import StreamJob, replay

_ON_TIME_FILTER = "loaded_at BETWEEN time AND time + INTERVAL 1 HOUR"


def _replay_stream(
    spark: SparkSession, source: str, job: StreamJob, logs: Sequence[EventLog]
) -> str:
    target = new_scratch_path(spark, "stream")
    replay(spark, job, logs, source, target)
    return target


def stream_feed_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily feed metrics from the stream, finalized at the next morning's report time."""
    target = _replay_stream(spark, source, kpis.start_feed_kpis, [FEED])
    return kpis.feed_kpi_table(spark, target).read()


STREAM_FEED_KPIS_SQL = f"""
SELECT time::DATE AS day, {FEED_METRICS} FROM feed_actions
WHERE time <= loaded_at AND loaded_at < time::DATE + INTERVAL 35 HOUR GROUP BY 1
"""


def stream_app_intraday(spark: SparkSession, source: str) -> DataFrame:
    """Compute feed and messenger metrics from both streams in 15-minute windows."""
    target = _replay_stream(spark, source, kpis.start_app_intraday, LOGS)
    return (
        kpis.app_intraday_table(spark, target).read().select(*kpis.APP_INTRADAY_SCHEMA)
    )


STREAM_APP_INTRADAY_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS window_start,
       count(DISTINCT user_id) FILTER (log = 'feed') AS users, {VIEWS} AS views, {LIKES} AS likes,
       likes / nullif(views, 0) AS ctr,
       count(DISTINCT user_id) FILTER (log = 'messages') AS sender_users,
       count(user_id) FILTER (log = 'messages') AS messages
FROM {COMBINED_LOGS} WHERE {_ON_TIME_FILTER} GROUP BY 1
"""


def stream_activity_report(spark: SparkSession, source: str) -> DataFrame:
    """Build the activity report from both streams, including all late-arriving rows."""
    return report_table(
        spark, _replay_stream(spark, source, start_activity_report, LOGS)
    ).read()


STREAM_ACTIVITY_REPORT_SQL = report_sql()


def stream_feed_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the feed stream and return the deduplicated events."""
    target = _replay_stream(spark, source, feed.start_feed_landing, [FEED])
    return feed.get_landing_tables(spark, target).events.read().select(*FEED_EVENT)


STREAM_FEED_DEDUP_SQL = """
SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed_actions
WHERE loaded_at BETWEEN time AND time + INTERVAL 168 HOUR
"""


def stream_feed_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize the feed stream and return all sessions, including those still open."""
    target = _replay_stream(spark, source, feed.start_feed_sessions, [FEED])
    return feed.session_table(spark, target).read().select(*feed.SESSIONS_SCHEMA)


STREAM_FEED_SESSIONS_SQL = f"""
SELECT * EXCLUDE (messages) FROM ({sessions_sql("log = 'feed' AND " + _ON_TIME_FILTER)})
"""


def stream_unanswered_messages(spark: SparkSession, source: str) -> DataFrame:
    """Return streamed messages that had no reply within an hour or are still pending."""
    target = _replay_stream(spark, source, unanswered.start_unanswered, [MESSAGES])
    return (
        unanswered.unanswered_table(spark, target)
        .read()
        .select(*unanswered.UNANSWERED_SCHEMA)
    )


STREAM_UNANSWERED_MESSAGES_SQL = f"""
WITH accepted AS (
    SELECT DISTINCT user_id, receiver_id, time FROM message_actions
    WHERE user_id <> receiver_id AND {_ON_TIME_FILTER}
)
SELECT * FROM accepted m WHERE NOT EXISTS (
    SELECT 1 FROM accepted a WHERE a.user_id = m.receiver_id AND a.receiver_id = m.user_id
    AND a.time > m.time AND a.time <= m.time + INTERVAL 1 HOUR)
"""


def stream_contact_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's lifetime message and distinct contact counts from the stream."""
    target = _replay_stream(spark, source, messenger.start_contact_totals, [MESSAGES])
    return (
        messenger.contact_table(spark, target)
        .read()
        .select(*messenger.CONTACT_TOTALS_SCHEMA)
    )


STREAM_CONTACT_TOTALS_SQL = """
SELECT user_id, count(*) FILTER (NOT sent) AS messages_received,
       count(*) FILTER (sent) AS messages_sent,
       count(DISTINCT other) FILTER (NOT sent) AS users_received,
       count(DISTINCT other) FILTER (sent) AS users_sent
FROM (
    SELECT user_id, receiver_id AS other, true AS sent FROM message_actions
    UNION ALL SELECT receiver_id, user_id, false FROM message_actions)
WHERE user_id IS NOT NULL GROUP BY 1
"""


def stream_message_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Return streaming alerts for senders who message many receivers within ten minutes."""
    target = _replay_stream(spark, source, messenger.start_burst_alerts, [MESSAGES])
    return messenger.burst_table(spark, target).read().select(*messenger.BURSTS_SCHEMA)


STREAM_MESSAGE_BURSTS_SQL = f"""
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(earlier) AS window_start,
       count(DISTINCT receiver_id) AS receivers, count(*) AS messages
FROM (SELECT *, unnest([0, 5]) AS earlier FROM message_actions)
WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND {_ON_TIME_FILTER}
GROUP BY 1, 2 HAVING receivers >= 10
"""
