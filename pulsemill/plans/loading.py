"""Event loading: schema-validated scans, export ingestion, merging and compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.jobs import ingest
from pulsemill.jobs.logs import compact_logs
from pulsemill.operators.events import union_logs
from pulsemill.periods import Period
from pulsemill.plans.defaults import RUN_DATE
from pulsemill.plans.sql_parts import COMBINED_LOGS, IN_REPORT_WINDOW, YESTERDAY
from pulsemill.session import new_scratch_path
from pulsemill.sources.logs import FEED, MESSAGES, read_logs, with_event_date
from pulsemill.sources.schemas import FEED_EVENT, MESSAGE_EVENT, Schema

_EVENT_COLUMNS = ("log", *{**FEED.schema, **MESSAGES.schema})


def scan_feed_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the feed log and validate it against its declared schema."""
    return FEED.read(spark, source)


SCAN_FEED_ACTIONS_SQL = "SELECT * FROM feed_actions"


def scan_message_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the message log and validate it against its declared schema."""
    return MESSAGES.read(spark, source)


SCAN_MESSAGE_ACTIONS_SQL = "SELECT * FROM message_actions"


def filter_previous_day(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return rows from both logs for the day before ``run_date``, labelled by ``log``."""
    return union_logs(*read_logs(spark, source, Period.yesterday(run_date))).select(
        *_EVENT_COLUMNS
    )


FILTER_PREVIOUS_DAY_SQL = (
    f"SELECT {', '.join(_EVENT_COLUMNS)} FROM {COMBINED_LOGS} WHERE {YESTERDAY}"
)


def filter_trailing_days(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return rows from both logs in the report window for ``run_date``, labelled by ``log``."""
    logs = read_logs(spark, source, Period.report_window(run_date))
    return union_logs(*logs).select(*_EVENT_COLUMNS)


FILTER_TRAILING_DAYS_SQL = f"""
SELECT {", ".join(_EVENT_COLUMNS)} FROM {COMBINED_LOGS} WHERE {IN_REPORT_WINDOW}
"""


def _validation_sql(fields_sql: str, schema: Schema) -> str:
    """Build a query that returns each line's validation status and its fields cast to ``schema``.

    ``fields_sql`` must select ``line_id``, ``whole`` (whether the line is well-formed) and the
    fields as text.
    """
    invalid_int_predicate = " OR ".join(
        f"{name} IS NOT NULL AND NOT (regexp_full_match({name}, '-?[0-9]+') "
        f"AND try_cast({name} AS {data_type}) IS NOT NULL)"
        for name, data_type in schema.items()
        if data_type in ("int", "bigint")
    )
    cast_exprs = ", ".join(
        f"try_cast(if(status = 'ok', {name}, NULL) AS {data_type.removesuffix('_ntz')}) AS {name}"
        for name, data_type in schema.items()
    )
    return f"""
SELECT line_id, status, {cast_exprs}
FROM (
    SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS moment, CASE
        WHEN NOT whole THEN 'malformed'
        WHEN {invalid_int_predicate} OR year(moment) < 1 THEN 'bad_value'
        WHEN time IS DISTINCT FROM strftime(moment, '%Y-%m-%d %H:%M:%S') THEN 'bad_value'
        WHEN time IS NULL THEN 'no_time' ELSE 'ok' END AS status
    FROM ({fields_sql}))
"""


def feed_export_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the feed export and return each line's status, with parsed fields if valid."""
    target = new_scratch_path(spark, "feed-export")
    return ingest.ingest_feed_export(
        spark, f"{source}/feed_export.parquet", target
    ).read()


_FEED_FIELDS = r"""
SELECT line_id, len(f) = 7 AS whole, f[1] AS user_id, f[2] AS post_id, f[3] AS time,
       f[4] AS action, f[5] AS gender, f[6] AS age, f[7] AS os
FROM (SELECT line_id, [nullif(x, '\N') FOR x IN string_split(line, chr(9))] AS f FROM feed_export)
"""

FEED_EXPORT_INGEST_SQL = _validation_sql(_FEED_FIELDS, FEED_EVENT)


def message_export_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the message export and return each line's status, with parsed fields if valid."""
    target = new_scratch_path(spark, "message-export")
    return ingest.ingest_message_export(
        spark, f"{source}/message_export.parquet", target
    ).read()


_MESSAGE_FIELDS = """
SELECT line_id, json_type(j) = 'OBJECT' AS whole, j ->> 'user_id' AS user_id,
       j ->> 'reciever_id' AS receiver_id, j ->> 'time' AS time, j ->> 'gender' AS gender,
       j ->> 'age' AS age, j ->> 'os' AS os
FROM (SELECT line_id, if(json_valid(line), line, 'null') AS j FROM message_export)
"""

MESSAGE_EXPORT_INGEST_SQL = _validation_sql(_MESSAGE_FIELDS, MESSAGE_EVENT)


def _union_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("after", F.lit(False)).union(
        after.withColumn("after", F.lit(True))
    )


def feed_export_merge(spark: SparkSession, source: str) -> DataFrame:
    """Merge the feed export into a copy of the feed log and count daily rows before and after."""
    target = new_scratch_path(spark, "feed-events")
    copied = ingest.copy_feed_events(spark, source, target).read()
    merged = ingest.merge_feed_export(
        spark, f"{source}/feed_export.parquet", target
    ).read()
    rows_before = F.count_if(~F.col("after"))
    rows_after = F.count_if("after")
    return (
        _union_before_and_after(copied, merged)
        .groupBy("event_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_inserted"),
            rows_after.alias("rows_after"),
        )
    )


FEED_EXPORT_MERGE_SQL = f"""
WITH inserted AS (
    SELECT * EXCLUDE (line_id, status) FROM ({FEED_EXPORT_INGEST_SQL}) WHERE status = 'ok'
    EXCEPT SELECT * EXCLUDE (loaded_at) FROM feed_actions
)
SELECT time::DATE AS event_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after
FROM (SELECT time, false AS is_new FROM feed_actions UNION ALL SELECT time, true FROM inserted)
GROUP BY 1
"""


def action_log_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per log and day before and after compaction, with the latest retained load time."""
    target = new_scratch_path(spark, "compacted-logs")
    compact_logs(spark, source, target)
    raw = union_logs(*read_logs(spark, source))
    compacted = union_logs(*read_logs(spark, target))
    return (
        with_event_date(_union_before_and_after(raw, compacted))
        .groupBy("log", "event_date")
        .agg(
            F.count_if(~F.col("after")).alias("rows_in"),
            F.count_if("after").alias("rows_kept"),
            F.max(F.when(F.col("after"), F.col("loaded_at"))).alias("last_loaded_at"),
        )
    )


ACTION_LOG_COMPACTION_SQL = f"""
SELECT log, time::DATE AS event_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept,
       max(first_loaded_at) AS last_loaded_at
FROM (
    SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_loaded_at
    FROM {COMBINED_LOGS} GROUP BY ALL)
GROUP BY 1, 2
"""
