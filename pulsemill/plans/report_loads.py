"""Plans that run the activity report maintenance jobs, each against its own scratch table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.functions.metrics import COUNTERS
from pulsemill.jobs import activity_report as jobs
from pulsemill.operators.activity import diff_reports
from pulsemill.periods import Period
from pulsemill.plans.activity import report_sql
from pulsemill.plans.defaults import COMPLETE_DAYS, REPORT_WINDOW, RUN_DATE
from pulsemill.plans.quality import REPORT_HISTORY_AUDIT_SQL
from pulsemill.plans.sql_parts import (
    BEFORE_RUN_DATE,
    COMBINED_LOGS,
    IN_COMPLETE_DAYS,
    IN_REPORT_WINDOW,
    YESTERDAY,
    period_filter_sql,
)
from pulsemill.session import new_scratch_path
from pulsemill.sources.catalog import run_sql


def _new_report_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "activity-report")


def _copy_report_history(spark: SparkSession, source: str) -> str:
    return jobs.import_history(spark, source, _new_report_path(spark)).path


def daily_activity_etl(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the first nightly load into a new report table."""
    return jobs.load_yesterday(spark, run_date, source, _new_report_path(spark)).read()


DAILY_ACTIVITY_ETL_SQL = report_sql(YESTERDAY)


def create_report_table(spark: SparkSession, source: str) -> DataFrame:
    """Create a report table with the declared schema and import the report history."""
    return jobs.import_history(spark, source, _new_report_path(spark)).read()


CREATE_REPORT_TABLE_SQL = "SELECT * FROM report_history"


def append_report(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append one nightly load to a copy of the report history."""
    return jobs.load_yesterday(
        spark, run_date, source, _copy_report_history(spark, source)
    ).read()


APPEND_REPORT_SQL = f"SELECT * FROM report_history UNION ALL ({DAILY_ACTIVITY_ETL_SQL})"


def activity_report_backfill(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill a new report table with every day in the logs before ``run_date``."""
    return jobs.replace_days(
        spark, Period.all_before(run_date), source, _new_report_path(spark)
    ).read()


ACTIVITY_REPORT_BACKFILL_SQL = report_sql(BEFORE_RUN_DATE)


def activity_report_catch_up(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the missing days to a copy of the report history."""
    return jobs.catch_up(
        spark, run_date, source, _copy_report_history(spark, source)
    ).read()


ACTIVITY_REPORT_CATCH_UP_SQL = f"""
SELECT * FROM report_history
UNION ALL
SELECT * FROM ({ACTIVITY_REPORT_BACKFILL_SQL})
WHERE event_date NOT IN (SELECT event_date FROM report_history)
"""


def activity_report_replace_days(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Recompute and overwrite the days of ``period`` in a copy of the report history."""
    return jobs.replace_days(
        spark, period, source, _copy_report_history(spark, source)
    ).read()


ACTIVITY_REPORT_REPLACE_DAYS_SQL = f"""
SELECT * FROM report_history WHERE NOT {period_filter_sql(REPORT_WINDOW, "event_date")}
UNION ALL ({report_sql(IN_REPORT_WINDOW)})
"""


def activity_report_late_upsert(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the report from on-time rows, upsert late arrivals and label each row's change type."""
    target = _new_report_path(spark)
    history_period = Period.all_before(run_date)
    on_time_df = jobs.replace_days(
        spark, history_period, source, target, on_time_only=True
    ).read()
    return diff_reports(
        on_time_df, jobs.correct_late_days(spark, history_period, source, target).read()
    )


def report_diff_sql(before_sql: str, after_sql: str) -> str:
    """Build a query that labels each row of ``after_sql`` as inserted, updated or unchanged."""
    return f"""
SELECT later.*,
       CASE WHEN earlier.event_date IS NULL THEN 'inserted'
            WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
FROM ({after_sql}) later LEFT JOIN ({before_sql}) earlier
  ON earlier.event_date = later.event_date AND earlier.dimension = later.dimension
 AND earlier.dimension_value IS NOT DISTINCT FROM later.dimension_value
"""


ACTIVITY_REPORT_LATE_UPSERT_SQL = report_diff_sql(
    report_sql(f"{BEFORE_RUN_DATE} AND loaded_at < time::DATE + INTERVAL 47 HOUR"),
    ACTIVITY_REPORT_BACKFILL_SQL,
)

_MONTHLY_TOTALS = ", ".join(
    f"CAST(coalesce(sum({name}), 0) AS BIGINT) AS {name}" for name in COUNTERS
)

MONTHLY_TOTALS_QUERY = f"""
SELECT trunc(event_date, 'month') AS month_start, dimension, dimension_value,
       count(*) AS stored_rows, count(DISTINCT event_date) AS days, {_MONTHLY_TOTALS}
FROM IDENTIFIER(:db || '.{jobs.REPORT_NAME}')
GROUP BY ALL
"""


def report_table_sql(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    database: str = "pulsemill",
) -> DataFrame:
    """Publish the report to the catalog, reload the last two days twice and query monthly totals."""
    target = jobs.publish_report(
        spark, _copy_report_history(spark, source), database
    ).path
    for _ in range(2):
        jobs.replace_days(spark, Period.before(run_date, 2), source, target)
    return run_sql(spark, MONTHLY_TOTALS_QUERY, database)


REPORT_TABLE_SQL_SQL = f"""
SELECT date_trunc('month', event_date)::DATE AS month_start, dimension, dimension_value,
       count(*) AS stored_rows, count(DISTINCT event_date) AS days, {_MONTHLY_TOTALS}
FROM (
    SELECT * FROM report_history WHERE NOT {period_filter_sql(Period.before(RUN_DATE, 2), "event_date")}
    UNION ALL ({report_sql(period_filter_sql(Period.before(RUN_DATE, 2)))}))
GROUP BY 1, 2, 3
"""


def report_history_repair(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Reload invalid days in a copy of the report history, falling back to deduplication."""
    return jobs.repair(
        spark, period, source, _copy_report_history(spark, source)
    ).read()


REPORT_HISTORY_REPAIR_SQL = f"""
WITH faulty AS (
    SELECT event_date FROM ({REPORT_HISTORY_AUDIT_SQL}) WHERE status <> 'ok'
), reloaded AS (
    SELECT * FROM faulty INTERSECT SELECT time::DATE FROM {COMBINED_LOGS} WHERE {IN_COMPLETE_DAYS}
)
SELECT * FROM report_history ANTI JOIN faulty USING (event_date)
UNION ALL
SELECT DISTINCT * FROM report_history
SEMI JOIN faulty USING (event_date) ANTI JOIN reloaded USING (event_date)
UNION ALL
SELECT * FROM ({ACTIVITY_REPORT_BACKFILL_SQL}) SEMI JOIN reloaded USING (event_date)
"""
