"""Jobs that maintain the lifetime profile table (one row per user), incrementally by load date.

The last applied load date is stored as a watermark and committed atomically with the rows, so each
date is applied exactly once, even if a run is interrupted.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.operators.events import get_user_events
from pulsemill.operators.users import build_daily_profiles, merge_profiles
from pulsemill.periods import Period, date_literal
from pulsemill.session import cached
from pulsemill.sources.logs import LOGS
from pulsemill.sources.tables import Table, collect_distinct_values

PROFILE_SCHEMA = {
    "user_id": "bigint",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "active_days": "bigint",
    "views": "bigint",
    "likes": "bigint",
    "messages_sent": "bigint",
}


def profile_table(
    spark: SparkSession, target: str, buckets: int | None = None
) -> Table:
    """Return the profile table at ``target``, which includes each user's list of active days."""
    return Table.of_users(
        spark, target, {**PROFILE_SCHEMA, "days_seen": "array<date>"}, buckets
    )


def build_profiles(
    spark: SparkSession,
    through: date,
    source: str,
    target: str,
    buckets: int | None = None,
) -> Table:
    """Rebuild the profile table from all events loaded on or before ``through``."""
    events_df = _read_loaded_events(spark, source, Period(date.min, through))
    table = profile_table(spark, target, buckets)
    table.overwrite(
        _build_profiles(table, build_daily_profiles(events_df)), through.isoformat()
    )
    return table


def update_profiles(
    spark: SparkSession, through: date, source: str, target: str
) -> Table:
    """Merge each pending load date up to ``through`` into the profile table, oldest first.

    Applied dates are never reread, so ``through`` must be a completed day.
    """
    table = profile_table(spark, target)
    watermark = table.progress()
    start_date = date.fromisoformat(watermark) + timedelta(1) if watermark else date.min
    if start_date > through:
        return table
    events_df = _read_loaded_events(spark, source, Period(start_date, through))
    group_keys = [F.to_date("loaded_at").alias("load_date"), table.user_bucket()]
    with cached(build_daily_profiles(events_df, group_keys)) as pending_df:
        for load_date in sorted(collect_distinct_values(pending_df, "load_date")):
            updates_df = pending_df.filter(
                F.col("load_date") == date_literal(load_date)
            )
            buckets = collect_distinct_values(updates_df, "bucket")
            partial_profiles_df = table.read(buckets).unionByName(
                updates_df, allowMissingColumns=True
            )
            table.replace(
                _build_profiles(table, partial_profiles_df),
                buckets,
                load_date.isoformat(),
            )
    return table


def _read_loaded_events(spark: SparkSession, source: str, period: Period) -> DataFrame:
    return get_user_events(*[log.read_loads(spark, source, period) for log in LOGS])


def _build_profiles(table: Table, partial_profiles_df: DataFrame) -> DataFrame:
    return merge_profiles(partial_profiles_df).select("*", table.user_bucket())
