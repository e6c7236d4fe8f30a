"""Active users, views, likes, messages and their rates, by day, slice and time zone.

Distinct user counts are exact. Rows are pre-aggregated per user in each scan task, so a hot account
contributes one row per task to the shuffle, and no task ever holds all the users of a day.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import (
    SECOND,
    to_local_date,
    time_window_start,
    to_instant,
)
from pulsemill.functions.metrics import (
    FEED_COUNTERS,
    ctr,
    feed_counts,
    feed_rates,
    known,
    messages_per_user,
    total,
    sum_columns,
)
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.operators.events import (
    USAGE_COUNTS,
    union_logs,
    day,
    usage_count_exprs,
    week_start,
)
from pulsemill.session import compute_num_partitions_for_size


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily active users (any action counts), likes, views and CTR per day with data."""
    return (
        feed.filter(known("time"))
        .groupBy(day())
        .agg(F.count_distinct("user_id").alias("dau"), *feed_counts())
        .select("day", "dau", "likes", "views", ctr())
    )


def compute_feed_snapshot(feed: DataFrame) -> DataFrame:
    """Return one day's :func:`compute_feed_kpis` metrics as one row, even for empty input."""
    return feed.agg(
        F.max(F.to_date("time")).alias("day"),
        F.count_distinct("user_id").alias("dau"),
        *feed_counts(),
    ).select("day", "dau", "likes", "views", ctr())


def compute_feed_engagement(feed: DataFrame) -> DataFrame:
    """Compute the daily feed metrics, including likes and views per active user."""
    daily_kpis = compute_feed_kpis(feed).withColumnRenamed("dau", "users")
    return daily_kpis.select("day", "users", "likes", "views", *feed_rates())


def compute_message_kpis(messages: DataFrame) -> DataFrame:
    """Compute distinct senders, message count and messages per sender for each day with data."""
    return (
        messages.filter(known("time"))
        .groupBy(day())
        .agg(
            F.count_distinct("user_id").alias("sender_users"),
            F.count("user_id").alias("messages"),
        )
        .select("*", messages_per_user())
    )


def compute_app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the daily feed and messenger metrics, keeping only days present in both logs."""
    return compute_feed_engagement(feed).join(compute_message_kpis(messages), "day")


def _aggregate_usage(
    feed: DataFrame, messages: DataFrame, *keys: Column | str
) -> DataFrame:
    return (
        union_logs(feed, messages)
        .filter(known("time"))
        .groupBy(*keys)
        .agg(*usage_count_exprs())
    )


def _audience_count_exprs() -> list[Column]:
    """Build aggregates over per-user usage rows. Null user ids contribute only views and likes."""
    has_user_id = known("user_id")
    return [
        F.count_if(has_user_id & (F.col("feed_rows") > 0)).alias("users"),
        F.count_if(has_user_id & (F.col("message_rows") > 0)).alias("sender_users"),
        F.count_if(has_user_id).alias("app_users"),
        total("message_rows", has_user_id).alias("messages"),
        *sum_columns(FEED_COUNTERS),
    ]


def _app_metric_columns() -> list[Column | str]:
    feed_columns = ["users", "likes", "views", *feed_rates()]
    return [*feed_columns, "sender_users", "messages", messages_per_user()]


def app_kpi_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the :func:`compute_app_kpis` metrics plus ``app_users`` for each day in either log."""
    daily_counts = (
        _aggregate_usage(feed, messages, day(), "user_id")
        .groupBy("day")
        .agg(*_audience_count_exprs())
    )
    return daily_counts.select("day", *_app_metric_columns(), "app_users")


def _aggregate_audience_by_group(
    feed: DataFrame,
    messages: DataFrame,
    period_expr: Column,
    groups: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate audience counts over the overlapping groups that ``groups`` generates per row.

    Rows are partitioned by period and user before they are exploded per group, so the shuffle does
    not grow with the number of groups. Each task holds all of its exploded rows, so the partition
    count scales with the size of the logs.
    """
    usage = _aggregate_usage(feed, messages, period_expr, "user_id", *ATTRIBUTES)
    period_col = usage.columns[0]
    row_count = union_logs(feed, messages).count()
    return (
        usage.repartition(
            compute_num_partitions_for_size(usage.sparkSession, row_count),
            period_col,
            "user_id",
        )
        .select(period_col, "user_id", groups, *USAGE_COUNTS)
        .groupBy(period_col, "user_id", *keys)
        .agg(*sum_columns(USAGE_COUNTS))
        .groupBy(period_col, *keys)
        .agg(*_audience_count_exprs())
    )


def kpis_by_slice(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the app metrics per day and slice, using the attributes on each event row."""
    slice_counts = _aggregate_audience_by_group(
        feed, messages, day(), explode_slices(), SLICE_COLUMNS
    )
    return slice_counts.select("day", *SLICE_COLUMNS, *_app_metric_columns())


def weekly_cube(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute weekly distinct users and activity per attribute subset, named in ``grouped_by``."""
    grouping_sets = [
        F.struct(
            F.lit(",".join(subset) or "all").alias("grouped_by"),
            *[
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in ATTRIBUTES
            ],
        )
        for size in range(len(ATTRIBUTES) + 1)
        for subset in combinations(ATTRIBUTES, size)
    ]
    keys = ["grouped_by", *ATTRIBUTES]
    return _aggregate_audience_by_group(
        feed, messages, week_start(), F.inline(F.array(*grouping_sets)), keys
    ).select(
        "week_start",
        *keys,
        F.col("app_users").alias("users"),
        "views",
        "likes",
        "messages",
    )


def compute_feed_kpis_by_time_zone(feed: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute the daily feed metrics by local date in each time zone.

    Rows are pre-aggregated per user and combination of local dates, then exploded per zone.
    """
    local_day_cols = {zone: f"day_{index}" for index, zone in enumerate(zones)}
    zone_days = [
        F.struct(F.lit(zone).alias("time_zone"), F.col(name).alias("day"))
        for zone, name in local_day_cols.items()
    ]
    return (
        feed.withColumn("at", to_instant(time_window_start(SECOND)))
        .groupBy(
            "user_id",
            *[
                to_local_date("at", zone).alias(name)
                for zone, name in local_day_cols.items()
            ],
        )
        .agg(*feed_counts())
        .repartition("user_id")
        .select(F.inline(F.array(*zone_days)), "user_id", *FEED_COUNTERS)
        .groupBy("time_zone", "day")
        .agg(F.count_distinct("user_id").alias("dau"), *sum_columns(FEED_COUNTERS))
        .select("time_zone", "day", "dau", "likes", "views", ctr())
    )


def unpivot_metrics(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows, casting values to double."""
    values = [F.col(name).cast("double").alias(name) for name in metrics]
    return wide_df.unpivot(list(keys), values, "metric", "value")


def compute_period_changes(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week relative changes per metric, with prior values."""
    series = unpivot_metrics(
        compute_feed_kpis(feed), ["day"], ["dau", "views", "likes", "ctr"]
    ).unionByName(
        unpivot_metrics(
            compute_message_kpis(messages), ["day"], ["sender_users", "messages"]
        )
    )
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("day"))
    return series.withColumns(
        {
            "day_before": F.max("value").over(metric_window.rangeBetween(-1, -1)),
            "week_before": F.max("value").over(metric_window.rangeBetween(-7, -7)),
        }
    ).withColumns(
        {
            "day_change": F.try_divide("value", "day_before") - 1,
            "week_change": F.try_divide("value", "week_before") - 1,
        }
    )
