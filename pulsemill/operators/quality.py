"""Data quality checks for the event logs and the stored report."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import (
    DAY,
    LOAD_TIME,
    REPORT_TIME,
    interval,
    missed_cutoff,
)
from pulsemill.functions.metrics import (
    COUNTERS,
    FEED_COUNTERS,
    feed_counts,
    is_like,
    is_view,
    known,
    total,
    sum_columns,
)
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS
from pulsemill.operators.events import union_logs, day, deduplicate_events
from pulsemill.periods import REPORT_DAYS, date_literal

VALID_OS_VALUES = ("Android", "iOS")

# The column width that consumers of the report declare for dimension_value.
MAX_VALUE_LENGTH = 50


def _build_common_rules() -> dict[str, Column]:
    return {
        "null_user": ~known("user_id"),
        "null_time": ~known("time"),
        "future_time": F.col("time") > F.col("loaded_at"),
        "null_attribute": ~known(*ATTRIBUTES),
        "unknown_os": ~F.col("os").isin(*VALID_OS_VALUES),
        "long_os": F.length("os") > MAX_VALUE_LENGTH,
    }


def count_rule_failures(events: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that fail each rule, and duplicate events (``repeated``), per load date."""
    load_date = F.to_date("loaded_at").alias("load_date")
    failure_counts = events.groupBy(load_date).agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(is_invalid).alias(rule) for rule, is_invalid in rules.items()],
    )
    deduplicated_counts = (
        deduplicate_events(events)
        .groupBy(load_date)
        .agg(F.count("*").alias("fresh_rows"))
    )
    return (
        failure_counts.join(deduplicated_counts, "load_date", "left")
        .withColumn(
            "repeated", F.col("total_rows") - F.coalesce("fresh_rows", F.lit(0))
        )
        .unpivot(
            ["load_date", "total_rows"], [*rules, "repeated"], "rule", "failed_rows"
        )
    )


def compute_log_quality(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the failures of every validation rule, per log and load date."""
    feed_rules = {
        **_build_common_rules(),
        "unknown_action": ~(known("action") & (is_view() | is_like())),
    }
    message_rules = {**_build_common_rules(), "null_receiver": ~known("receiver_id")}
    failures = union_logs(
        count_rule_failures(feed, feed_rules),
        count_rule_failures(messages, message_rules),
    )
    return failures.select("log", "load_date", "rule", "failed_rows", "total_rows")


def count_late_arrivals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count rows past the report and load cutoffs, and users the report missed, per log and day."""
    counts_by_user = (
        union_logs(feed, messages)
        .filter(known("time"))
        .groupBy("log", F.to_date("time").alias("event_date"), "user_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(missed_cutoff(REPORT_TIME)).alias("after_report"),
            F.count_if(missed_cutoff(LOAD_TIME)).alias("after_load"),
        )
    )
    is_missed_user = known("user_id") & (F.col("after_report") == F.col("rows"))
    return counts_by_user.groupBy("log", "event_date").agg(
        F.sum("rows").alias("total_rows"),
        F.count("user_id").alias("users"),
        F.sum("after_report").alias("rows_after_report"),
        F.sum("after_load").alias("rows_after_load"),
        F.count_if(is_missed_user).alias("users_missed"),
    )


def compute_report_restatements(feed: DataFrame, run_date: date) -> DataFrame:
    """Compute daily feed DAU, views and likes as of each morning report up to ``run_date``.

    Each day appears in eight reports, and late-arriving rows raise its metrics between them. A row
    counts from the first report that runs after it was loaded, and a user from their first such row.
    """
    first_report_date = F.to_date(F.col("loaded_at") + interval(DAY - REPORT_TIME))
    report_offset = F.greatest(
        F.datediff(first_report_date, F.to_date("time")), F.lit(1)
    ).alias("report")
    max_report_offset = F.least(
        F.datediff(date_literal(run_date), "day"), F.lit(REPORT_DAYS)
    )
    is_first_report = F.col("report") == F.min("report").over(
        Window.partitionBy("day", "user_id")
    )
    return (
        feed.filter(known("time"))
        .groupBy(day(), "user_id", report_offset)
        .agg(*feed_counts())
        .filter(F.col("report") <= max_report_offset)
        .withColumn("is_debut", known("user_id") & is_first_report)
        .groupBy("day", "report")
        .agg(F.count_if("is_debut").alias("dau"), *sum_columns(FEED_COUNTERS))
        .withColumn("report", F.explode(F.sequence("report", max_report_offset)))
        .groupBy("day", F.date_add("day", "report").alias("run_date"))
        .agg(*sum_columns(["dau", *FEED_COUNTERS]))
    )


def audit_report(report: DataFrame, feed: DataFrame, last_day: date) -> DataFrame:
    """Return an audit ``status`` for each day from the report's first day to ``last_day``.

    A day is ``missing`` if it has no rows, ``repeated`` if a slice is duplicated, ``unbalanced`` if
    its dimensions sum to different totals, ``stale`` if its view count no longer matches the feed
    log, and otherwise ``ok``.
    """

    def sum_counters(dimension: str) -> Column:
        in_dimension = F.col("dimension") == dimension
        return F.struct(*[total(name, in_dimension).alias(name) for name in COUNTERS])

    report_stats = report.groupBy("event_date").agg(
        F.count("*").alias("stored_rows"),
        (F.count("*") - F.count_distinct(F.struct(*SLICE_COLUMNS))).alias(
            "surplus_rows"
        ),
        sum_counters("gender")["views"].alias("stored_views"),
        (F.size(F.array_distinct(F.array(*map(sum_counters, ATTRIBUTES)))) > 1).alias(
            "unbalanced"
        ),
    )
    log_stats = feed.groupBy(F.to_date("time").alias("event_date")).agg(
        F.count_if(is_view()).alias("log_views")
    )
    date_spine = (
        report.agg(F.min("event_date").alias("first_day"))
        .filter(F.col("first_day") <= date_literal(last_day))
        .select(
            F.explode(F.sequence("first_day", date_literal(last_day))).alias(
                "event_date"
            )
        )
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("surplus_rows") > 0, "repeated")
        .when(F.col("unbalanced"), "unbalanced")
        .when(F.col("log_views") != F.col("stored_views"), "stale")
        .otherwise("ok")
    )
    count_cols = ["stored_rows", "surplus_rows", "stored_views"]
    return (
        date_spine.join(report_stats, "event_date", "left")
        .join(log_stats, "event_date", "left")
        .fillna(0, count_cols)
        .select("event_date", *count_cols, "log_views", status.alias("status"))
    )
