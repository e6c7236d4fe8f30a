"""A/B test analysis: group membership and comparisons against the control group."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.clock import interval, start_of_day
from pulsemill.functions.metrics import ctr, feed_counts, known, total, sum_columns
from pulsemill.functions.stats import two_sided_p_value
from pulsemill.operators.joins import lookup_join
from pulsemill.periods import Period, date_literal
from pulsemill.session import checkpointed

CONTROL_GROUP = "control"
SCORECARD_METRICS = ("views", "likes", "messages_sent", "users_sent")
BASELINE_WINDOW = timedelta(days=14)

_GROUP_KEYS = ["experiment", "group_name"]
_MEMBER_KEYS = [*_GROUP_KEYS, "user_id"]


def get_experiment_members(assignments: DataFrame, cutoff: date) -> DataFrame:
    """Return group members who ``joined`` before ``cutoff``.

    Users assigned to multiple groups of an experiment are excluded from that experiment.
    """
    return checkpointed(
        assignments.filter(known(*_MEMBER_KEYS, "assigned_at"))
        .groupBy(*_MEMBER_KEYS)
        .agg(F.min("assigned_at").alias("joined"))
        .withColumn(
            "groups", F.count("*").over(Window.partitionBy("experiment", "user_id"))
        )
        .filter(
            (F.col("groups") == 1)
            & (F.col("joined") < start_of_day(date_literal(cutoff)))
        )
        .drop("groups")
    )


def _join_member_events(
    events: DataFrame, members: DataFrame, cutoff: date
) -> DataFrame:
    """Join events before ``cutoff`` to ``members``, producing one row per event and experiment."""
    membership = F.struct(*_GROUP_KEYS, "joined")
    memberships = members.groupBy("user_id").agg(
        F.collect_list(membership).alias("seats")
    )
    events = events.filter(known("user_id") & Period.all_before(cutoff).covers())
    return lookup_join(events, memberships, "user_id").select(
        *events.columns, F.inline("seats")
    )


def _control_group_value(column: str) -> Column:
    """Return the control group's value of ``column``, or null on the control group's own row."""
    is_control = F.col("group_name") == CONTROL_GROUP
    metric_window = Window.partitionBy("experiment", "metric")
    return F.when(
        ~is_control, F.max(F.when(is_control, F.col(column))).over(metric_window)
    )


def _with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join group-level aggregates to each row. Groups are far too large for a window function."""
    df = checkpointed(df).withColumn("key", F.struct(*keys))
    return lookup_join(df, checkpointed(df.groupBy("key").agg(*agg_exprs)), "key")


def run_ctr_z_test(assignments: DataFrame, feed: DataFrame, cutoff: date) -> DataFrame:
    """Compute each group's post-assignment CTR and run a z-test against the control group.

    A user's views are not independent, so the standard error uses the delta method for a ratio of
    sums over users. Members with no views are excluded.
    """
    viewers = (
        _join_member_events(feed, get_experiment_members(assignments, cutoff), cutoff)
        .filter(F.col("time") >= F.col("joined"))
        .groupBy(*_MEMBER_KEYS)
        .agg(*feed_counts())
        .filter(F.col("views") > 0)
    )
    group_totals = [
        F.sum(name).cast("double").alias(f"all_{name}") for name in ("views", "likes")
    ]
    # Cross-multiply so that the residual is exactly zero when a user's CTR equals the group's.
    residual = F.col("likes") * F.col("all_views") - F.col("views") * F.col("all_likes")
    user_count = F.count("*")
    std_error = F.col("std_error")
    scaled_error = F.sqrt(F.try_divide(user_count, user_count - 1) * F.sum(residual**2))
    return (
        _with_group_aggregates(viewers, _GROUP_KEYS, *group_totals)
        .groupBy(*_GROUP_KEYS, F.lit("ctr").alias("metric"))
        .agg(
            user_count.alias("users"),
            *sum_columns(["views", "likes"]),
            scaled_error.alias("spread"),
        )
        .select("*", ctr(), (F.col("spread") / F.col("views") ** 2).alias("std_error"))
        .withColumn("ctr_diff", F.col("ctr") - _control_group_value("ctr"))
        .withColumn(
            "z_score",
            F.try_divide(
                "ctr_diff", F.hypot(std_error, _control_group_value("std_error"))
            ),
        )
        .withColumn("p_value", two_sided_p_value(F.col("z_score")))
        .drop("metric", "spread")
    )


def build_scorecard(
    assignments: DataFrame, feed: DataFrame, messages: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each group's per-member mean and ``effect`` for views, likes, messages and contacts.

    Most of the variance between users predates the experiment. Adjusting for their activity in the
    two weeks before assignment (CUPED; Deng, Xu, Kohavi and Walker, 2013) reduces standard errors.
    """
    members = get_experiment_members(assignments, cutoff)

    def aggregate_pre_post(events: DataFrame, *agg_exprs: Column) -> DataFrame:
        return (
            _join_member_events(events, members, cutoff)
            .filter(F.col("time") >= F.col("joined") - interval(BASELINE_WINDOW))
            .groupBy(*_MEMBER_KEYS, (F.col("time") >= F.col("joined")).alias("after"))
            .agg(*agg_exprs)
        )

    message_aggs = [
        F.count("*").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    ]
    is_post_assignment = F.col("after")
    x = F.col("x")
    y = F.col("y")
    outcomes = [
        F.struct(
            F.lit(metric).alias("metric"),
            total(metric, ~is_post_assignment).alias("x"),
            total(metric, is_post_assignment).alias("y"),
        )
        for metric in SCORECARD_METRICS
    ]
    member_metrics = (
        members.unionByName(
            aggregate_pre_post(feed, *feed_counts()), allowMissingColumns=True
        )
        .unionByName(
            aggregate_pre_post(messages, *message_aggs), allowMissingColumns=True
        )
        .groupBy(*_MEMBER_KEYS)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*_GROUP_KEYS, F.inline("outcomes"))
    )
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0).alias("slope")
    adjusted_y = y - F.col("slope") * (x - F.col("usual"))
    return (
        _with_group_aggregates(
            member_metrics, ["experiment", "metric"], slope, F.avg(x).alias("usual")
        )
        .groupBy(*_GROUP_KEYS, "metric")
        .agg(
            F.count("*").alias("users"),
            F.avg(y).alias("mean_value"),
            F.avg(adjusted_y).alias("adjusted_mean"),
            (F.stddev_samp(adjusted_y) / F.sqrt(F.count("*"))).alias("std_error"),
        )
        .withColumn(
            "effect", F.col("adjusted_mean") - _control_group_value("adjusted_mean")
        )
    )
