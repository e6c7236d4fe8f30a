"""Click-through rate (CTR) statistics: change decomposition and confidence intervals."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.metrics import (
    FEED_COUNTERS,
    ctr,
    feed_counts,
    is_like,
    is_view,
    known,
    total,
    sum_columns,
)
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.operators.events import day
from pulsemill.session import checkpointed

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def decompose_ctr_change(feed: DataFrame) -> DataFrame:
    """Compute each slice's ``contribution`` to the day-over-day change in CTR.

    ``rate_effect`` is the part due to the slice's own CTR, and ``mix_effect`` the part due to its
    share of the views. A slice without views on one of the two days has only a mix effect.
    """
    attribute_counts = checkpointed(
        feed.where(known("time") & (is_view() | is_like()))
        .groupBy(day(), *ATTRIBUTES)
        .agg(*feed_counts())
        .withColumn("days_later", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("day", F.date_add("day", "days_later"))
    )
    is_current = F.col("days_later") == 0
    is_prev = F.col("days_later") == 1
    daily_totals = (
        attribute_counts.groupBy("day")
        .agg(
            total("views", is_current).alias("all_v1"),
            total("views", is_prev).alias("all_v0"),
        )
        .where((F.col("all_v1") > 0) & (F.col("all_v0") > 0))
    )
    slice_counts = (
        attribute_counts.select("day", "days_later", explode_slices(), *FEED_COUNTERS)
        .groupBy("day", *SLICE_COLUMNS)
        .agg(
            total("views", is_current).alias("v1"),
            total("likes", is_current).alias("l1"),
            total("views", is_prev).alias("v0"),
            total("likes", is_prev).alias("l0"),
        )
    )
    current_share = F.try_divide("v1", "all_v1")
    prev_share = F.try_divide("v0", "all_v0")
    current_rate = F.try_divide("l1", "v1")
    prev_rate = F.try_divide("l0", "v0")
    contribution = F.try_divide("l1", "all_v1") - F.try_divide("l0", "all_v0")
    is_comparable = (F.col("v1") > 0) & (F.col("v0") > 0)
    rate_effect = F.when(is_comparable, current_share * (current_rate - prev_rate))
    mix_effect = F.when(is_comparable, (current_share - prev_share) * prev_rate)
    return slice_counts.join(F.broadcast(daily_totals), "day").select(
        "day",
        *SLICE_COLUMNS,
        contribution.alias("contribution"),
        rate_effect.otherwise(0.0).alias("rate_effect"),
        mix_effect.otherwise(contribution).alias("mix_effect"),
    )


def compute_confidence_intervals(feed: DataFrame) -> DataFrame:
    """Compute the CTR of each slice with a 95% confidence interval using the delta method.

    A user's events are correlated, so the standard error is clustered by user. Users with identical
    counts are grouped first, which reduces each slice to a small histogram.
    """
    histogram = (
        feed.where(known("user_id") & (is_view() | is_like()))
        .groupBy("user_id", *ATTRIBUTES)
        .agg(*feed_counts())
        .repartition("user_id")
        .select("user_id", explode_slices(), *FEED_COUNTERS)
        .groupBy("user_id", *SLICE_COLUMNS)
        .agg(F.sum("views").alias("user_views"), F.sum("likes").alias("user_likes"))
        .groupBy(*SLICE_COLUMNS, "user_views", "user_likes")
        .agg(F.count("*").alias("users"))
    )
    users = F.col("users")
    window = Window.partitionBy(*SLICE_COLUMNS)
    residual = F.col("user_likes") - F.col("ctr") * F.col("user_views")
    slice_stats = (
        histogram.withColumns(
            {
                name: F.sum(users * F.col(f"user_{name}")).over(window)
                for name in FEED_COUNTERS
            }
        )
        .where(F.col("views") > 0)
        .select("*", ctr())
        .groupBy(*SLICE_COLUMNS, "views", "likes", "ctr")
        .agg(
            F.sum(users * residual * residual).alias("squares"),
            F.sum(users).alias("users"),
        )
    )
    std_error = F.sqrt(F.try_divide(users, users - 1) * F.col("squares")) / F.col(
        "views"
    )
    return slice_stats.select(
        *SLICE_COLUMNS,
        "users",
        "views",
        "likes",
        "ctr",
        std_error.alias("std_error"),
        (F.col("ctr") - Z_95 * std_error).alias("ci_low"),
        (F.col("ctr") + Z_95 * std_error).alias("ci_high"),
    )


def compute_bootstrap_interval(
    feed: DataFrame, num_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute daily CTR with a 95% confidence interval from a Poisson bootstrap over users.

    The weights of n users with identical counts sum to one Poisson(n) draw, so the cost scales with
    the number of distinct (views, likes) pairs rather than the number of users. Each pair seeds its
    own random generator, which makes the result independent of partitioning and task retries.
    """
    histogram = (
        feed.where(known("user_id", "time") & (is_view() | is_like()))
        .groupBy(day(), "user_id")
        .agg(*feed_counts())
        .groupBy("day", *FEED_COUNTERS)
        .agg(F.count("*").alias("users"))
        .withColumn(
            "seed",
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "day", *FEED_COUNTERS), 1),
        )
    )
    count_cols = ["users", *FEED_COUNTERS]

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield partial sums per day and resample. Resample 0 is the observed data."""
        for batch in batches:
            for date, day_pdf in batch.groupby("day"):
                sums = np.zeros((num_resamples + 1, len(count_cols)), dtype=np.int64)
                for row in day_pdf.itertuples():
                    weights = np.random.default_rng(row.seed).poisson(
                        row.users, num_resamples
                    )
                    sums += np.outer(
                        np.append(row.users, weights), (1, row.views, row.likes)
                    )
                yield pd.DataFrame(sums, columns=count_cols).assign(
                    day=date, resample=range(len(sums))
                )

    output_schema = "users long, views long, likes long, day date, resample int"
    is_observed = F.col("resample") == 0
    resampled_ctr = F.when(~is_observed, F.col("ctr"))
    return (
        histogram.mapInPandas(resample_batches, output_schema)
        .groupBy("day", "resample")
        .agg(*sum_columns(count_cols))
        .where(F.col("views") > 0)
        .select("*", ctr())
        .groupBy("day")
        .agg(
            F.max(F.when(is_observed, F.col("users"))).alias("users"),
            F.max(F.when(is_observed, F.col("ctr"))).alias("ctr"),
            F.percentile(resampled_ctr, 0.025).alias("ci_low"),
            F.percentile(resampled_ctr, 0.975).alias("ci_high"),
        )
    )
