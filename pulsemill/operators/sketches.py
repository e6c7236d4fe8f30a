"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling ids."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.clock import seconds_between
from pulsemill.functions.metrics import known, sum_columns
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.operators.audience import ACTIVE_WINDOWS
from pulsemill.operators.events import union_logs, day, get_user_events, week_start

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB, with about 0.8% relative error.
HLL_LG_CONFIG_K = 14

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# Every scan task contributes to the same few frequent-items sketches, so use tree aggregation.
SKETCHES_PER_MERGE = 1000


def _build_hll_sketch(value: Column | str) -> Column:
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)


def _estimate_union_cardinality(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def build_daily_user_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active ``users`` per log and day."""
    return (
        get_user_events(feed, messages)
        .groupBy("log", day())
        .agg(_build_hll_sketch("user_id").alias("users"))
    )


def estimate_rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for each product and the whole app, using only daily sketches."""
    product = F.when(F.col("log") == "feed", "feed").otherwise("messenger")
    day_offsets = F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOWS.values()) - 1))
    day_offset = F.col("age")
    return (
        sketches.withColumn("product", F.explode(F.array(product, F.lit("app"))))
        .withColumn("age", F.explode(day_offsets))
        .groupBy("product", F.date_add("day", day_offset).alias("day"))
        .agg(
            F.bool_or(day_offset == 0).alias("has_rows"),
            *[
                _estimate_union_cardinality(
                    F.when(day_offset < window_days, F.col("users"))
                ).alias(name)
                for name, window_days in ACTIVE_WINDOWS.items()
            ],
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def estimate_slice_reach(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct senders, receivers and pairs, per week and slice."""
    sketch_inputs = {
        "senders": F.col("user_id"),
        "receivers": F.col("receiver_id"),
        "pairs": F.xxhash64("user_id", "receiver_id"),
    }
    return (
        messages.filter(known("user_id", "receiver_id", "time"))
        .groupBy(week_start(), *ATTRIBUTES)
        .agg(
            F.count("*").alias("messages"),
            *[
                _build_hll_sketch(value).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
        .select("week_start", explode_slices(), "messages", *sketch_inputs)
        .groupBy("week_start", *SLICE_COLUMNS)
        .agg(
            *sum_columns(["messages"]),
            *[_estimate_union_cardinality(name).alias(name) for name in sketch_inputs],
        )
    )


def estimate_delay_percentiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate ingestion delay percentiles in seconds, per log and load date."""
    percentiles = (50, 95, 99)
    delays = F.percentile_approx(
        seconds_between("time", "loaded_at"),
        [percent / 100 for percent in percentiles],
        RANK_ACCURACY,
    )
    return (
        union_logs(feed, messages)
        .filter(F.col("time") <= F.col("loaded_at"))
        .groupBy("log", F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("total_rows"),
            *[
                delays[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the users and posts that account for at least ``min_share`` of the rows in their role.

    A single pass builds one frequent-items sketch per role, tracking enough ids to keep the error
    within a fifth of ``min_share``. Filtering at three quarters of ``min_share`` therefore gives no
    false negatives and excludes every id below half of ``min_share``.
    """
    feed_ids = feed.select(
        F.col("user_id").alias("feed_user"), F.col("post_id").alias("post")
    )
    message_ids = messages.select(
        F.col("user_id").alias("sender"), F.col("receiver_id").alias("receiver")
    )
    ids = (
        feed_ids.unpivot([], None, "role", "id")
        .unionByName(message_ids.unpivot([], None, "role", "id"))
        .filter(known("id"))
    )
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        ids.withColumn("branch", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("role", "branch")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy("role")
        .agg(merged_sketch.alias("sketch"), *sum_columns(["total_rows"]))
        .select(
            "role", F.inline(frequent_items).alias("id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
