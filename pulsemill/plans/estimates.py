"""Sketch-based approximations that avoid the shuffle cost of exact aggregation."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.sketches import store_user_sketches
from pulsemill.operators import sketches
from pulsemill.session import new_scratch_path
from pulsemill.sources.logs import MESSAGES, read_logs


def approx_rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate DAU, WAU and MAU per product from stored daily sketches."""
    sketch_table = store_user_sketches(
        spark, source, new_scratch_path(spark, "user-sketches")
    )
    return sketches.estimate_rolling_active_users(sketch_table.read())


def approx_slice_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct message receivers per week and sender slice."""
    return sketches.estimate_slice_reach(MESSAGES.read(spark, source))


def approx_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ingestion delay percentiles per log and load date."""
    return sketches.estimate_delay_percentiles(*read_logs(spark, source))


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts and posts with at least 0.5% of all events."""
    return sketches.find_heavy_hitters(*read_logs(spark, source))
