"""Daily active user forecasts for each audience slice."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.metrics import known, total
from pulsemill.functions.slices import ATTRIBUTES, SLICE_COLUMNS, explode_slices
from pulsemill.operators.events import day
from pulsemill.periods import Period, date_literal
from pulsemill.session import checkpointed


def forecast_slices(
    feed: DataFrame, history: Period, days: int = 7, half_life_days: float = 10
) -> DataFrame:
    """Return forecast and actual daily feed users per slice for the ``days`` after ``history``.

    A forecast is the slice's level times a weekday factor. The level is an exponentially weighted
    mean of the slice's deseasonalised history. The factors are pooled across all slices, because
    most slices are too small to estimate their own weekly seasonality.
    """
    horizon = Period.starting(history.last + timedelta(1), days)
    counts = checkpointed(
        _count_users_by_slice(feed, Period(history.first, horizon.last))
    )
    history_df = counts.filter(history.covers("day")).withColumns(
        {
            "days_ago": F.datediff(date_literal(history.last), "day"),
            "weekday": F.weekday("day"),
        }
    )
    seasonal_factors = F.broadcast(
        _weekday_factors(history_df, full_weeks=len(history) // 7)
    )
    factor = F.coalesce("factor", F.lit(1.0))
    decay = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(decay), "days_ago") / sum(
        decay**age for age in range(len(history))
    )
    levels = (
        history_df.join(seasonal_factors, "weekday", "left")
        .groupBy(*SLICE_COLUMNS)
        .agg(F.sum(weight * F.col("users") / factor).alias("level"))
    )
    forecasts = (
        levels.withColumn("day", F.explode(horizon.days()))
        .withColumn("weekday", F.weekday("day"))
        .join(seasonal_factors, "weekday", "left")
        .select(
            *SLICE_COLUMNS, "day", (F.col("level") * factor).alias("forecast_users")
        )
    )
    return (
        forecasts.unionByName(
            counts.filter(horizon.covers("day")), allowMissingColumns=True
        )
        .groupBy(*SLICE_COLUMNS, "day")
        .agg(
            total("users").alias("actual_users"),
            F.max("forecast_users").alias("forecast_users"),
        )
        .filter(known("forecast_users"))
    )


def _count_users_by_slice(feed: DataFrame, period: Period) -> DataFrame:
    return (
        feed.filter(known("user_id") & period.covers())
        .select(day(), "user_id", *ATTRIBUTES)
        .distinct()
        .repartition("day", "user_id")
        .select("day", "user_id", explode_slices())
        .groupBy("day", *SLICE_COLUMNS)
        .agg(F.count_distinct("user_id").alias("users"))
    )


def _weekday_factors(history_df: DataFrame, full_weeks: int) -> DataFrame:
    """Compute each weekday's median ratio to its weekly mean, robust to spikes and outages."""
    week = F.floor(F.col("days_ago") / 7)
    return (
        history_df.filter(week < full_weeks)
        .groupBy("days_ago", "weekday")
        .agg(F.sum("users").alias("users"))
        .withColumn(
            "ratio", F.col("users") / F.avg("users").over(Window.partitionBy(week))
        )
        .groupBy("weekday")
        .agg(F.median("ratio").alias("factor"))
    )
