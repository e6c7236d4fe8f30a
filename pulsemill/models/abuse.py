"""Anomaly scores for bot and spam behaviour, relative to a baseline of typical accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.clock import MINUTE, time_window_start
from pulsemill.functions.metrics import known, sum_columns
from pulsemill.operators.conversations import unordered_pair_columns
from pulsemill.operators.events import filter_user_to_user_messages, get_user_events
from pulsemill.session import checkpointed

SIGNALS = (
    "peak_pace",
    "nonstop_minutes",
    "peak_daily_hours",
    "peak_receivers",
    "cold_contacts",
)

# A minute is nonstop if the account has events in at least five of its six ten-second buckets.
NONSTOP_PARTS = 5

FAN_OUT_WINDOW = timedelta(minutes=10)

# Lower bound on the spread of a log-transformed signal, as most accounts may have the same value.
MIN_SPREAD = 0.25

# Z-score of the 90th percentile of a normal distribution.
Z_90 = 1.2816


def behaviour_signals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the ``events`` count and ``SIGNALS`` for each account.

    * Rate: ``peak_pace`` is the maximum number of active seconds in a clock minute.
    * Sustained activity: ``nonstop_minutes`` counts minutes of continuous activity, and
      ``peak_daily_hours`` is the maximum number of active hours in a day.
    * Contacts: ``peak_receivers`` is the maximum number of distinct receivers in a ten-minute
      window, and ``cold_contacts`` counts receivers who never replied.

    No signal counts rows, because duplicate deliveries come from the collector, not the account.
    """
    sent_messages = filter_user_to_user_messages(messages).filter(known("time"))
    return (
        _compute_activity_signals(get_user_events(feed, messages))
        .unionByName(_compute_peak_fan_out(sent_messages), allowMissingColumns=True)
        .unionByName(_count_cold_contacts(sent_messages), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*sum_columns(["events", *SIGNALS]))
    )


def _count_distinct_below_64(value: Column) -> Column:
    """Count distinct integers in [0, 64) exactly, using a bitmask to avoid an extra shuffle."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.cast("int"))
    return F.bit_count(F.bit_or(bit))


def _compute_activity_signals(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("user_id", time_window_start(MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            _count_distinct_below_64(F.second("time")).alias("pace"),
            _count_distinct_below_64(F.second("time") / 10).alias("parts"),
        )
        .groupBy("user_id", F.to_date("minute"))
        .agg(
            F.sum("events").alias("events"),
            F.max("pace").alias("pace"),
            F.count_if(F.col("parts") >= NONSTOP_PARTS).alias("nonstop_minutes"),
            _count_distinct_below_64(F.hour("minute")).alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns(["events", "nonstop_minutes"]),
            F.max("pace").alias("peak_pace"),
            F.max("hours").alias("peak_daily_hours"),
        )
    )


def _compute_peak_fan_out(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy("user_id", time_window_start(FAN_OUT_WINDOW).alias("slot"))
        .agg(F.count_distinct("receiver_id").alias("receivers"))
        .groupBy("user_id")
        .agg(F.max("receivers").alias("peak_receivers"))
    )


def _count_cold_contacts(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(*unordered_pair_columns())
        .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("other_writer"))
        .filter(F.col("user_id") == F.col("other_writer"))
        .groupBy("user_id")
        .agg(F.count("*").alias("cold_contacts"))
    )


def anomaly_scores(
    feed: DataFrame, messages: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each account's signals, ``anomaly_score`` and top contributor, ``main_signal``.

    The baseline is the median and upper spread of each log-transformed signal, which is robust to a
    few abusive accounts. The score is the L2 norm of the resulting z-scores, clipped at zero so low
    activity never contributes. Scores at or above ``threshold`` are flagged ``is_suspicious``.
    """
    accounts = checkpointed(behaviour_signals(feed, messages))
    baseline = accounts.agg(
        *[F.percentile_approx(F.log1p(name), [0.5, 0.9]) for name in SIGNALS]
    )
    z_scores = {}
    for name, percentiles in zip(SIGNALS, baseline.first(), strict=True):
        median, p90 = percentiles or (0.0, 0.0)
        spread = max((p90 - median) / Z_90, MIN_SPREAD)
        z_scores[name] = F.greatest((F.log1p(name) - median) / spread, F.lit(0.0))
    top_signal = F.greatest(
        *[
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    score = F.col("anomaly_score")
    return accounts.withColumn(
        "anomaly_score", F.sqrt(sum(z**2 for z in z_scores.values()))
    ).withColumns(
        {
            "main_signal": F.when(score > 0, top_signal["name"]),
            "is_suspicious": score >= threshold,
        }
    )
