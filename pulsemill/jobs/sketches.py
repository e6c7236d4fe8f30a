"""Compact daily HyperLogLog sketches of active users, retained after the source logs expire."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pulsemill.operators.sketches import build_daily_user_sketches
from pulsemill.periods import Period
from pulsemill.session import cached
from pulsemill.sources.logs import read_logs
from pulsemill.sources.tables import Table, collect_distinct_values

USER_SKETCH_SCHEMA = {"log": "string", "day": "date", "users": "binary"}


def store_user_sketches(
    spark: SparkSession, source: str, target: str, period: Period | None = None
) -> Table:
    """Store one user sketch per log and day, for ``period`` or for all days in the logs.

    New sketches are merged into the existing ones, so reruns are idempotent and a late-arriving row
    for an expired day cannot overwrite that day's users.
    """
    table = Table(spark, target, USER_SKETCH_SCHEMA, "day", small=True)
    with cached(
        build_daily_user_sketches(*read_logs(spark, source, period))
    ) as new_sketches_df:
        days = collect_distinct_values(new_sketches_df, "day")
        combined_df = table.read(days).unionByName(new_sketches_df)
        table.replace(
            combined_df.groupBy("log", "day").agg(
                F.hll_union_agg("users").alias("users")
            ),
            days,
        )
    return table
