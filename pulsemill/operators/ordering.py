"""Order-dependent operations that avoid shuffling an entire large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.operators.joins import estimate_key_skew
from pulsemill.session import checkpointed, compute_num_partitions_for_size


def with_previous(
    events: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the latest non-null ``value`` among the earlier rows with the same keys.

    Rows are ordered by ``time``, which must be non-null, then by ``tiebreakers``. This serves both
    as ``lag`` and, over a union of two inputs, as an as-of join. Identical rows are deduplicated,
    and ``copies`` holds their original count.

    Non-skewed keys need one shuffle. Rows with hot keys are range-partitioned evenly and sorted per
    partition. Each partition starts with a seed row carrying the last value from the preceding
    partitions, computed by a window over just one summary row per partition. In both cases, the
    partition count scales with the row count.
    """
    spark = events.sparkSession
    keys = list(keys)
    order_cols = ["time", *tiebreakers]
    hot_keys, row_count, hot_row_count = estimate_key_skew(events, keys)
    num_regular_partitions = compute_num_partitions_for_size(
        spark, row_count - hot_row_count
    )
    num_hot_partitions = compute_num_partitions_for_size(spark, hot_row_count)
    regular_df = events if hot_keys is None else events.join(hot_keys, keys, "anti")
    regular_df = _count_duplicates(
        regular_df.repartition(num_regular_partitions, *keys)
    ).withColumn("previous", value)
    result = _lag_ignore_nulls(regular_df, keys, order_cols)
    if hot_keys is None:
        return result
    hot_df = _count_duplicates(events.join(hot_keys, keys, "semi"))
    hot_df = _materialise_partition_ids(
        hot_df.repartitionByRange(num_hot_partitions, *keys, *order_cols)
    )
    hot_df = hot_df.withColumn("previous", value)
    last_in_partition = F.max_by(
        "previous", F.when(F.col("previous").isNotNull(), F.struct(*order_cols))
    )
    seeds = _lag_ignore_nulls(
        hot_df.groupBy(*keys, "part").agg(last_in_partition.alias("previous")),
        keys,
        ["part"],
    )
    seeded_df = hot_df.unionByName(seeds, allowMissingColumns=True).repartition(
        num_hot_partitions, *keys, "part"
    )
    # Seed rows have a null time, so they sort first.
    hot_result = _lag_ignore_nulls(seeded_df, [*keys, "part"], order_cols)
    return result.unionByName(hot_result.filter(F.col("time").isNotNull()).drop("part"))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _materialise_partition_ids(df: DataFrame) -> DataFrame:
    """Checkpoint rows with their partition id as ``part``; recomputing could shift range bounds."""
    return checkpointed(df.withColumn("part", F.spark_partition_id()))


def _lag_ignore_nulls(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Replace each row's ``previous`` with the last preceding non-null value in its group."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        "previous", F.last("previous", ignorenulls=True).over(preceding_window)
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark turns the filter into a limit that every task applies before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each of a few large groups. The ordering must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the per-partition row counts
    are shuffled into a single task.
    """
    df = _materialise_partition_ids(df.repartitionByRange(*keys, *order_cols))
    partition_keys = [*keys, "part"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("part")
    ) - F.col("count")
    offsets = (
        df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, preceding_count.alias("offset"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_cols)
    )
    ranked_df = df.join(offsets, partition_keys).withColumn(
        "rank", F.col("offset") + local_rank
    )
    return ranked_df.drop("part", "offset")


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles, count, sum and maximum of an integer column.

    Only a histogram is sorted, and it stays small regardless of group size: counts that sum to n
    have at most sqrt(2n) distinct values, and durations in seconds are bounded by the time range.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "rank": F.sum("rows").over(group_window.orderBy(value_col)),
                "size": F.sum("rows").over(group_window),
            }
        )
    )
    return histogram.groupBy(*keys, "size").agg(
        *[
            F.min(
                F.when(F.col("rank") * 100 >= F.col("size") * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ],
        F.sum(F.col(value_col) * F.col("rows")).alias("sum_value"),
        F.max(value_col).alias("max_value"),
    )
