"""Skew-aware joins for data where one key accounts for a large share of the rows.

Adaptive query execution cannot split a skewed join if one side is aggregated on the join key or is
already partitioned by it, and it never splits a window partition. These helpers detect hot keys
first and handle them separately. The choice of hot keys affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.session import (
    cached,
    get_max_rows_per_task,
    get_rows_per_task,
    get_shuffle_partitions,
    compute_num_partitions,
    compute_num_partitions_for_size,
)

# Maximum number of hot keys handled separately, which bounds every broadcast in this module. Any
# key beyond the limit has less than 1 / MAX_HOT_KEYS of the rows and uses the regular join.
MAX_HOT_KEYS = 10_000

# Rows sampled per full shard to estimate per-key row counts, accurate to about 10%.
_SAMPLES_PER_SHARD = 100


class KeySkewStats(NamedTuple):
    """Hot keys (see :func:`find_hot_keys`) with estimated total and hot-key row counts."""

    hot: DataFrame | None
    rows: int
    hot_rows: int


def estimate_key_skew(df: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Estimate the row count and hot keys of ``df`` from a sample.

    Triggers a Spark job that scans the key columns and shuffles very little data.
    """
    spark = df.sparkSession
    rows_per_shard = get_rows_per_task(spark)
    max_shards = 4 * get_shuffle_partitions(spark)
    shard_samples = min(_SAMPLES_PER_SHARD, rows_per_shard)
    # The grand total row has null keys, and Arrow accepts a null struct only with nullable fields.
    key_schema = df.select(*keys).schema.toNullable()
    key_counts = (
        df.select(*[F.col(field.name).cast(field.dataType) for field in key_schema])
        .sample(shard_samples / rows_per_shard, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(F.count("*").alias("count"), (F.grouping_id() > 0).alias("is_total"))
        .filter(F.col("count") > shard_samples)
        .orderBy(F.desc("is_total"), F.desc("count"))
        .limit(1 + MAX_HOT_KEYS)
        .withColumn(
            "shards", F.least(F.ceil(F.col("count") / shard_samples), F.lit(max_shards))
        )
        .toArrow()
    )
    row_counts = [
        count * rows_per_shard // shard_samples
        for count in key_counts["count"].to_pylist()
    ]
    hot_keys_arrow = (
        key_counts.slice(1).select([*keys, "shards"]) if row_counts[1:] else None
    )
    hot_keys = (
        None
        if hot_keys_arrow is None
        else F.broadcast(spark.createDataFrame(hot_keys_arrow))
    )
    return KeySkewStats(hot_keys, sum(row_counts[:1]), sum(row_counts[1:]))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and the number of ``shards`` each needs, or None if there are none."""
    return estimate_key_skew(df, keys).hot


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df``, which may have duplicates, to a ``lookup`` with one row per key.

    Hot keys use a broadcast join against their few lookup rows, which avoids a shuffle. The
    remaining rows use a regular join, with parallelism based on their estimated count.
    """
    hot_keys, total_rows, hot_rows = estimate_key_skew(df, [key])
    partitioned_lookup = _repartition_lookup(total_rows - hot_rows, lookup, key)
    if hot_keys is None:
        return df.join(partitioned_lookup, key, how)
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "semi"))
    is_hot = df[key].eqNullSafe(hot_keys[key])
    hot_joined = df.join(hot_keys, is_hot, "semi").join(hot_lookup, key, how)
    return (
        df.join(hot_keys, is_hot, "anti")
        .join(partitioned_lookup, key, how)
        .unionByName(hot_joined)
    )


def _repartition_lookup(row_count: int, lookup: DataFrame, key: str) -> DataFrame:
    """Repartition ``lookup`` if a join to ``row_count`` rows could exceed the per-task row limit.

    The other side adopts this partitioning, but still avoids a shuffle if the lookup is broadcast.
    """
    spark = lookup.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    if row_count <= get_max_rows_per_task(spark) * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return lookup
    return lookup.repartition(
        max(shuffle_partitions, compute_num_partitions_for_size(spark, row_count)), key
    )


@dataclass(frozen=True)
class SaltedDataFrame:
    """A DataFrame of distinct rows, such as edges, with hot join keys salted across shards."""

    rows: DataFrame
    key: str
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> SaltedDataFrame:
        """Detect the hot keys of ``df`` and salt them."""
        return cls(df, key, find_hot_keys(df, [key])).deal(df)

    def deal(self, df: DataFrame) -> SaltedDataFrame:
        """Salt ``df`` using the existing hot keys, assigning each row to a shard by its hash."""
        if self.hot is not None:
            salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("shards", F.lit(1)))
            df = (
                df.join(self.hot, self.key, "left")
                .withColumn("shard", salt)
                .drop("shards")
            )
        return replace(self, rows=df)

    @property
    def _join_keys(self) -> list[str]:
        return [self.key] if self.hot is None else [self.key, "shard"]

    def join(
        self, lookup: DataFrame, how: str = "inner", merge: bool = False
    ) -> DataFrame:
        """Inner or left join to ``lookup``, replicating its rows across shards for hot keys only.

        ``merge`` forces a sort-merge join. Use it in loops, where a side small enough to broadcast
        would otherwise be collected to the driver on every iteration.
        """
        if self.hot is not None:
            salts = F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1))
            lookup = lookup.join(self.hot, self.key, "left").withColumn("shard", salts)
        lookup = lookup.hint("merge") if merge else lookup
        return self.rows.join(lookup, self._join_keys, how).drop("shard", "shards")

    @contextmanager
    def pinned(self) -> Iterator[SaltedDataFrame]:
        """Cache the rows partitioned and sorted, so repeated joins shuffle only the lookup side."""
        partitioned = self.rows.repartition(
            compute_num_partitions(self.rows), *self._join_keys
        )
        with cached(partitioned.sortWithinPartitions(*self._join_keys)) as cached_df:
            yield replace(self, rows=cached_df)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", merge: bool = False
) -> DataFrame:
    """Run a single :class:`SaltedDataFrame` join. ``df`` is read twice, so it should be cheap."""
    return SaltedDataFrame.of(df, key).join(lookup, how, merge)
