"""Shared streaming utilities: the file source, exact distinct counting, and the trigger.

A job monitors ``<source>/<log name>.parquet``, a directory where files arrive in ``loaded_at``
order. Rows are accepted or rejected by a stateless filter, and each watermark delay is long enough
never to drop an accepted row. Watermarks therefore only evict state, and results do not depend on
batch boundaries or restarts.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.clock import format_duration, interval
from pulsemill.session import cached, default_settings
from pulsemill.sources import files
from pulsemill.sources.logs import EventLog
from pulsemill.sources.schemas import validate_schema, to_ddl
from pulsemill.sources.tables import Table, collect_distinct_values

# Maximum delay between event time and load time for a row to be counted by the real-time jobs.
MAX_DELAY = timedelta(hours=1)

# Added to every watermark delay to tolerate files that arrive slightly out of order.
ARRIVAL_TOLERANCE = timedelta(minutes=15)

# Default settings for streaming queries. Values set on the session take precedence.
STREAM_SETTINGS = {
    # Keep state on disk instead of the heap, and upload only the changelog at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for the watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_stream(spark: SparkSession, source: str, log: EventLog) -> DataFrame:
    """Read a log as a stream, validating its latest delivery against the declared schema."""
    path = f"{source}/{log.name}.parquet"
    path_glob = path if files.is_file(spark, path) else f"{path}/{files.VISIBLE}"
    if latest := files.find_last_match(spark, path_glob):
        validate_schema(
            spark.read.parquet(latest, recursiveFileLookup=True), log.schema, latest
        )
    return spark.readStream.schema(to_ddl(log.schema)).parquet(
        path, recursiveFileLookup=True
    )


def with_watermark(df: DataFrame, lag: timedelta) -> DataFrame:
    """Set a watermark on ``event_time`` with a delay of ``lag`` plus ``ARRIVAL_TOLERANCE``."""
    return df.withWatermark("event_time", format_duration(lag + ARRIVAL_TOLERANCE))


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Aggregate a stream, flagging each group as ``is_new`` in the batch where it first appears.

    Counting the new groups gives an exact distinct count. Unlike ``dropDuplicates``, an aggregation
    combines duplicates of a hot key before the shuffle.
    """
    # In a streaming query this is the batch timestamp, which is stable across retries.
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped_df.groupBy(*keys).agg(*aggs, is_new.alias("is_new"))


def merge_batch(
    table: Table,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently merge a batch of updates into the affected partitions using ``merge_fn``."""
    with cached(updates_df) as cached_df:
        # State advances only when a batch is fully consumed, even if it was already committed.
        partitions = collect_distinct_values(cached_df, table.partition_by)
        if partitions and table.progress() != batch_id:
            combined_df = table.read(partitions).unionByName(
                cached_df, allowMissingColumns=True
            )
            table.replace(merge_fn(combined_df), partitions, batch_id)


def start(
    stream_df: DataFrame,
    target: str,
    write_fn: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows and ID to ``write_fn``.

    ``every`` is the trigger interval; if None, the query processes the available files and stops.
    The checkpoint is stored under ``target`` to keep offsets, state and output together. After a
    restart, ``write_fn`` may receive the last batch again.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's own session disables AQE, which large writes need for parallelism.
        view = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view)
        try:
            write_fn(
                spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"),
                batch_id,
            )
        finally:
            spark.catalog.dropGlobalTempView(view)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # Each state partition costs a commit per batch, so default to one per core instead of 200.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, STREAM_SETTINGS | shuffle_settings):
        return writer.start(checkpointLocation=f"{target}/_checkpoint")


def batch_watermark(batch_df: DataFrame, column: str, lag: timedelta) -> Column:
    """Return max ``column`` minus ``lag`` and ``ARRIVAL_TOLERANCE``, or null for an empty batch.

    This is the watermark for a table whose rows may still change. Such a table keeps pending rows
    in its null partition; each batch rewrites only that partition and appends the finalized rows.
    """
    max_time = F.lit(batch_df.agg(F.max(column).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return max_time - interval(lag + ARRIVAL_TOLERANCE)
