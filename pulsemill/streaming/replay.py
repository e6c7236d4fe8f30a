"""Replay stored logs through a streaming job in arrival order, for backfills or testing."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.session import default_settings, create_shared_temp_dir
from pulsemill.sources import files
from pulsemill.sources.logs import EventLog

StreamJob = Callable[[SparkSession, str, str, timedelta], StreamingQuery]

# Each file is read by one task, so capping its size spreads a delivery across the cluster.
ROWS_PER_FILE = 500_000

# Each task writes only a few delivery partitions, so concurrent writers avoid a sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def replay(
    spark: SparkSession,
    job: StreamJob,
    logs: Sequence[EventLog],
    source: str,
    target: str,
    step: Literal["day", "week", "month"] = "week",
) -> None:
    """Replay ``logs`` through a single run of ``job``, one ``step`` of ``loaded_at`` at a time.

    Rows are unchanged, and the result does not depend on the step. State is evicted only between
    deliveries, so a shorter step reduces state size at the cost of more batches.
    """
    staging_dir = create_shared_temp_dir(spark)
    input_dir = create_shared_temp_dir(spark)
    load_date = F.to_date("loaded_at")
    delivery_date = load_date if step == "day" else F.trunc(load_date, step)
    paths_by_partition = defaultdict(list)
    for log in logs:
        log_dir = f"{log.name}.parquet"
        log_df = log.read(spark, source)
        writer = log_df.withColumn("delivery", delivery_date).write.partitionBy(
            "delivery"
        )
        with default_settings(spark, _UNSORTED_WRITE_SETTINGS):
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                f"{staging_dir}/{log_dir}"
            )
        files.make_dirs(spark, f"{input_dir}/{log_dir}")
        for partition in files.list_names(spark, f"{staging_dir}/{log_dir}"):
            paths_by_partition[partition].append(f"{log_dir}/{partition}")
    query = job(spark, input_dir, target, timedelta(0))
    try:
        for partition in sorted(paths_by_partition):
            for path in paths_by_partition[partition]:
                files.move(spark, f"{staging_dir}/{path}", f"{input_dir}/{path}")
            # The first call may return early if a file listing started before the files were moved.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
