"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pulsemill.sources.files import make_temp_dir, remove_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.pulsemill.rowsPerTask"
MAX_ROWS_PER_TASK_KEY = "spark.pulsemill.maxRowsPerTask"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches reuse plans that generate more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without this, even a tiny cached DataFrame keeps the full number of shuffle partitions.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Maps each checkpoint created in this run to its directory.
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Intermediate checkpoints of the ``short_lived`` result that this thread is building.
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("pulsemill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="pulsemill-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Data written there is not cleaned up."""
    return f"{get_shared_dir(spark)}/pulsemill/{prefix}-{uuid.uuid4().hex}"


def create_shared_temp_dir(spark: SparkSession) -> str:
    """Create a shared temporary directory for data needed only until the application exits."""
    return make_temp_dir(spark, f"{get_shared_dir(spark)}/pulsemill")


def checkpointed(rows: DataFrame, replaces: Iterable[DataFrame] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, so it survives executor loss.

    Unlike ``DataFrame.checkpoint``, this gives the planner accurate size statistics. Estimates
    would compound across iterations. The checkpoints in ``replaces`` are released afterwards.
    """
    checkpoint_dir = create_shared_temp_dir(rows.sparkSession)
    rows.write.parquet(f"{checkpoint_dir}/rows")
    checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{checkpoint_dir}/rows"
    )
    _checkpoint_dirs[checkpoint_df] = checkpoint_dir
    _intermediates.get([]).append(checkpoint_df)
    release_checkpoints(*replaces)
    return checkpoint_df


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of checkpoints that are no longer needed. Other DataFrames are ignored."""
    for df in checkpoints:
        if checkpoint_dir := _checkpoint_dirs.pop(df, None):
            remove_dir(df.sparkSession, checkpoint_dir)


@contextmanager
def short_lived(build: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of ``build`` and, on exit, release the checkpoints it created.

    Write the result inside the block. Checkpoints created earlier or by the block itself are kept.
    """
    created_checkpoints, context = [], copy_context()
    context.run(_intermediates.set, created_checkpoints)
    try:
        yield context.run(build)
    finally:
        release_checkpoints(*created_checkpoints)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the block exits. Lost partitions are recomputed from lineage."""
    with default_settings(rows.sparkSession, _CACHE_COALESCE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task. A key with more rows than this is a hot key."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "50000"))


def compute_num_partitions(rows: DataFrame) -> int:
    """Count ``rows`` to choose a fixed partition count, which AQE will not adjust."""
    spark = rows.sparkSession
    return min(
        rows.count() // get_rows_per_task(spark) + 1, get_shuffle_partitions(spark)
    )


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should sort or group."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_KEY, "500000"))


def compute_num_partitions_for_size(spark: SparkSession, row_count: int) -> int:
    """Compute a partition count that scales with ``row_count`` to keep task size bounded.

    AQE only coalesces partitions, and does so by compressed size, which greatly underestimates
    the memory needed to sort or group narrow rows.
    """
    preferred_partitions = min(
        row_count // get_rows_per_task(spark) + 1, get_shuffle_partitions(spark)
    )
    return max(
        preferred_partitions, math.ceil(row_count / get_max_rows_per_task(spark))
    )
