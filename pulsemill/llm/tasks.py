"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulsemill.session import create_shared_temp_dir
from pulsemill.sources import files

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files("pulsemill"), "pulsemill"):
            archive.writestr(name, module.read_bytes())
    temp_dir = create_shared_temp_dir(spark)
    zip_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
    files.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def text_or_empty(text_col: Column | str = "text") -> Column:
    """Replace null text with an empty string, leaving other values byte-for-byte unchanged."""
    return F.coalesce(text_col, F.lit(""))


def readable_text(text_col: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text_col))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of Arrow batches."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(function, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    _prepare_session(rows.sparkSession)
    # Repartition explicitly: Spark would reuse a partitioning on fewer keys, undoing any salting.
    groups = rows.repartition(*keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(function(group)), from_arrow_schema(schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``function`` to each pair. Either side may be empty."""
    _prepare_session(left.sparkSession)
    cogroups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogroups.applyInArrow(
        lambda left_group, right_group: pa.table(function(left_group, right_group)),
        from_arrow_schema(schema),
    )


def map_columns(
    function: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF with the given ``return_type``."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(lambda *arrays: function(*arrays), return_type)(*columns)


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose fields are in ``schema`` order."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([list(column) for column in columns], schema=schema)


def rows_in(batch: pa.RecordBatch | pa.Table, step: int = 256) -> Iterator[tuple]:
    """Yield a batch's rows as tuples, converting ``step`` rows at a time to bound memory usage."""
    for start in range(0, batch.num_rows, step):
        columns = batch.slice(start, step).columns
        yield from zip(*(column.to_pylist() for column in columns), strict=True)
