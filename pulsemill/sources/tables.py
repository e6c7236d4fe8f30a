"""Partitioned tables with staged writes and atomic commits.

Spark's built-in overwrite deletes a partition before moving the new files in, so a job that fails
in between loses data, and an upsert cannot read the data it is replacing. Here, every write is a
regular partitioned Spark write to a new load directory, committed by a small index file that lists
the active directories::

    report/_loads/load=4be0.../event_date=2024-01-30/part-....parquet
    report/_index/0000000007.json

A failed write is never committed, so its rows are never visible. Readers skip directories whose
names start with an underscore, so reading the table path directly fails instead of returning stale
rows. Replaced files are retained until they are cleaned up, so a DataFrame keeps its snapshot of
the table. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemill.session import cached, default_settings
from pulsemill.sources import files, views
from pulsemill.sources.schemas import Schema, SchemaError, validate_schema, to_ddl

logger = logging.getLogger(__name__)

PartitionValue = date | int | str | None
# Each item is a partition value or a (partition, subpartition) pair.
PartitionSelection = Iterable[PartitionValue | tuple[PartitionValue, PartitionValue]]
ProgressMarker = int | str | list[str] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_GLOB_CHARACTERS = "*?[]{}\\"
# Creating a file costs more than writing a few rows to it, so even small writes use every core.
_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# By default, Spark launches one listing task per directory.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Load directories written by this run. These are the only ones it may delete.
_own_loads: set[str] = set()


def collect_distinct_values(rows: DataFrame, column: str) -> set[PartitionValue]:
    """Collect the distinct values of a low-cardinality column, such as a date or bucket."""
    distinct_rows = (
        rows.select(column).distinct().select(F.col(column).cast("string")).collect()
    )
    return {
        _parse_partition_value(text, dict(rows.dtypes)[column])
        for (text,) in distinct_rows
    }


def partition_value(folder_name: str, kind: str) -> PartitionValue:
    """The value in a folder name such as ``event_date=2024-01-30``."""
    text = unquote(folder_name.partition("=")[2])
    return None if text == _NULL_PARTITION else _parse_partition_value(text, kind)


def _parse_partition_value(text: str | None, kind: str) -> PartitionValue:
    """Parse ``text`` as the Spark SQL type ``kind``.

    A faulty clock can produce dates outside Python's years 1 to 9999; these remain strings.
    """
    if text is None or kind == "string":
        return text
    try:
        return date.fromisoformat(text) if kind == "date" else int(text)
    except ValueError:
        return text


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, using null-safe matching on ``keys``.

    An anti-join plus a union would reference ``updates_df`` twice, and Spark uses a cached
    micro-batch only for the first reference.
    """
    return (
        existing_df.withColumn("is_new", F.lit(False))
        .unionByName(updates_df.withColumn("is_new", F.lit(True)))
        .withColumn("has_new", F.max("is_new").over(Window.partitionBy(*keys)))
        .filter(F.col("is_new") == F.col("has_new"))
        .drop("is_new", "has_new")
    )


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, partitioned by one or two date, integer or string columns.

    Set ``small`` for aggregate tables to write one sorted file per partition. Otherwise,
    partitions are split into files according to their size, and each file is sorted by
    ``sort_by``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str
    small: bool = False
    sort_by: str | None = None
    file_format: str = "parquet"
    subpartition_by: str | None = None
    buckets: int | None = None

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Table | None:
        """Load the table at ``path`` from its stored metadata, or return None if there is none."""
        index = _read_latest_index(spark, path)
        return None if index is None else cls(spark, path, **index["layout"])

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Load a table with :meth:`find`, raising ``FileNotFoundError`` if it does not exist."""
        if table := cls.find(spark, path):
            return table
        raise FileNotFoundError(f"There is no table at {path}.")

    @classmethod
    def of_users(
        cls, spark: SparkSession, path: str, schema: Schema, buckets: int | None
    ) -> Table:
        """Return a table with one row per user, partitioned by :meth:`user_bucket`.

        ``buckets`` defaults to one per core. An existing table keeps its stored bucket count.
        """
        existing = cls.find(spark, path)
        buckets = (
            existing.buckets
            if existing
            else buckets or spark.sparkContext.defaultParallelism
        )
        return cls(spark, path, {**schema, "bucket": "int"}, "bucket", buckets=buckets)

    def user_bucket(self) -> Column:
        """Return the ``bucket`` column, computed by hashing ``user_id``."""
        return (
            F.pmod(F.xxhash64("user_id"), F.lit(self.buckets))
            .cast("int")
            .alias("bucket")
        )

    def exists(self) -> bool:
        """Return whether the table has been created, explicitly or by its first write."""
        return self._index()["version"] > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._index())

    def partitions(self) -> set[PartitionValue]:
        """Return the values of the non-empty partitions."""
        return {values[0] for values in self.subpartitions()}

    def subpartitions(self) -> set[tuple[PartitionValue, ...]]:
        """Return the non-empty (partition, subpartition) pairs."""
        return {self._values(name) for name in self._index()["loads"]}

    def progress(self) -> ProgressMarker:
        """Return the last committed progress marker, which tells a job where to resume."""
        return self._index()["progress"]

    def folders(self, partitions: PartitionSelection | None = None) -> list[str]:
        """Return the active data directories of the given partitions, or of the whole table."""
        selected = None if partitions is None else set(partitions)
        return [
            f"{self._loads}/{load}/{name}"
            for name, loads in self._index()["loads"].items()
            if selected is None or self._is_among(name, selected)
            for load in loads
        ]

    def retired_paths(self) -> list[str]:
        """Return stale paths from replaced or failed writes, for a retention policy to expire."""
        active_dirs = set(self.folders())
        active_loads = {self._load_of(directory) for directory in active_dirs}
        retired = files.list_paths(self.spark, f"{self.path}/_index")[:-1]
        for load in files.list_paths(self.spark, self._loads, "load=*"):
            if load in active_loads:
                retired += sorted(
                    set(files.list_paths(self.spark, load, self._pattern)) - active_dirs
                )
            else:
                retired.append(load)
        return retired

    def discard_retired(self) -> list[str]:
        """Delete the retired data directories written by this run and return the remaining ones.

        Files from earlier runs may still have readers, so deleting them is left to their owner.
        """
        remaining = []
        for path in self.retired_paths():
            if self._load_of(path) in _own_loads:
                files.remove_dir(self.spark, path)
            elif path.startswith(self._loads):
                remaining.append(path)
        if remaining:
            logger.warning(
                "%d retired folders of earlier runs remain in %s",
                len(remaining),
                self.path,
            )
        return remaining

    def read(self, partitions: PartitionSelection | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the directories returned by :meth:`folders`."""
        if folders:
            reader = self.spark.read.schema(to_ddl({**self.schema, "load": "string"}))
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            with default_settings(self.spark, {_LISTING_TASKS: parallelism}):
                df = reader.load(folders, self.file_format, basePath=self._loads)
            return df.select(*self.schema)
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in self.schema.items()
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def append(self, rows: DataFrame, progress: ProgressMarker = None) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, (), progress)

    def overwrite(self, rows: DataFrame, progress: ProgressMarker = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self.replace(rows, self.partitions(), progress)

    def replace(
        self,
        rows: DataFrame,
        partitions: PartitionSelection,
        progress: ProgressMarker = None,
    ) -> None:
        """Drop the given partitions and append ``rows`` in a single commit."""
        index = self._index_without(partitions)
        load = f"load={uuid.uuid4().hex}"
        self._write(rows, f"{self._loads}/{load}")
        written_partitions = files.list_names(
            self.spark, f"{self._loads}/{load}", self._pattern
        )
        for name in written_partitions:
            index["loads"].setdefault(name, []).append(load)
        self._publish(index if progress is None else {**index, "progress": progress})
        logger.info(
            "Wrote %d partitions to %s/%s", len(written_partitions), self._loads, load
        )

    def drop(self, partitions: PartitionSelection) -> None:
        """Drop the given partitions. This is a metadata-only operation."""
        self._publish(self._index_without(partitions))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing any existing rows with the same keys.

        Only the affected partitions are rewritten, so a key must not move between partitions.
        """
        with cached(updates_df.select(*self.schema)) as cached_df:
            if partitions := collect_distinct_values(cached_df, self.partition_by):
                self.replace(
                    _upsert_rows(self.read(partitions), cached_df, keys), partitions
                )

    def merge_files(self, max_loads: int = 1) -> None:
        """Compact the small files of partitions that span more than ``max_loads`` loads."""
        loads = self._index()["loads"]
        if fragmented := [
            self._values(name) for name in loads if len(loads[name]) > max_loads
        ]:
            self.replace(self.read(fragmented), fragmented)

    def show_as(self, database: str, name: str) -> None:
        """Register the current snapshot as view ``database.name``, without writing to the table."""
        locations = {
            (
                *self._values(part),
                load.removeprefix("load="),
            ): f"{self._loads}/{load}/{part}"
            for part, loads in self._index()["loads"].items()
            for load in loads
        }
        layout = views.FileLayout(
            self.schema, self._levels, self.file_format, self._loads
        )
        views.register_partitioned_view(self.spark, database, name, layout, locations)

    def publish_as(self, database: str, name: str) -> None:
        """Register a view with :meth:`show_as` and refresh it on every later write by any job."""
        index = self._index()
        if [database, name] in index["names"]:
            self.show_as(database, name)
        else:
            self._publish({**index, "names": [*index["names"], [database, name]]})

    @property
    def _loads(self) -> str:
        return f"{self.path}/_loads"

    @property
    def _levels(self) -> list[str]:
        return [name for name in (self.partition_by, self.subpartition_by) if name]

    @property
    def _pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self._levels)

    def _load_of(self, path: str) -> str:
        return "/".join(path.split("/")[: self._loads.count("/") + 2])

    def _write(self, rows: DataFrame, load_dir: str) -> None:
        if set(load_dir) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"Spark cannot read back {self.path}: avoid {_GLOB_CHARACTERS}"
            )
        validate_schema(rows, self.schema, f"rows for {self.path}")
        rows = rows.select(*self.schema)
        if self.small:
            parallelism = self.spark.sparkContext.defaultParallelism
            rows = rows.repartition(parallelism, *self._levels)
            sort_columns = list(self.schema)
        else:
            rows = rows.hint("rebalance", *self._levels)
            sort_columns = filter(None, [self.sort_by])
        _own_loads.add(load_dir)
        rows = rows.sortWithinPartitions(*self._levels, *sort_columns)
        with default_settings(self.spark, _ALL_CORES):
            rows.write.save(load_dir, self.file_format, partitionBy=self._levels)

    def _values(self, name: str) -> tuple[PartitionValue, ...]:
        return tuple(
            map(partition_value, name.split("/"), map(self.schema.get, self._levels))
        )

    def _is_among(self, name: str, selected: set) -> bool:
        values = self._values(name)
        return values[0] in selected or values in selected

    def _layout(self) -> dict:
        normalized = replace(self, schema=dict(self.schema))
        return {
            field.name: getattr(normalized, field.name) for field in fields(self)[2:]
        }

    def _index(self) -> dict:
        index = _read_latest_index(self.spark, self.path)
        if index is None:
            return {
                "version": 0,
                "layout": self._layout(),
                "progress": None,
                "names": [],
                "loads": {},
            }
        if index["layout"] != self._layout():
            raise SchemaError(
                f"{self.path} holds another kind of table: {index['layout']}"
            )
        return index

    def _index_without(self, partitions: PartitionSelection) -> dict:
        index, dropped = self._index(), set(partitions)
        retained = {
            n: loads
            for n, loads in index["loads"].items()
            if not self._is_among(n, dropped)
        }
        return {**index, "loads": retained}

    def _publish(self, updated_index: dict) -> None:
        index = {**updated_index, "version": updated_index["version"] + 1}
        path = f"{self.path}/_index/{index['version']:010d}.json"
        files.create_text(self.spark, path, json.dumps(index))
        for database, name in index["names"]:
            self.show_as(database, name)


def _read_latest_index(spark: SparkSession, path: str) -> dict | None:
    latest_path = files.find_last_match(spark, f"{path}/_index/[0-9]*.json")
    return json.loads(files.read_text(spark, latest_path)) if latest_path else None
