"""Readers for the inputs in a source directory, each validated against its declared schema.

A log is either a Parquet file or directory at ``<source>/<name>.parquet``, or a table written by a
job at ``<source>/<name>``. If a table has no ``loaded_at`` column, it is read as null. Parquet
statistics do not enable data skipping on ``timestamp_ntz`` columns, so partition large logs by
``event_date`` and then ``load_date``: reads then list and open only the requested dates' files.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.periods import Period, date_literal
from pulsemill.sources import files, schemas
from pulsemill.sources.tables import Table, collect_distinct_values, partition_value

Days = Period | Collection[date]


@dataclass(frozen=True)
class EventLog:
    """An event log, defined by its report label, storage name and schema."""

    label: str
    name: str
    schema: schemas.Schema

    def read(
        self, spark: SparkSession, source: str, days: Days | None = None
    ) -> DataFrame:
        """Read the rows with an event date in ``days``, or the whole log by default."""
        return self._with_dates(spark, source, days).select(*self.schema)

    def read_loads(self, spark: SparkSession, source: str, period: Period) -> DataFrame:
        """Read the rows loaded during ``period``, regardless of event time."""
        table = self.stored(spark, source)
        if table and table.subpartition_by:
            df = table.read(
                dates for dates in table.subpartitions() if dates[1] in period
            )
        else:
            df = self._with_dates(spark, source, None)
        load_column = "load_date" if "load_date" in df.columns else "loaded_at"
        return df.filter(period.covers(load_column)).select(*self.schema)

    def days(self, spark: SparkSession, source: str, period: Period) -> set[date]:
        """Return the event dates in ``period``. Date-partitioned logs need no data scan."""
        if table := self.stored(spark, source):
            days = table.partitions()
        elif names := files.list_names(
            spark, f"{source}/{self.name}.parquet", "event_date=*"
        ):
            days = {partition_value(name, "date") for name in names}
        else:
            days = collect_distinct_values(
                self._with_dates(spark, source, period), "event_date"
            )
        return {day for day in days if day in period}

    def stored(self, spark: SparkSession, source: str) -> Table | None:
        """Return this log's table in ``source``, or None if no job has written one."""
        return Table.find(spark, f"{source}/{self.name}")

    def _with_dates(
        self, spark: SparkSession, source: str, days: Days | None
    ) -> DataFrame:
        if table := self.stored(spark, source):
            df = table.read(
                day for day in table.partitions() if days is None or day in days
            )
            if "loaded_at" not in df.columns:
                df = df.withColumn(
                    "loaded_at", F.lit(None).cast(self.schema["loaded_at"])
                )
            schemas.validate_schema(df, self.schema, table.path)
            return df
        path = f"{source}/{self.name}.parquet"
        partition_dirs = [
            f"{path}/{name}"
            for name in files.list_names(spark, path, "event_date=*")
            if days is not None and partition_value(name, "date") in days
        ]
        if len(partition_dirs) > 1:
            # Spark infers the schema from the first file, so check the latest partition for drift.
            self._open(spark, path, partition_dirs[-1:])
        df = self._open(spark, path, partition_dirs)
        if "event_date" not in df.columns:
            df = with_event_date(df)
        return df if days is None else df.filter(_event_date_filter(days))

    def _open(
        self, spark: SparkSession, path: str, partition_dirs: list[str]
    ) -> DataFrame:
        """Read and validate the Parquet data at ``path``, or only ``partition_dirs`` if given."""
        reader = spark.read.option("basePath", path) if partition_dirs else spark.read
        df = reader.parquet(*(partition_dirs or [path])).withColumnsRenamed(
            schemas.LEGACY_NAMES
        )
        schemas.validate_schema(
            df, self.schema, partition_dirs[0] if partition_dirs else path
        )
        return df

    def table(self, spark: SparkSession, base_dir: str) -> Table:
        """Return a table for writing this log so that ``base_dir`` can be read as a source.

        Apply :func:`with_event_and_load_dates` to rows before writing them.
        """
        event_table = get_event_table(spark, f"{base_dir}/{self.name}", self.schema)
        schema = {**event_table.schema, "load_date": "date"}
        return replace(event_table, schema=schema, subpartition_by="load_date")


FEED = EventLog("feed", "feed_actions", schemas.FEED_LOG)
MESSAGES = EventLog("messages", "message_actions", schemas.MESSAGE_LOG)
LOGS = (FEED, MESSAGES)


def _event_date_filter(days: Days) -> Column:
    if isinstance(days, Period):
        return days.covers("event_date")
    return F.col("event_date").isin([date_literal(day) for day in sorted(days)])


def read_logs(
    spark: SparkSession, source: str, days: Days | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return FEED.read(spark, source, days), MESSAGES.read(spark, source, days)


def get_load_dates(spark: SparkSession, source: str, period: Period) -> set[date]:
    """Return the dates in ``period`` on which rows were loaded into either log."""
    log_dfs = (
        with_event_and_load_dates(log.read_loads(spark, source, period)) for log in LOGS
    )
    return {day for df in log_dfs for day in collect_distinct_values(df, "load_date")}


def read_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Read all assignments of users to experiment groups."""
    return schemas.read_validated_parquet(
        spark, f"{source}/experiment_groups.parquet", schemas.ASSIGNMENTS
    )


def read_report_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the historical activity report produced by the legacy system."""
    return schemas.read_validated_parquet(
        spark, f"{source}/report_history.parquet", schemas.ACTIVITY_REPORT
    )


def get_event_table(spark: SparkSession, path: str, schema: schemas.Schema) -> Table:
    """Return an event table partitioned by date. Apply :func:`with_event_date` before writing.

    Files are sorted by event time, which makes them about a third smaller.
    """
    return Table(
        spark, path, {**schema, "event_date": "date"}, "event_date", sort_by="time"
    )


def with_event_date(events_df: DataFrame) -> DataFrame:
    """Add an ``event_date`` column, which is null where ``time`` is null."""
    return events_df.withColumn("event_date", F.to_date("time"))


def with_event_and_load_dates(log_df: DataFrame) -> DataFrame:
    """Add the ``event_date`` and ``load_date`` columns."""
    return with_event_date(log_df).withColumn("load_date", F.to_date("loaded_at"))
