"""Register the event logs as SQL views for analysts, e.g. ``<database>.feed_actions``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsemill.sources.logs import LOGS, EventLog
from pulsemill.sources.schemas import LEGACY_NAMES, validate_schema
from pulsemill.sources.views import quoted, create_or_replace_view


def register_logs(
    spark: SparkSession, source: str, database: str, logs: Sequence[EventLog] = LOGS
) -> None:
    """Register the logs in ``source`` as views in ``database``, covering all loads so far.

    Each view has an ``event_date`` column. If a log is partitioned by date, filtering on that
    column prunes the other partitions, so they are neither listed nor read.
    """
    for log in logs:
        if table := log.stored(spark, source):
            table.show_as(database, log.name)
            continue
        path = f"{source}/{log.name}.parquet"
        raw_df = spark.read.parquet(path)
        validate_schema(raw_df.withColumnsRenamed(LEGACY_NAMES), log.schema, path)
        columns = [
            f"{quoted(name)} AS {quoted(LEGACY_NAMES.get(name, name))}"
            for name in raw_df.columns
        ]
        if "event_date" not in raw_df.columns:
            columns.append("to_date(time) AS event_date")
        query = f"SELECT {', '.join(columns)} FROM parquet.{quoted(path)}"
        create_or_replace_view(spark, database, log.name, query)


def run_sql(
    spark: SparkSession,
    query: str,
    database: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterized SQL statement, binding ``parameters`` to its ``:name`` markers.

    Reference tables as ``IDENTIFIER(:db || '.feed_actions')``. Spark binds each value as a literal,
    which prevents SQL injection.
    """
    return spark.sql(query, args={**(parameters or {}), "db": quoted(database)})
