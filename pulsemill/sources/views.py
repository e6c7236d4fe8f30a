"""Register file-based data as read-only views in the Spark catalog."""

import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from pulsemill.session import new_scratch_path
from pulsemill.sources import files
from pulsemill.sources.schemas import Schema, to_ddl


class FileLayout(NamedTuple):
    """The schema, partition columns and file format of the dataset under ``root``."""

    schema: Schema
    partition_by: Sequence[str]
    file_format: str
    root: str


def quoted(identifier: str) -> str:
    """Escape a SQL identifier and quote it with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def _to_sql_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if value is None else f"'{escaped}'"


def _create_database(spark: SparkSession, database: str) -> None:
    location = _to_sql_literal(new_scratch_path(spark, "database"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")


def create_or_replace_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create or replace view ``database.name`` in one step, creating the database if needed."""
    _create_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}")


def register_partitioned_view(
    spark: SparkSession,
    database: str,
    name: str,
    layout: FileLayout,
    paths: Mapping[tuple, str],
) -> None:
    """Register view ``database.name`` over exactly ``paths``, keyed by partition values and load.

    The paths are added as partitions of an external table, so filters prune them before any files
    are listed. The view selects the active partitions, which switches all readers over at once.
    """
    _create_database(spark, database)
    table = f"{quoted(database)}.{quoted(f'{name}_files_{zlib.crc32(repr(layout).encode()):x}')}"
    keys = [*layout.partition_by, "load"]
    root = files.qualify_path(spark, layout.root)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl({**layout.schema, 'load': 'string'})}) "
        f"USING {layout.file_format} PARTITIONED BY ({', '.join(keys)}) LOCATION {_to_sql_literal(root)}"
    )
    partition_clauses, active_ids = [], ["NULL"]
    for values, path in paths.items():
        spec = ", ".join(
            f"{key} = {_to_sql_literal(v)}" for key, v in zip(keys, values, strict=True)
        )
        location = _to_sql_literal(root + path.removeprefix(layout.root))
        partition_clauses.append(f"PARTITION ({spec}) LOCATION {location}")
        active_ids.append(
            _to_sql_literal("/".join("" if v is None else str(v) for v in values))
        )
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    key_exprs = ", ".join(f"coalesce(string({key}), '')" for key in keys)
    columns = ", ".join(map(quoted, layout.schema))
    condition = f"concat_ws('/', {key_exprs}) IN ({', '.join(active_ids)})"
    create_or_replace_view(
        spark, database, name, f"SELECT {columns} FROM {table} WHERE {condition}"
    )
