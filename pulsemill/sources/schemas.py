"""Input schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

USER_ATTRIBUTES = {"gender": "int", "age": "int", "os": "string"}

FEED_EVENT = {
    "user_id": "bigint",
    "post_id": "bigint",
    "time": "timestamp_ntz",
    "action": "string",
    **USER_ATTRIBUTES,
}
MESSAGE_EVENT = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp_ntz",
    **USER_ATTRIBUTES,
}

# Each log row is one delivery of an event, so a log may contain duplicate events.
FEED_LOG = {**FEED_EVENT, "loaded_at": "timestamp_ntz"}
MESSAGE_LOG = {**MESSAGE_EVENT, "loaded_at": "timestamp_ntz"}

# Misspelled column names that the collectors still write, and their corrections.
LEGACY_NAMES = {"reciever_id": "receiver_id"}

EXPORT_LINES = {"line_id": "bigint", "file_name": "string", "line": "string"}

ASSIGNMENTS = {
    "user_id": "bigint",
    "experiment": "string",
    "group_name": "string",
    "assigned_at": "timestamp_ntz",
}

ACTIVITY_REPORT = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
    "views": "bigint",
    "likes": "bigint",
    "messages_received": "bigint",
    "messages_sent": "bigint",
    "users_received": "bigint",
    "users_sent": "bigint",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def validate_schema(df: DataFrame, schema: Schema, source_name: str) -> None:
    """Raise :class:`SchemaError` on missing columns or wrong types. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


def read_validated_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet data, run :func:`validate_schema` and select the declared columns."""
    df = spark.read.parquet(path)
    validate_schema(df, schema, path)
    return df.select(*schema)
