"""Parse the standby collector's text exports into typed events.

Each parser keeps every line and adds a ``status`` column, set to the first of these that applies:

* ``malformed``: the line cannot be parsed as a record;
* ``bad_value``: a number or timestamp does not strictly match the format of its type;
* ``no_time``: the record has no timestamp, and therefore no event date;
* ``ok``: the event columns are populated. They are null for any other status.
"""

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.sources import schemas

STATUS_OK = "ok"

_TSV_NULL = r"\N"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON limit on number length and nesting depth. Longer lines get a fallback parser.
_JSON_LIMIT = 1000

# Spark's casts accept spaces, plus signs and partial dates, so values must match these first.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of an export, with their line IDs."""
    return schemas.read_validated_parquet(spark, path, schemas.EXPORT_LINES)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated feed events. Fields are neither trimmed, unquoted nor unescaped."""
    fields = [
        F.nullif(F.get("parts", position), F.lit(_TSV_NULL)).alias(name)
        for position, name in enumerate(schemas.FEED_EVENT)
    ]
    record = F.when(F.size("parts") == len(fields), F.struct(*fields))
    records_df = lines.withColumn("parts", F.split("line", "\t")).withColumn(
        "record", record
    )
    return _cast_to_schema(records_df, schemas.FEED_EVENT)


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse message events from JSON objects. Numbers may be quoted, and extra keys are ignored."""
    legacy_by_name = {name: legacy for legacy, name in schemas.LEGACY_NAMES.items()}
    json_keys = {name: legacy_by_name.get(name, name) for name in schemas.MESSAGE_EVENT}
    json_schema = (
        f"array<struct<{schemas.to_ddl(dict.fromkeys(json_keys.values(), 'string'))}>>"
    )
    # from_json ignores trailing content, so wrap the line in an array with its MD5 as a sentinel.
    # The sentinel is parsed as the second element only if the line is exactly one JSON value.
    wrapped = F.concat(
        F.lit("["), "line", F.lit(',{"os":"'), F.md5("line"), F.lit('"}]')
    )
    values = F.from_json(wrapped, json_schema, _STRICT_JSON_OPTIONS)
    first = F.get("values", 0)
    is_valid = first.isNotNull() & (F.get("values", 1)["os"] == F.md5("line"))
    record = F.when(
        is_valid, F.struct(*[first[key].alias(name) for name, key in json_keys.items()])
    )
    records_df = lines.withColumn("values", values).withColumn("record", record)
    is_long = F.length("line") > _JSON_LIMIT
    rejected_line = F.when(F.isnull("record"), F.make_valid_utf8("line"))
    record_with_fallback = F.coalesce(
        "record", _extract_json_fields(rejected_line, json_keys)
    )
    retried_df = records_df.filter(is_long).withColumn("record", record_with_fallback)
    return _cast_to_schema(
        records_df.filter(~is_long).union(retried_df), schemas.MESSAGE_EVENT
    )


def _extract_json_fields(line: Column, json_keys: Mapping[str, str]) -> Column:
    """Extract ``json_keys`` as strings, allowing numbers of any length; null if not an object."""
    names = list(json_keys)

    def parse_batch(lines: pa.Array) -> pa.Array:
        def to_string(value: object) -> str | None:
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )

        def parse_record(text: str | None) -> dict | None:
            try:
                # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
                parsed = json.loads(
                    text or "", parse_int=str, parse_float=str, parse_constant=int
                )
            except (ValueError, RecursionError):
                return None
            if not isinstance(parsed, dict):
                return None
            values = (to_string(parsed.get(key)) for key in json_keys.values())
            return dict(
                zip(
                    names,
                    (value and value.encode(errors="replace") for value in values),
                )
            )

        arrow_type = pa.struct(dict.fromkeys(names, pa.string()))
        return pa.array(map(parse_record, lines.to_pylist()), arrow_type)

    return F.arrow_udf(parse_batch, schemas.to_ddl(dict.fromkeys(names, "string")))(
        line
    )


def _cast_to_schema(records_df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Cast the string fields of ``record`` (null for a malformed line) and add ``status``."""
    raw, event = F.col("record"), F.col("event")
    casts = [
        _strict_cast(raw[name], dtype).alias(name) for name, dtype in schema.items()
    ]
    cast_failed = reduce(
        or_, (raw[name].isNotNull() & event[name].isNull() for name in schema)
    )
    status = (
        F.when(raw.isNull(), "malformed")
        .when(cast_failed, "bad_value")
        .when(event["time"].isNull(), "no_time")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    # The generator blocks predicate pushdown: a pushed-down status filter would repeat the parsing.
    parse_result = F.inline(F.array(F.struct(status.alias("status"), "event")))
    return (
        records_df.withColumn("event", F.struct(*casts))
        .select(*schemas.EXPORT_LINES, parse_result)
        .select(
            *schemas.EXPORT_LINES,
            "status",
            *[F.when(is_valid, event[name]).alias(name) for name in schema],
        )
    )


def _strict_cast(raw: Column, dtype: str) -> Column:
    return (
        raw
        if dtype == "string"
        else F.when(raw.rlike(_PATTERNS_BY_TYPE[dtype]), raw.try_cast(dtype))
    )
