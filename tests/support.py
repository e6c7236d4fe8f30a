"""Helpers for building small test datasets and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pulsemill.sources import files, schemas

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_LOG,
    "message_actions": schemas.MESSAGE_LOG,
    "feed_export": schemas.EXPORT_LINES,
    "message_export": schemas.EXPORT_LINES,
    "report_history": schemas.ACTIVITY_REPORT,
    "experiment_groups": schemas.ASSIGNMENTS,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def jan(day: int) -> date:
    return date(2024, 1, day)


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def _loaded_at(time: datetime | None, delay: float) -> datetime:
    return (time or at("2024-01-30 12:00")) + timedelta(seconds=delay)


def action(
    user, time, kind="view", post=1, gender=1, age=25, os="iOS", delay=5
) -> tuple:
    """Build a feed log row loaded ``delay`` seconds after its event time."""
    return (user, post, at(time), kind, gender, age, os, _loaded_at(at(time), delay))


def message(
    sender, receiver, time="2024-01-30 12:00", gender=1, age=25, os="iOS", delay=5
):
    """Build a message log row loaded ``delay`` seconds after its event time."""
    return (sender, receiver, at(time), gender, age, os, _loaded_at(at(time), delay))


def lines(texts: Iterable[str], first_id: int = 0) -> list[tuple]:
    """Build raw export rows with sequential line IDs."""
    return [(line_id, "dump", text) for line_id, text in enumerate(texts, first_id)]


def write_rows(path: Path, rows: Sequence[tuple], schema: schemas.Schema) -> str:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_source(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(source_dir / f"{name}.parquet", tables.pop(name, ()), schema)
    assert not tables
    return str(source_dir)


def run_duckdb(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so rounding differences do not affect row order."""
    values = sorted(enumerate(row), key=lambda item: isinstance(item[1], float))
    return [
        (i, repr(round(v, 7) + 0.0 if isinstance(v, float) else v)) for i, v in values
    ]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the result rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(result, key=_sort_key)


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    actual = df.toArrow()
    expected = run_duckdb(sql, source)
    dtypes = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], dtypes
    assert_rows_equal(actual, expected)


@contextmanager
def crash_before_publishing(number: int) -> Iterator[None]:
    """Inject and expect a crash on the ``number``-th write, with files written but uncommitted."""
    create_text = files.create_text
    call_counter = count(1)

    def create_or_crash(*args) -> None:
        if next(call_counter) == number:
            raise RuntimeError("simulated crash")
        create_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(files, "create_text", create_or_crash)
        yield
