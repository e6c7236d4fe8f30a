"""Tests for reading logs in each storage layout and through SQL."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pulsemill.jobs.activity_report import catch_up
from pulsemill.jobs.logs import compact_logs
from pulsemill.periods import Period
from pulsemill.sources import schemas
from pulsemill.sources.catalog import register_logs, run_sql
from pulsemill.sources.logs import FEED, LOGS, MESSAGES
from pulsemill.streaming.core import read_stream
from tests.support import (
    action,
    assert_rows_equal,
    jan,
    message,
    collect_sorted_rows,
    write_rows,
)


@pytest.mark.parametrize(
    "read", [FEED.read, lambda spark, path: read_stream(spark, path, FEED)]
)
def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path, read):
    invalid_schema = {**schemas.FEED_EVENT, "age": "string"}
    write_rows(tmp_path / "feed_actions.parquet" / "part.parquet", [], invalid_schema)
    with pytest.raises(
        schemas.SchemaError, match="age should be int but is string; loaded_at"
    ):
        read(spark, str(tmp_path))


def test_read_renames_legacy_column_and_drops_extra_columns(spark, tmp_path):
    legacy_schema = {
        name.replace("receiver", "reciever"): dtype
        for name, dtype in MESSAGES.schema.items()
    }
    row = message(1, 2)
    write_rows(
        tmp_path / "message_actions.parquet",
        [(*row, "x")],
        {**legacy_schema, "city": "string"},
    )
    messages_df = MESSAGES.read(spark, str(tmp_path))
    assert messages_df.columns == list(MESSAGES.schema)
    assert_rows_equal(messages_df, [row])


def test_read_prunes_partitions_outside_requested_dates(spark, tmp_path):
    log_dir = tmp_path / "feed_actions.parquet"
    row = action(1, "2024-01-29 10:00")
    valid_dir, corrupt_dir = (
        log_dir / f"event_date={day}" / f"load_date={day}" for day in (jan(29), jan(30))
    )
    write_rows(valid_dir / "part.parquet", [row], FEED.schema)
    corrupt_dir.mkdir(parents=True)
    # Write a deliberately corrupt file so the test fails if this partition is read.
    (corrupt_dir / "part.parquet").write_text("not a Parquet file")
    assert_rows_equal(
        FEED.read_loads(spark, str(tmp_path), Period.yesterday(jan(30))), [row]
    )
    assert_rows_equal(FEED.read(spark, str(tmp_path), Period.yesterday(jan(30))), [row])
    assert_rows_equal(FEED.read(spark, str(tmp_path), {jan(29)}), [row])


def test_detects_column_missing_only_from_latest_partition(spark, tmp_path):
    log_dir = tmp_path / "feed_actions.parquet"
    row = action(1, "2024-01-29 10:00")
    write_rows(log_dir / "event_date=2024-01-29" / "part.parquet", [row], FEED.schema)
    write_rows(
        log_dir / "event_date=2024-01-30" / "part.parquet",
        [row[:-1]],
        schemas.FEED_EVENT,
    )
    for period in (Period.yesterday(jan(31)), Period.report_window(jan(31))):
        with pytest.raises(schemas.SchemaError, match="2024-01-30: loaded_at"):
            FEED.read(spark, str(tmp_path), period)
    assert FEED.read(spark, str(tmp_path), Period.yesterday(jan(20))).isEmpty()


def test_compaction_is_idempotent_and_output_is_a_valid_source(
    spark, odd_source, tmp_path
):
    compacted_dir = str(tmp_path / "once")
    recompacted_dir = str(tmp_path / "twice")
    for source, target in (
        (odd_source, compacted_dir),
        (odd_source, recompacted_dir),
        (compacted_dir, recompacted_dir),
    ):
        compact_logs(spark, source, target)
    for log in LOGS:
        assert_rows_equal(
            log.read(spark, recompacted_dir), log.read(spark, compacted_dir)
        )
        assert not log.read(spark, compacted_dir).filter("time IS NULL").isEmpty()
        yesterday_df = log.read(spark, compacted_dir, Period.yesterday(jan(31)))
        load_dates = collect_sorted_rows(
            yesterday_df.select(F.to_date("loaded_at")).distinct()
        )
        partitions = sorted(
            path.split("/")[-3:-1] for path in yesterday_df.inputFiles()
        )
        assert partitions == sorted(
            ["event_date=2024-01-30", f"load_date={day}"] for (day,) in load_dates
        )
    register_logs(spark, compacted_dir, "compacted")
    assert_rows_equal(
        spark.table("compacted.feed_actions").select(*FEED.schema),
        FEED.read(spark, compacted_dir),
    )


def test_jobs_tolerate_timestamps_beyond_year_9999(
    spark, worked_example, tmp_path, target
):
    source = str(tmp_path / "logs")
    for log in LOGS:
        events_df = log.read(spark, worked_example)
        far_future_df = events_df.withColumn(
            "time", F.col("time") + F.expr("INTERVAL 50000 YEARS")
        )
        events_df.union(far_future_df).write.parquet(f"{source}/{log.name}.parquet")
    compact_logs(spark, source, target)
    assert FEED.read(spark, target).filter("year(time) = 52024").count() == 9
    assert (
        len(catch_up(spark, jan(31), target, str(tmp_path / "report")).partitions())
        == 4
    )


def test_sql_parameters_prevent_injection(spark, worked_example):
    register_logs(spark, worked_example, "analysts")
    query = "SELECT count(*) FROM IDENTIFIER(:db || '.feed_actions') WHERE os = :os"
    assert_rows_equal(run_sql(spark, query, "analysts", {"os": "Android"}), [(3,)])
    # Simulate SQL injection through a parameter value and through the database name.
    assert_rows_equal(
        run_sql(spark, query, "analysts", {"os": "x' OR '1' = '1"}), [(0,)]
    )
    with pytest.raises(AnalysisException):
        run_sql(spark, query, "analysts`.message_actions --", {"os": "iOS"})


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(jan(2), jan(1))
