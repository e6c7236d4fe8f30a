"""Tests for incremental loads, recovery, expiry and erasure of stored logs, including crashes and reruns."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsemill.jobs.activity_report import replace_days
from pulsemill.jobs.ingest import copy_feed_events, merge_feed_export, recover_exports
from pulsemill.jobs.logs import compact_logs, copy_logs, load_arrivals
from pulsemill.jobs.retention import (
    archive_table,
    erase_dormant_accounts,
    expire_events,
)
from pulsemill.periods import Period
from pulsemill.plans import kpis
from pulsemill.sources.logs import FEED, LOGS, MESSAGES, with_event_and_load_dates
from pulsemill.sources.schemas import to_ddl
from tests.support import (
    action,
    assert_rows_equal,
    at,
    crash_before_publishing,
    jan,
    lines,
    message,
    write_source,
)

DAY = 24 * 3600


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that writes the given rows as stored logs and returns their directory."""

    def write_logs(**tables) -> str:
        copy_logs(
            spark, write_source(tmp_path / "raw", **tables), str(tmp_path / "logs")
        )
        return str(tmp_path / "logs")

    return write_logs


def corrupt_files(folders: list[str]) -> None:
    """Overwrite the Parquet files in the given folders with dummy text so that any read fails."""
    assert folders
    for path in (path for folder in folders for path in Path(folder).glob("*.parquet")):
        path.write_text("not a Parquet file")


def test_partial_day_incremental_loads_match_full_compaction(spark, tmp_path, target):
    old_event = action(1, "2024-01-05 08:00")
    duplicate_event = action(2, "2024-01-11 08:00", delay=600)
    first_batch = [
        old_event,
        action(1, "2024-01-10 08:00"),
        duplicate_event,
        action(3, None),
    ]
    second_batch = [
        action(2, "2024-01-11 08:00"),
        action(4, "2024-01-11 23:30"),
        action(1, "2024-01-10 08:00", delay=2 * DAY),
        action(5, "2024-01-10 09:00", delay=2 * DAY),
    ]
    partial_source = write_source(tmp_path / "evening", feed_actions=first_batch)
    full_source = write_source(
        tmp_path / "final", feed_actions=first_batch + second_batch
    )
    load_arrivals(spark, jan(11), partial_source, target)
    table = FEED.table(spark, target)
    unaffected_folders = table.folders([jan(5)])
    corrupt_files(unaffected_folders)
    with crash_before_publishing(1):
        load_arrivals(spark, jan(12), full_source, target)
    for load_date in (jan(12), jan(30), jan(12)):
        load_arrivals(spark, load_date, full_source, target)
    compact_logs(spark, full_source, compacted_dir := str(tmp_path / "whole"))
    event_dates = [jan(10), jan(11), None]
    assert_rows_equal(
        table.read(event_dates), FEED.table(spark, compacted_dir).read(event_dates)
    )
    assert table.folders([jan(5)]) == unaffected_folders


def test_reads_prune_partitions_by_event_date_or_load_date(spark, stored):
    late_message = message(1, 2, "2024-01-29 08:00", delay=DAY)
    logs_dir = stored(
        message_actions=[message(1, 2, "2024-01-05"), message(3, 4, "2024-01-29 08:00")]
    )
    table = MESSAGES.table(spark, logs_dir)
    table.append(
        with_event_and_load_dates(
            spark.createDataFrame([late_message], to_ddl(MESSAGES.schema))
        )
    )
    corrupt_files(table.folders([jan(5)]))
    assert_rows_equal(kpis.sql_source(spark, logs_dir), [(jan(29), 2, 2, 1.0)])
    assert_rows_equal(kpis.message_trend(spark, logs_dir), [(jan(29), 2, 2, 1.0)])
    corrupt_files(table.folders([(jan(29), jan(29))]))
    assert_rows_equal(
        MESSAGES.read_loads(spark, logs_dir, Period.yesterday(jan(31))), [late_message]
    )
    assert MESSAGES.days(spark, logs_dir, Period.all_before(jan(31))) == {
        jan(5),
        jan(29),
    }


def test_morning_report_includes_merged_event(spark, tmp_path, target):
    export_rows = lines(["2\t1\t2024-01-30 09:00:00\tlike\t1\t25\tiOS"])
    source = write_source(
        tmp_path, feed_actions=[action(1, "2024-01-30 08:00")], feed_export=export_rows
    )
    copy_feed_events(spark, source, target)
    merge_feed_export(spark, f"{source}/feed_export.parquet", target)
    assert_rows_equal(kpis.feed_kpi_snapshot(spark, target), [(jan(30), 2, 1, 1, 1.0)])


def test_recovery_rerun_completes_after_crash_before_report_update(
    spark, stored, tmp_path, target
):
    reply = {"user_id": 2, "reciever_id": 1, "time": "2024-01-30 13:00:00", "os": "iOS"}
    view_lines = [
        f"{user}\t1\t2024-01-30 08:00:00\tview\t1\t25\tiOS" for user in (1, 2, 2, "x")
    ]
    logs_dir = stored(
        feed_actions=[action(1, "2024-01-30 08:00")],
        message_actions=[message(1, 2)],
        feed_export=lines(view_lines),
        message_export=lines([json.dumps(reply)]),
    )
    report = replace_days(spark, Period.all_before(jan(31)), logs_dir, target)
    recovery_args = (
        spark,
        at("2024-01-31 23:00"),
        str(tmp_path / "raw"),
        logs_dir,
        target,
    )
    with crash_before_publishing(7):
        recover_exports(*recovery_args)
    assert MESSAGES.read(spark, logs_dir).count() == 2
    recover_exports(*recovery_args)
    assert_rows_equal(
        FEED.read(spark, logs_dir).select("user_id", "loaded_at"),
        [(1, at("2024-01-30 08:00:05")), (2, at("2024-01-31 23:00"))],
    )
    assert_rows_equal(
        report.read().filter("dimension = 'os'"),
        [(jan(30), "os", "iOS", 2, 0, 2, 2, 2, 2)],
    )


def test_expiry_counts_each_row_once_after_crash_and_late_arrivals(
    spark, stored, target
):
    old_event = action(1, "2023-12-31 23:59:59")
    expired_date = date(2023, 12, 31)
    retained_events = [action(1, "2024-01-01 00:00"), action(1, None)]
    null_time_message = (*message(1, 2, None)[:-1], at("2023-12-31 08:00"))
    logs_dir = stored(
        feed_actions=[old_event, old_event, *retained_events],
        message_actions=[null_time_message],
    )
    table = FEED.table(spark, logs_dir)
    (expired_folder,), unaffected_folders = table.folders(
        [expired_date]
    ), table.folders([jan(1), None])
    with crash_before_publishing(2):
        expire_events(spark, jan(31), logs_dir, target)
    late_event = action(1, "2023-12-31 10:00", "like", delay=30 * DAY)
    table.append(
        with_event_and_load_dates(
            spark.createDataFrame([late_event], to_ddl(FEED.schema))
        )
    )
    for _ in range(2):
        assert expire_events(spark, jan(31), logs_dir, target) == []
        assert_rows_equal(
            archive_table(spark, target)
            .read()
            .select("log", "day", "rows", "views", "likes"),
            [("feed", expired_date, 3, 2, 1), ("messages", expired_date, 1, 0, 0)],
        )
    assert table.folders() == unaffected_folders and not Path(expired_folder).exists()
    assert_rows_equal(FEED.read(spark, logs_dir), retained_events)


def test_next_load_does_not_reingest_expired_rows(spark, tmp_path, target):
    late_event = action(1, "2023-12-01 08:00", delay=60 * DAY)
    source = write_source(tmp_path / "raw", feed_actions=[late_event])
    logs_dir = str(tmp_path / "logs")
    for run_date in (jan(30), jan(31)):
        load_arrivals(spark, run_date, source, logs_dir)
        expire_events(spark, run_date, logs_dir, target)
    assert_rows_equal(archive_table(spark, target).read().select("rows"), [(1,)])
    assert FEED.read(spark, logs_dir).isEmpty()


def test_erasure_resumes_after_crash_and_removes_ids_from_all_files(spark, stored):
    recent_event = action(1, "2024-01-20")
    clock_skew_event = action(2, "2023-12-01", delay=31 * DAY)
    logs_dir = stored(
        feed_actions=[
            action(9, "2023-12-31"),
            action(None, "2023-12-31"),
            recent_event,
            clock_skew_event,
        ],
        message_actions=[
            message(8, 1, "2023-12-20"),
            message(1, 8),
            message(1, 9),
            message(1, 7),
        ],
    )
    unaffected_folders = FEED.table(spark, logs_dir).folders([jan(20)])
    with crash_before_publishing(2):
        erase_dormant_accounts(spark, jan(31), logs_dir)
    assert erase_dormant_accounts(spark, jan(31), logs_dir) == []
    assert_rows_equal(
        FEED.read(spark, logs_dir),
        [action(None, "2023-12-31"), recent_event, clock_skew_event],
    )
    assert_rows_equal(
        MESSAGES.read(spark, logs_dir),
        [message(1, None), message(1, None), message(1, 7)],
    )
    assert FEED.table(spark, logs_dir).folders([jan(20)]) == unaffected_folders
    rows = [
        row
        for path in Path(logs_dir).rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert not {8, 9} & {
        row.get(column) for row in rows for column in ("user_id", "receiver_id")
    }
    folders_before = [log.table(spark, logs_dir).folders() for log in LOGS]
    erase_dormant_accounts(spark, jan(31), logs_dir)
    assert [log.table(spark, logs_dir).folders() for log in LOGS] == folders_before
