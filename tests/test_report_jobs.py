"""Tests for reruns, failures and restarts of the activity report jobs."""

from collections import Counter
from datetime import date

import pytest

from pulsemill.functions.slices import ATTRIBUTES
from pulsemill.jobs import activity_report as jobs
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS
from pulsemill.plans.report_loads import (
    ACTIVITY_REPORT_CATCH_UP_SQL,
    REPORT_HISTORY_REPAIR_SQL,
    activity_report_late_upsert,
)
from pulsemill.sources.schemas import ACTIVITY_REPORT
from tests.support import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    crash_before_publishing,
    jan,
    message,
    collect_sorted_rows,
    write_source,
)

DAY = 24 * 3600


def count_rows_per_day(table) -> Counter:
    return Counter(row[0] for row in collect_sorted_rows(table.read()))


def test_loading_day_without_events_creates_empty_table(spark, worked_example, target):
    table = jobs.load_yesterday(spark, jan(28), worked_example, target)
    assert table.exists()
    assert dict(table.read().dtypes) == ACTIVITY_REPORT
    assert table.read().isEmpty()


def test_loads_append_and_replace_days_removes_duplicates(
    spark, worked_example, target
):
    for run_date in (jan(30), jan(31), jan(31)):
        table = jobs.load_yesterday(spark, run_date, worked_example, target)
    assert count_rows_per_day(table) == {jan(29): 3, jan(30): 14}
    jobs.replace_days(spark, Period.yesterday(jan(31)), worked_example, target)
    assert count_rows_per_day(table) == {jan(29): 3, jan(30): 7}


def test_failed_load_commits_no_rows_and_can_be_retried(spark, worked_example, target):
    table = jobs.load_yesterday(spark, jan(30), worked_example, target)
    with crash_before_publishing(1):
        jobs.load_yesterday(spark, jan(31), worked_example, target)
    assert count_rows_per_day(table) == {jan(29): 3}
    jobs.load_yesterday(spark, jan(31), worked_example, target)
    assert count_rows_per_day(table) == {jan(29): 3, jan(30): 7}


def test_replace_days_drops_partitions_without_events_and_preserves_other_files(
    spark, odd_source, target
):
    table = jobs.import_history(spark, odd_source, target)
    window = Period.report_window(jan(31))
    dates_outside_window = [date(2023, 12, 11), date(2024, 2, 5)]
    folders_before = table.folders(dates_outside_window)
    assert jan(26) in table.partitions()
    first_run_rows = collect_sorted_rows(
        jobs.replace_days(spark, window, odd_source, target).read()
    )
    assert jan(26) not in table.partitions()
    assert table.folders(dates_outside_window) == folders_before
    assert_rows_equal(
        jobs.replace_days(spark, window, odd_source, target).read(), first_run_rows
    )


def test_history_import_is_idempotent(spark, odd_source, target):
    jobs.import_history(spark, odd_source, target)
    table = jobs.import_history(spark, odd_source, target)
    assert_matches_sql(table.read(), "FROM report_history", odd_source)


def test_catch_up_resumes_after_crash_and_is_idempotent(spark, odd_source, target):
    table = jobs.import_history(spark, odd_source, target)
    initial_partition_count = len(table.partitions())
    with crash_before_publishing(2):
        jobs.catch_up(spark, jan(31), odd_source, target, days_per_step=5)
    assert len(table.partitions()) == initial_partition_count + 5
    for _ in range(2):
        jobs.catch_up(spark, jan(31), odd_source, target)
        assert_matches_sql(table.read(), ACTIVITY_REPORT_CATCH_UP_SQL, odd_source)


@pytest.fixture
def late_source(tmp_path):
    feed_rows = [
        action(1, "2024-01-10 00:00", delay=47 * 3600 - 1),
        action(1, "2024-01-15 00:00", delay=47 * 3600),
        action(1, "2024-01-20 09:00"),
    ]
    late_message = message(2, 1, "2024-01-20 11:00", os="Android", delay=3 * DAY)
    message_rows = [message(1, 2, "2024-01-20 10:00"), late_message]
    return write_source(
        tmp_path / "late", feed_actions=feed_rows, message_actions=message_rows
    )


def test_late_message_upsert_counts_receivers_earlier_sent_messages(spark, late_source):
    changes_df = activity_report_late_upsert(spark, late_source).filter(
        "dimension = 'os'"
    )
    assert_rows_equal(
        changes_df.select("event_date", "dimension_value", "messages_sent", "change"),
        [
            (jan(10), "iOS", 0, "unchanged"),
            (jan(15), "iOS", 0, "inserted"),
            (jan(20), "iOS", 1, "updated"),
            (jan(20), "Android", 1, "inserted"),
        ],
    )


def test_late_correction_skips_earlier_arrivals_and_is_idempotent(
    spark, late_source, target
):
    period = Period.all_before(jan(31))
    jobs.replace_days(spark, period, late_source, target, on_time_only=True)
    table = jobs.correct_late_days(
        spark, period, late_source, target, loaded_since=jan(23)
    )
    assert table.partitions() == {jan(10), jan(20)}
    corrected_rows = collect_sorted_rows(
        jobs.correct_late_days(spark, period, late_source, target).read()
    )
    assert_rows_equal(
        jobs.correct_late_days(spark, period, late_source, target).read(),
        corrected_rows,
    )


def test_repair_is_idempotent(spark, odd_source, target):
    jobs.import_history(spark, odd_source, target)
    for _ in range(2):
        table = jobs.repair(spark, COMPLETE_DAYS, odd_source, target)
        assert_matches_sql(table.read(), REPORT_HISTORY_REPAIR_SQL, odd_source)


@pytest.mark.parametrize("job", [jobs.correct_late_days, jobs.repair])
def test_clock_skew_does_not_overwrite_history_for_expired_day(
    spark, tmp_path, target, job
):
    history = [(date(2023, 7, 1), name, "1", 900, 9, 9, 9, 9, 9) for name in ATTRIBUTES]
    clock_skew_event = action(1, "2023-07-01 10:00", delay=200 * DAY)
    source = write_source(
        tmp_path / "logs", feed_actions=[clock_skew_event], report_history=history
    )
    jobs.import_history(spark, source, target)
    assert_rows_equal(job(spark, COMPLETE_DAYS, source, target).read(), history)
