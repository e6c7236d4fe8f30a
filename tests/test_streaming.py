"""Tests for streaming jobs across batch boundaries, restarts and crashes."""

from datetime import timedelta
from itertools import count

import pytest

from pulsemill.jobs.activity_report import report_table
from pulsemill.operators.activity import build_message_edges
from pulsemill.plans import streams
from pulsemill.session import default_settings
from pulsemill.sources.logs import FEED, LOGS, MESSAGES
from pulsemill.sources.schemas import to_ddl
from pulsemill.sources.tables import Table
from pulsemill.streaming import activity_report, feed, kpis, messenger, unanswered
from pulsemill.streaming.activity_report import start_activity_report
from pulsemill.streaming.core import STREAM_SETTINGS
from pulsemill.streaming.replay import replay
from tests.support import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_publishing,
    jan,
    message,
    collect_sorted_rows,
    run_duckdb,
    write_rows,
    write_source,
)


def stored(table_factory):
    return lambda spark, target: table_factory(spark, target).read()


JOBS = {
    "feed kpis": (
        kpis.start_feed_kpis,
        stored(kpis.feed_kpi_table),
        streams.STREAM_FEED_KPIS_SQL,
    ),
    "intraday": (
        kpis.start_app_intraday,
        stored(kpis.app_intraday_table),
        streams.STREAM_APP_INTRADAY_SQL,
    ),
    "report": (
        start_activity_report,
        stored(report_table),
        streams.STREAM_ACTIVITY_REPORT_SQL,
    ),
    "landing": (
        feed.start_feed_landing,
        lambda spark, target: feed.get_landing_tables(spark, target).events.read(),
        streams.STREAM_FEED_DEDUP_SQL,
    ),
    "sessions": (
        feed.start_feed_sessions,
        stored(feed.session_table),
        streams.STREAM_FEED_SESSIONS_SQL,
    ),
    "contacts": (
        messenger.start_contact_totals,
        stored(messenger.contact_table),
        streams.STREAM_CONTACT_TOTALS_SQL,
    ),
    "bursts": (
        messenger.start_burst_alerts,
        stored(messenger.burst_table),
        streams.STREAM_MESSAGE_BURSTS_SQL,
    ),
    "unanswered": (
        unanswered.start_unanswered,
        stored(unanswered.unanswered_table),
        streams.STREAM_UNANSWERED_MESSAGES_SQL,
    ),
}

# These jobs write two tables per batch, so the crash is injected between the two writes.
TWO_WRITE_JOBS = ("report", "landing")


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a helper that writes one new file per log and runs a job on all available input."""
    file_counter = count()

    def write_and_process(job, actions=(), messages=()):
        file_name = f"{next(file_counter)}.parquet"
        for log, rows in ((FEED, actions), (MESSAGES, messages)):
            write_rows(tmp_path / f"{log.name}.parquet" / file_name, rows, log.schema)
        query = job(spark, str(tmp_path), target)
        query.awaitTermination()
        return query

    return write_and_process


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_across_batch_splits_and_crash(
    spark, odd_source, target, deliver, name
):
    job, read_output, sql = JOBS[name]

    def get_rows_loaded_between(start: str, end: str) -> list:
        predicate = f"loaded_at >= '{start}' AND loaded_at < '{end}'"
        return [
            collect_sorted_rows(
                run_duckdb(f"FROM {log.name} WHERE {predicate}", odd_source)
            )
            for log in LOGS
        ]

    deliver(job, *get_rows_loaded_between("1900-01-01", "2024-01-23 00:10:01"))
    with crash_before_publishing(2 if name in TWO_WRITE_JOBS else 1):
        deliver(
            job,
            *get_rows_loaded_between("2024-01-23 00:10:01", "2024-01-30 01:00:00.5"),
        )
    deliver(job, *get_rows_loaded_between("2024-01-30 01:00:00.5", "2100-01-01"))
    columns = run_duckdb(sql, odd_source).schema.names
    assert_matches_sql(read_output(spark, target).select(*columns), sql, odd_source)


@pytest.fixture
def counted_state(spark):
    config_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    with default_settings(spark, {config_key: "true"}):
        yield


@pytest.mark.usefixtures("counted_state")
def test_feed_kpis_accept_late_rows_until_cutoff_and_evict_expired_state(
    spark, target, deliver
):
    job, hour = kpis.start_feed_kpis, 3600
    deliver(job, [action(user_id, "2024-01-10 08:00") for user_id in range(20)])
    deliver(job, [action(1, "2024-01-11 10:59")])
    before_cutoff = [
        action(user_id, "2024-01-10 00:00", delay=35 * hour - 1) for user_id in (1, 50)
    ]
    deliver(job, [*before_cutoff, action(51, "2024-01-10 00:00", delay=35 * hour)])
    deliver(job, [action(1, "2024-01-20 08:00")])
    query = deliver(job, [action(1, "2024-01-20 09:00")])
    assert_rows_equal(
        kpis.feed_kpi_table(spark, target).read().select("day", "dau", "views"),
        [(jan(10), 21, 22), (jan(11), 1, 1), (jan(20), 1, 2)],
    )
    # Only the last day remains in state: one row for its single user and one for its totals.
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2]


def test_intraday_keeps_rows_from_lagging_source(spark, target, deliver):
    job = kpis.start_app_intraday
    deliver(job, [action(1, "2024-01-20 08:00")], [message(1, 2, "2024-01-10 08:00")])
    deliver(job, [action(1, "2024-01-21 08:00")])
    deliver(job, messages=[message(2, 1, "2024-01-10 08:14:59")])
    windows_df = kpis.app_intraday_table(spark, target).read([jan(10)])
    assert_rows_equal(windows_df.select("sender_users", "messages"), [(2, 2)])


def test_late_event_merges_sessions_across_midnight(spark, target, deliver):
    table = feed.session_table(spark, target)
    start = "2024-01-10 23:30"
    end = "2024-01-11 00:30"
    deliver(feed.start_feed_sessions, [action(1, start), action(1, end)])
    assert table.read().count() == 2
    deliver(
        feed.start_feed_sessions, [action(1, "2024-01-11 00:00", "like", delay=3600)]
    )
    assert_rows_equal(table.read(), [(1, at(start), at(end), 3, 2, 1, None)])
    deliver(feed.start_feed_sessions, [action(2, "2024-01-11 03:00")])
    assert_rows_equal(
        table.read().select("user_id", "end_date"), [(1, jan(11)), (2, None)]
    )


def test_unanswered_message_is_removed_after_reply(spark, target, deliver):
    job = unanswered.start_unanswered
    table = unanswered.unanswered_table(spark, target)
    deliver(
        job,
        messages=[message(1, 2, "2024-01-10 23:59"), message(4, 3, "2024-01-11 00:10")],
    )
    assert_rows_equal(table.read().select("user_id"), [(1,), (4,)])
    late_answered_message = message(3, 4, "2024-01-11 00:05", delay=3600)
    deliver(job, messages=[late_answered_message, message(5, 6, "2024-01-11 01:58")])
    deliver(job, messages=[message(2, 1, "2024-01-11 00:59", delay=3600)])
    assert_rows_equal(table.read().select("user_id"), [(2,), (4,), (5,)])


def test_landing_drops_week_old_duplicates_and_quarantines_invalid_rows(
    spark, target, deliver
):
    job = feed.start_feed_landing
    week = 168 * 3600
    event_time = "2024-01-10 08:00"
    deliver(job, [action(1, event_time), action(2, event_time, delay=-1)])
    deliver(job, [action(3, "2024-01-17 07:59")])
    deliver(job, [action(1, event_time, delay=week), action(4, event_time, delay=week)])
    deliver(job, [action(5, event_time, delay=week + 1), action(6, None)])
    landing_tables = feed.get_landing_tables(spark, target)
    assert_rows_equal(
        landing_tables.events.read().select("user_id"), [(1,), (3,), (4,)]
    )
    assert_rows_equal(
        landing_tables.quarantine.read().select("user_id", "reason"),
        [(2, "future_time"), (5, "too_late"), (6, "no_time")],
    )


def test_landing_is_stateless_and_prunes_partitions(
    spark, target, deliver, monkeypatch
):
    job = feed.start_feed_landing
    original_read = Table.read
    read_calls = []
    null_user_event = action(None, "2024-01-10 08:00", gender=None, os=None)
    deliver(job, [action(1, "2024-01-09 08:00"), null_user_event, null_user_event])
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, days: read_calls.append(days) or original_read(table, days),
    )
    query = deliver(
        job,
        [null_user_event, action(2, "2024-01-11"), action(3, "2024-01-09", delay=-1)],
    )
    assert not query.lastProgress.stateOperators
    assert read_calls == [{jan(10), jan(11)}]
    events_df = original_read(feed.get_landing_tables(spark, target).events)
    assert_rows_equal(events_df.select("user_id"), [(1,), (None,), (2,)])


def test_burst_is_detected_across_batches(spark, target, deliver):
    job = messenger.start_burst_alerts
    table = messenger.burst_table(spark, target)
    deliver(
        job,
        messages=[message(1, receiver, "2024-01-10 08:00") for receiver in range(9)],
    )
    assert table.read().isEmpty()
    deliver(
        job,
        messages=[message(1, receiver, "2024-01-10 08:09:59") for receiver in (8, 9)],
    )
    assert_rows_equal(table.read().drop("day"), [(1, at("2024-01-10 08:00"), 10, 11)])


def test_contact_totals_have_one_row_per_user_after_every_batch(spark, target, deliver):
    for rows, expected in (
        ([message(1, 2)], [(1, 0, 1, 0, 1), (2, 1, 0, 1, 0)]),
        ([message(1, 2), message(None, 2)], [(1, 0, 2, 0, 1), (2, 3, 0, 1, 0)]),
        ([message(1, 1, None)], [(1, 1, 3, 1, 2), (2, 3, 0, 1, 0)]),
    ):
        deliver(messenger.start_contact_totals, messages=rows)
        assert_rows_equal(Table.open(spark, target).read().drop("bucket"), expected)


def test_batch_recomputes_only_affected_users(spark):
    def build_user_edges(*pairs: tuple[int, int]):
        df = spark.createDataFrame(
            [message(*pair) for pair in pairs], to_ddl(MESSAGES.schema)
        )
        return activity_report.expand_edges_by_user(build_message_edges(df))

    deltas_df = activity_report.compute_message_deltas(
        build_user_edges((1, 2), (1, 2), (3, 4), (4, 3)), build_user_edges((2, 1))
    )
    assert_rows_equal(
        deltas_df.select("user_id", "messages_sent", "messages_received"),
        [(1, 2, 1), (2, 1, 2)],
    )


def test_activity_report_compacts_contacts_table(spark, target, deliver, monkeypatch):
    monkeypatch.setattr(activity_report, "BATCHES_PER_FOLD", 1)
    for pair in ((1, 2), (2, 1), (1, 2)):
        deliver(start_activity_report, messages=[message(*pair)])
    assert len(Table.open(spark, f"{target}/_contacts").folders()) == 1
    os_report_df = report_table(spark, target).read().filter("dimension = 'os'")
    assert_rows_equal(os_report_df, [(jan(30), "os", "iOS", 0, 0, 3, 3, 2, 2)])


@pytest.fixture(scope="module")
def two_days(tmp_path_factory):
    """Write source data with a session, a redelivery, a burst and a reply that span midnight."""
    before_midnight = "2024-01-29 23:58"
    after_midnight = "2024-01-30 00:02"
    return write_source(
        tmp_path_factory.mktemp("two_days"),
        feed_actions=[
            action(1, before_midnight),
            action(1, before_midnight, delay=600),
            action(1, after_midnight, "like"),
        ],
        message_actions=[
            *(
                message(1, n, (before_midnight, after_midnight)[n % 2])
                for n in range(12)
            ),
            message(2, 1, after_midnight),
        ],
    )


@pytest.mark.parametrize("step", ["day", "week"])
@pytest.mark.parametrize("name", JOBS)
def test_replay_output_is_independent_of_step_size(spark, two_days, target, name, step):
    job, read_output, sql = JOBS[name]
    replay(spark, job, LOGS, two_days, target, step)
    expected = run_duckdb(sql, two_days)
    assert expected.num_rows
    assert_rows_equal(
        read_output(spark, target).select(*expected.column_names), expected
    )


def test_running_job_ingests_new_files_without_changing_session_config(
    spark, tmp_path, target
):
    input_dir = tmp_path / "feed_actions.parquet"
    input_dir.mkdir()
    query = kpis.start_feed_kpis(
        spark, str(tmp_path), target, every=timedelta(seconds=1)
    )
    try:
        write_rows(
            tmp_path / "draft.parquet", [action(1, "2024-01-10 08:00")], FEED.schema
        )
        (tmp_path / "draft.parquet").rename(input_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert kpis.feed_kpi_table(spark, target).partitions() == {jan(10)}
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STREAM_SETTINGS
    )
