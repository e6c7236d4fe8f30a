"""Test activity counters and daily metrics against hand-computed values and invariants."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.operators import activity
from pulsemill.periods import Period
from pulsemill.plans import activity as plans
from pulsemill.plans import kpis
from pulsemill.sources.logs import read_logs
from tests.support import (
    action,
    assert_rows_equal,
    jan,
    message,
    collect_sorted_rows,
    write_source,
)


def test_user_activity_drops_one_way_messaging_and_repeats_received_counts_per_os(
    spark, worked_example
):
    logs = read_logs(spark, worked_example, Period.yesterday(jan(31)))
    assert_rows_equal(
        activity.aggregate_user_activity(*logs),
        [
            (jan(30), 1, 1, 25, "iOS", 2, 1, 2, 3, 2, 2),
            (jan(30), 2, 0, 25, "Android", 0, 0, 3, 1, 2, 1),
            (jan(30), 3, 1, 30, "Android", 1, 0, 0, 0, 0, 0),
            (jan(30), 5, 0, 40, "iOS", 0, 1, 0, 0, 0, 0),
            (jan(30), 6, 1, 40, "Android", 0, 0, 1, 1, 1, 1),
            (jan(30), 6, 1, 40, "iOS", 0, 0, 1, 1, 1, 1),
        ],
    )


def test_complete_user_activity_counts_each_user_once(spark, worked_example):
    logs = read_logs(spark, worked_example, Period.yesterday(jan(31)))
    assert_rows_equal(
        activity.aggregate_complete_user_activity(*logs).drop("event_date"),
        [
            (1, 2, 1, 2, 3, 2, 2),
            (2, 0, 0, 3, 1, 2, 1),
            (3, 1, 0, 0, 1, 0, 1),
            (4, 0, 0, 1, 0, 1, 0),
            (5, 0, 1, 0, 0, 0, 0),
            (6, 0, 0, 1, 2, 1, 2),
        ],
    )


def test_report_aggregates_user_activity_by_dimension(spark, worked_example):
    assert_rows_equal(
        plans.dimension_report(spark, worked_example),
        [
            (jan(30), "gender", "0", 0, 1, 3, 1, 2, 1),
            (jan(30), "gender", "1", 3, 1, 4, 5, 4, 4),
            (jan(30), "age", "25", 2, 1, 5, 4, 4, 3),
            (jan(30), "age", "30", 1, 0, 0, 0, 0, 0),
            (jan(30), "age", "40", 0, 1, 2, 2, 2, 2),
            (jan(30), "os", "Android", 1, 0, 4, 2, 3, 2),
            (jan(30), "os", "iOS", 2, 2, 3, 4, 3, 3),
        ],
    )


def test_null_attribute_forms_separate_group(spark, tmp_path):
    source = write_source(
        tmp_path,
        feed_actions=[
            action(1, "2024-01-30", gender=None),
            action(2, "2024-01-30", gender=0),
        ],
        message_actions=[message(1, 1, gender=None)],
    )
    assert plans.user_activity_daily(spark, source).count() == 2
    assert_rows_equal(
        plans.activity_by_gender(spark, source).drop("event_date", "dimension"),
        [(None, 1, 0, 1, 1, 1, 1), ("0", 1, 0, 0, 0, 0, 0)],
    )


def test_trend_covers_eight_days_and_has_null_ctr_without_views(spark, worked_example):
    assert_rows_equal(
        kpis.feed_kpi_trend(spark, worked_example),
        [(jan(23), 1, 0, 1, 0.0), (jan(29), 1, 1, 0, None), (jan(30), 3, 2, 3, 2 / 3)],
    )


def test_app_trend_keeps_only_days_present_in_both_logs(spark, worked_example):
    assert_rows_equal(
        kpis.app_trend(spark, worked_example),
        [
            (jan(23), 1, 0, 1, 0.0, 1.0, 0.0, 1, 1, 1.0),
            (jan(30), 3, 2, 3, 2 / 3, 1.0, 2 / 3, 4, 7, 1.75),
        ],
    )


def test_snapshot_returns_one_row_for_empty_day(spark, worked_example):
    assert_rows_equal(
        kpis.feed_kpi_snapshot(spark, worked_example, jan(28)), [(None, 0, 0, 0, None)]
    )


users = st.sampled_from([None, 1, 2, 3])
times = st.sampled_from(
    [None, "2024-01-29 00:00", "2024-01-29 23:59:59.9", "2024-01-30 00:00"]
)
attributes = {
    "gender": st.sampled_from([None, 0]),
    "os": st.sampled_from([None, "iOS", "ios"]),
}
actions = st.builds(
    action, users, times, st.sampled_from(["view", "like", "hide"]), **attributes
)
messages = st.builds(message, users, users, times, **attributes)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(actions, min_size=5), st.lists(messages, min_size=10))
def test_report_invariants(spark, tmp_path_factory, feed_rows, message_rows):
    source = write_source(
        tmp_path_factory.mktemp("laws"),
        feed_actions=feed_rows,
        message_actions=message_rows,
    )
    report_rows = collect_sorted_rows(
        activity.activity_report(*read_logs(spark, source))
    )

    daily_reports = [
        plans.dimension_report(spark, source, jan(day)) for day in (30, 31)
    ]
    assert_rows_equal(daily_reports[0].union(daily_reports[1]), report_rows)

    totals = {dimension: Counter() for dimension in ("gender", "age", "os")}
    for day, dimension, _, *counters in report_rows:
        totals[dimension].update(
            {(day, position): n for position, n in enumerate(counters)}
        )
        _, _, messages_received, messages_sent, users_received, users_sent = counters
        assert users_received <= messages_received and users_sent <= messages_sent
    assert totals["gender"] == totals["age"] == totals["os"]
