"""Test plan edge cases on small inputs with hand-computed expected results."""

import math
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from pulsemill.functions.stats import two_sided_p_value
from pulsemill.periods import Period
from pulsemill.plans.registry import discover_plans
from tests.support import action, assert_rows_equal, at, jan, message, write_source

PLANS = discover_plans()
HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named plan on the given feed and message rows."""
    run_ids = count()

    def run_plan(name: str, feed=(), messages=(), tables=None, **kwargs):
        source_dir = tmp_path / str(next(run_ids))
        source = write_source(
            source_dir, feed_actions=feed, message_actions=messages, **tables or {}
        )
        return PLANS[name].run(spark, source, **kwargs)

    return run_plan


def jan_timestamp(day: int, time: str = "12:00") -> str:
    return f"2024-01-{day:02d} {time}"


def view(user, day: int, time: str = "12:00", **kwargs) -> tuple:
    return action(user, jan_timestamp(day, time), **kwargs)


def like(user, day: int, time: str = "12:00", **kwargs) -> tuple:
    return action(user, jan_timestamp(day, time), "like", **kwargs)


def sent(sender, receiver, day: int, time: str = "12:00", **kwargs) -> tuple:
    return message(sender, receiver, jan_timestamp(day, time), **kwargs)


def assert_selected_rows(df, columns: str, *expected: tuple) -> None:
    assert_rows_equal(df.select(*columns.split()), expected)


def test_rolling_windows_span_seven_and_thirty_days(run):
    feed = [view(1, 1), view(2, 7), view(2, 8), view(None, 9), view(2, 30)]
    assert_selected_rows(
        run("rolling_active_users", feed, [sent(3, 4, 31)]),
        "day dau wau mau stickiness",
        (jan(1), 1, 1, 1, 1.0),
        (jan(7), 1, 2, 2, 0.5),
        (jan(8), 1, 1, 2, 0.5),
        (jan(30), 1, 1, 2, 0.5),
        (jan(31), 1, 2, 2, 0.5),
    )


def test_product_overlap_ignores_received_messages(run):
    feed = [view(1, 5), like(2, 5), view(4, 5, kind="hide")]
    messages = [sent(2, 1, 5), sent(3, 9, 5)]
    assert_selected_rows(
        run("product_overlap_daily", feed, messages),
        "segment users share views likes messages",
        ("feed_only", 2, 0.5, 1, 0, 0),
        ("both", 1, 0.25, 0, 1, 1),
        ("messenger_only", 1, 0.25, 0, 0, 1),
    )


def test_cohorts_start_within_period_and_include_zero_retention_days(run):
    feed = [view(1, 4), view(1, 5), view(1, 7), view(2, 5)]
    assert_selected_rows(
        run("retention_cohorts", feed, [sent(1, 2, 7)], period=Period(jan(5), jan(7))),
        "product cohort_day day_number cohort_users retained_users retention",
        ("feed", jan(5), 0, 2, 2, 1.0),
        ("feed", jan(5), 1, 2, 0, 0.0),
        ("feed", jan(5), 2, 2, 1, 0.5),
        ("messenger", jan(7), 0, 1, 1, 1.0),
    )


def test_churn_and_reactivation_use_calendar_weeks(run):
    feed = [view(1, 7, "23:59:59"), view(1, 15), view(2, 1), view(2, 8, "00:00")]
    assert_selected_rows(
        run("weekly_audience_flow", feed, period=Period(jan(1), jan(28))),
        "week_start active_users new_users retained_users returned_users gone_users",
        (jan(1), 2, 2, 0, 0, 0),
        (jan(8), 1, 0, 1, 0, 1),
        (jan(15), 1, 0, 0, 1, 1),
        (jan(22), 0, 0, 0, 0, 1),
    )


def test_longest_streak_breaks_ties_by_earliest_start(run):
    feed = [view(1, day) for day in (3, 4, 29, 31)] + [view(2, 29)]
    assert_selected_rows(
        run("activity_streaks", feed, [sent(1, 2, 30)]),
        "user_id active_days longest_streak longest_start current_streak",
        (1, 4, 2, jan(3), 2),
        (2, 1, 1, jan(29), 0),
    )


def test_power_user_curve_covers_28_days(run):
    feed = [view(1, 2), view(1, 3), like(2, 3), view(3, 30), view(3, 31)]
    assert_selected_rows(
        run("power_user_curve", feed, [sent(2, 1, 30)]),
        "active_days users views likes messages",
        (1, 2, 2, 0, 0),
        (2, 1, 0, 1, 1),
    )


def test_funnel_allows_equal_timestamps_and_excludes_168_hour_boundary(run):
    feed = [view(user, 1) for user in range(4)]
    feed += [like(0, 1), like(1, 2), like(2, 8), like(3, 1, "11:59")]
    messages = [sent(0, 9, 1), sent(1, 9, 1, "13:00"), sent(1, 9, 8), sent(3, 9, 2)]
    assert_selected_rows(
        run("messenger_adoption_funnel", feed, messages),
        "cohort_day viewed liked messaged conversion",
        (jan(1), 4, 2, 1, 0.25),
    )


def test_percentiles_use_nearest_rank_and_include_zeros(run):
    feed = [view(user, 5) for user in range(10) for _ in range(user)] + [like(0, 5)]
    assert_selected_rows(
        run("engagement_percentiles", feed),
        "metric users p50 p90 p99 max_value mean_value",
        ("views", 10, 4, 8, 9, 9, 4.5),
        ("likes", 10, 0, 0, 1, 1, 0.1),
    )


def test_outliers_exceed_ten_times_lower_median(run):
    feed = [view(1, 5), view(2, 5), *[view(3, 5)] * 10, *[view(4, 5)] * 10]
    assert_selected_rows(
        run("outlier_accounts", feed, [sent(4, 3, 5)]),
        "user_id events median_events share",
        (4, 11, 1, 11 / 23),
    )


def test_top_users_break_ties_by_id(run):
    top_users_df = run(
        "top_users_daily",
        [view(user, 5) for user in [*range(1, 13), 12]],
        [sent(None, 7, 5)],
    )
    assert_selected_rows(
        top_users_df,
        "metric position user_id value",
        ("views", 1, 12, 2),
        ("messages_received", 1, 7, 1),
        *[("views", user + 1, user, 1) for user in range(1, 10)],
    )


def test_exactly_three_standard_deviations_is_not_anomalous(run):
    daily_counts = enumerate([0, 0, 0, 1, 2, 2, 2, 4], start=1)
    feed = [
        row for day, n in daily_counts for row in [view(1, day), like(1, day)] * n
    ] + [like(1, 8)]
    hourly_df = run(
        "intraday_anomalies", feed, [sent(1, 2, 8)], period=Period(jan(1), jan(8))
    )
    assert_selected_rows(
        hourly_df.filter("hour(hour_start) = 12 AND metric <> 'users'"),
        "metric value baseline_mean baseline_sd is_anomaly",
        ("views", 4, 1.0, 1.0, False),
        ("likes", 5, 1.0, 1.0, True),
        ("messages", 1, 0.0, 0.0, True),
    )


def test_top_posts_break_ties_by_likes_then_id(run):
    feed = [view(user, 5, post=post) for post in (1, 2, 3) for user in (None, 1)]
    assert_selected_rows(
        run("top_posts_daily", [*feed, like(2, 5, post=3), like(2, 5, post=4)]),
        "position post_id views likes viewers ctr",
        (1, 3, 2, 1, 1, 0.5),
        (2, 1, 2, 0, 1, 0.0),
        (3, 2, 2, 0, 1, 0.0),
    )


def test_like_is_attributed_to_latest_view_at_or_before_it(run):
    views = [view(1, 5, "10:00"), view(1, 5), view(1, 5, "08:00", post=2)]
    likes = [like(1, 5, "09:00"), like(1, 5, "10:00:59.9"), like(1, 5), like(1, 5)]
    assert_selected_rows(
        run("like_attribution", views + likes),
        "view_time seconds_to_like",
        (None, None),
        (at(jan_timestamp(5, "10:00")), 59),
        (at(jan_timestamp(5)), 0),
    )


def test_post_age_counts_complete_24_hour_periods(run):
    feed = [
        like(1, 5),
        view(1, 6, "11:59:59"),
        view(1, 6),
        view(1, 9, post=2),
        like(1, 8),
    ]
    assert_selected_rows(
        run("post_attention_decay", feed),
        "age_days posts views likes ctr cumulative_view_share",
        (0, 2, 2, 1, 0.5, 2 / 3),
        (1, 1, 1, 0, 0.0, 1.0),
        (3, 1, 0, 1, None, 1.0),
    )


def test_ctr_change_decomposes_into_rate_and_mix_effects(run):
    feed = [*[view(1, 5)] * 4, like(1, 5), view(1, 6), like(1, 6)]
    feed += [view(2, 6, os=None), like(2, 6, os=None)]
    assert_selected_rows(
        run("ctr_change_breakdown", feed).filter("dimension = 'os'"),
        "day dimension_value contribution rate_effect mix_effect",
        (jan(6), "iOS", 0.25, 0.375, -0.125),
        (jan(6), None, 0.5, 0.0, 0.5),
    )


def test_single_user_slice_has_null_confidence_interval(run):
    feed = [
        view(1, 30),
        like(1, 30),
        view(2, 30),
        view(3, 30, os="x"),
        like(4, 30, os="y"),
    ]
    assert_selected_rows(
        run("ctr_confidence_by_slice", feed).filter("dimension = 'os'"),
        "dimension_value users ctr std_error ci_low ci_high",
        ("iOS", 2, 0.5, 0.5, -0.48, 1.48),
        ("x", 1, 0.0, None, None, None),
    )


def test_conversation_pairs_list_smaller_id_first(run):
    messages = [
        sent(2, 1, 5),
        sent(2, 1, 5),
        sent(1, 2, 7),
        sent(3, 1, 6),
        sent(1, 1, 6),
    ]
    assert_selected_rows(
        run("conversation_pairs", messages=messages),
        "user_a user_b messages_ab messages_ba first_time last_time active_days is_mutual",
        (1, 2, 1, 2, at(jan_timestamp(5)), at(jan_timestamp(7)), 2, True),
        (1, 3, 0, 1, at(jan_timestamp(6)), at(jan_timestamp(6)), 1, False),
    )


def test_new_contact_answer_rate_is_null_until_seven_day_window_closes(run):
    messages = [
        sent(1, 2, 23),
        sent(2, 1, 30),
        sent(1, 3, 23),
        sent(3, 1, 30, "12:00:01"),
    ]
    messages += [sent(4, 5, 24), sent(5, 4, 24, "13:00"), message(5, 4, "1970-01-01")]
    assert_selected_rows(
        run("new_contacts_daily", messages=messages),
        "day opened answered answer_rate is_final",
        (jan(23), 2, 1, 0.5, True),
        (jan(24), 1, 1, None, False),
    )


def test_reply_window_is_zero_to_24_hours_inclusive(run):
    messages = [sent(1, 2, 5), sent(2, 1, 6), sent(2, 1, 6), sent(2, 1, 6, "13:00")]
    messages += [sent(3, 4, 5), sent(4, 3, 6, "12:00:01"), sent(6, 5, 6), sent(5, 6, 6)]
    assert_selected_rows(
        run("reply_times_daily", messages=messages),
        "day replies repliers p50_seconds p90_seconds",
        (jan(6), 2, 2, 0, 24 * HOUR),
    )


def test_receiver_attributes_are_as_of_message_time_with_ties_broken_by_max(run):
    feed = [
        view(2, 5, gender=0, age=60),
        view(2, 5, gender=1, age=30),
        view(2, 6, age=31),
    ]
    messages = [sent(1, 2, 4), sent(1, 2, 5), sent(1, 2, 5), sent(3, 2, 6, "11:59")]
    assert_selected_rows(
        run("message_flow_by_dimension", feed, messages).filter("dimension = 'age'"),
        "sender_value receiver_value messages senders",
        ("25", None, 1, 1),
        ("25", "30", 3, 2),
    )


def test_clustering_counts_only_mutual_contacts(run):
    pairs = [(1, 2), (2, 3), (1, 3), (1, 4)]
    messages = [sent(*edge, 5) for pair in pairs for edge in (pair, pair[::-1])] + [
        sent(4, 2, 5)
    ]
    assert_selected_rows(
        run("contact_clustering", messages=messages),
        "user_id contacts triangles clustering",
        (1, 3, 1, 1 / 3),
        (2, 2, 1, 1.0),
        (3, 2, 1, 1.0),
        (4, 1, 0, None),
    )


def test_quality_rules_count_failures_independently(run):
    feed = [view(None, 30), view(None, 30, delay=9), action(1, None, None)]
    feed += [view(2, 30, delay=-1, age=None)]
    feed += [view(3, 30, os="я" * 50, delay=0), view(3, 30, os="я" * 51)]
    failures = {
        "null_user": 2,
        "unknown_os": 2,
        "repeated": 1,
        "null_time": 1,
        "future_time": 1,
    }
    failures |= {"null_attribute": 1, "long_os": 1, "unknown_action": 1}
    assert_selected_rows(
        run("log_quality_daily", feed),
        "log load_date rule failed_rows total_rows",
        *[
            ("feed", jan(30), rule, failed_rows, 6)
            for rule, failed_rows in failures.items()
        ],
    )


LATE_ROWS = [
    view(1, 29, "00:00", delay=35 * HOUR - 1),
    view(1, 29, "00:00", delay=35 * HOUR),
    like(2, 29, "00:00", delay=47 * HOUR),
]


def test_row_loaded_exactly_at_cutoff_is_late(run):
    assert_selected_rows(
        run("late_arrival_impact", LATE_ROWS),
        "event_date total_rows users rows_after_report rows_after_load users_missed",
        (jan(29), 3, 2, 2, 1, 1),
    )


def test_late_rows_appear_in_next_day_restatement(run):
    assert_selected_rows(
        run("feed_report_restatements", LATE_ROWS),
        "day run_date dau views likes",
        (jan(29), jan(30), 1, 1, 0),
        (jan(29), jan(31), 2, 2, 1),
    )


def test_audit_reports_first_matching_status(run):
    def build_history_rows(day: int, *dimensions: str) -> list[tuple]:
        return [(jan(day), name, None, 1, 0, 0, 0, 0, None) for name in dimensions]

    all_dims = ("gender", "age", "os")
    history = (
        build_history_rows(26, *all_dims)
        + build_history_rows(27, *all_dims)
        + build_history_rows(28, "age")
        + build_history_rows(29, "gender") * 2
    )
    feed = [like(1, 27), view(1, 28)]
    assert_selected_rows(
        run("report_history_audit", feed, tables={"report_history": history}),
        "event_date stored_rows surplus_rows stored_views log_views status",
        (jan(26), 3, 0, 1, None, "ok"),
        (jan(27), 3, 0, 1, 0, "stale"),
        (jan(28), 1, 0, 0, 1, "unbalanced"),
        (jan(29), 2, 1, 2, None, "repeated"),
        (jan(30), 0, 0, 0, None, "missing"),
    )


def test_log_without_events_yields_zero_counts_and_null_rates(run):
    feed = [view(1, 5), view(None, 5), like(2, 5)]
    messages = [sent(2, 1, 5), sent(3, 1, 5), sent(None, 1, 6)]
    assert_selected_rows(
        run("app_kpi_history", feed, messages),
        "day users views ctr likes_per_user sender_users messages_per_user app_users",
        (jan(5), 2, 2, 0.5, 0.5, 2, 1.0, 3),
        (jan(6), 0, 0, None, None, 0, None, 0),
    )


def test_user_is_counted_under_each_of_their_dimension_values(run):
    feed = [view(1, 5), like(1, 5), view(1, 5, os=None)]
    messages = [sent(1, 2, 5, os="ios")] * 2
    assert_selected_rows(
        run("kpi_by_dimension", feed, messages).filter("dimension = 'os'"),
        "dimension_value users views ctr sender_users messages_per_user",
        ("iOS", 1, 1, 1.0, 0, None),
        (None, 1, 1, 0.0, 0, None),
        ("ios", 0, 0, None, 1, 2.0),
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    cube_df = run(
        "activity_cube", [view(1, 1), view(1, 7, gender=None)], [sent(2, 1, 3)]
    )
    assert_selected_rows(
        cube_df.filter("grouped_by IN ('all', 'gender')"),
        "week_start grouped_by gender users views messages",
        (jan(1), "all", None, 2, 2, 1),
        (jan(1), "gender", 1, 2, 1, 1),
        (jan(1), "gender", None, 1, 1, 0),
    )


def test_local_days_handle_half_hour_offsets_and_dst(run):
    local_days_df = run(
        "feed_kpi_local_days",
        [view(1, 5, "04:30"), view(2, 5, "18:30"), action(3, "2023-07-05 04:30")],
    )
    assert_selected_rows(
        local_days_df.filter("time_zone <> 'UTC'"),
        "time_zone day dau",
        *[("Asia/Kolkata", day, 1) for day in (jan(5), jan(6), date(2023, 7, 5))],
        *[("America/New_York", day, 1) for day in (jan(4), jan(5), date(2023, 7, 5))],
    )


def test_period_changes_use_calendar_day_offsets(run):
    feed = [view(1, 1), view(1, 1), like(1, 7), view(1, 8), view(1, 8), view(1, 8)]
    assert_selected_rows(
        run("kpi_period_change", feed).filter("metric = 'views'"),
        "day value day_before week_before day_change week_change",
        (jan(1), 2.0, None, None, None, None),
        (jan(7), 0.0, None, None, None, None),
        (jan(8), 3.0, 0.0, 2.0, None, 0.5),
    )


def test_weekly_report_joins_sent_and_received_counts_across_days(run):
    messages = [sent(1, 2, 1), sent(1, 2, 2), sent(3, 1, 7), sent(2, 1, 8)]
    assert_selected_rows(
        run("activity_report_weekly", [view(5, 3)], messages).filter(
            "dimension = 'os'"
        ),
        "week_start views messages_received messages_sent users_received users_sent",
        (jan(1), 1, 1, 2, 1, 1),
    )


def test_reconciliation_reports_dropped_and_double_counted_messages(run):
    messages = [sent(1, 2, 5), sent(1, 2, 5, os=None), sent(3, 1, 5), sent(None, 1, 5)]
    assert_selected_rows(
        run("message_count_reconciliation", messages=messages),
        "sent sent_lost received received_lost received_repeated reported_sent reported_received",
        (3, 1, 4, 2, 2, 2, 4),
    )


def test_new_version_starts_when_end_of_day_attributes_change(run):
    feed = [
        view(1, 1, age=None),
        view(1, 3, age=None),
        view(1, 3, "08:00"),
        view(1, 5, age=None),
    ]
    assert_selected_rows(
        run("user_attribute_history", feed, [sent(1, 2, 5)]),
        "version age valid_from valid_to",
        (1, None, jan(1), jan(5)),
        (2, 25, jan(5), None),
    )


SESSION_EVENTS = [
    view(1, 5, "23:50"),
    view(1, 6, "00:20"),
    view(1, 5, "08:00"),
    view(2, 5, "23:55:30"),
]


def test_session_is_attributed_to_its_start_date(run):
    assert_selected_rows(
        run("session_kpis_daily", SESSION_EVENTS),
        "day sessions users sessions_per_user seconds_per_user p50_seconds p90_seconds",
        (jan(5), 3, 2, 1.5, 900.0, 0, 1800),
    )


def test_session_spanning_midnight_counts_toward_concurrency_on_both_days(run):
    assert_selected_rows(
        run("peak_concurrency_daily", SESSION_EVENTS),
        "day peak_users peak_minute",
        (jan(5), 2, at(jan_timestamp(5, "23:55"))),
        (jan(6), 1, at(jan_timestamp(6, "00:00"))),
    )


# User 5 is assigned to both groups, and user 6 is assigned after the analysis period.
GROUPS = [
    (1, "control", 15),
    (1, "control", 20),
    (2, "control", 15),
    (3, "b", 15),
    (4, "b", 15),
]
GROUPS += [(5, "b", 15), (5, "control", 16), (6, "b", 31), (4, None, 1)]
EXPERIMENT = {
    "experiment_groups": [
        (user, "e", group, at(jan_timestamp(day))) for user, group, day in GROUPS
    ]
}


def test_experiment_ctr_counts_events_from_assignment_time(run):
    feed = [view(user, 15) for user in range(1, 7)] + [
        like(user, 16) for user in (1, 3, 4, 5)
    ]
    assert_selected_rows(
        run(
            "experiment_ctr_test",
            [*feed, like(2, 15, "11:59"), like(2, 31)],
            tables=EXPERIMENT,
        ),
        "group_name users views likes std_error ctr_diff z_score p_value",
        ("control", 2, 2, 1, 0.5, None, None, None),
        ("b", 2, 2, 2, 0.0, 0.5, 1.0, 0.31731050786291415),
    )


def test_scorecard_applies_cuped_with_336_hour_pre_period(run):
    pre_period = [
        view(2, 1),
        view(2, 1, "11:59"),
        view(3, 14),
        view(4, 14),
        view(4, 15, "11:59"),
    ]
    post_period = [view(user, 15) for user in (2, 2, 3, 3, 4, 4, 4, 4)]
    scorecard_df = run(
        "experiment_scorecard",
        pre_period + post_period,
        [sent(3, 1, 16)] * 2,
        EXPERIMENT,
    )
    assert_selected_rows(
        scorecard_df.filter("metric IN ('views', 'users_sent')"),
        "metric group_name users mean_value adjusted_mean std_error effect",
        ("views", "control", 2, 1.0, 2.0, 0.0, None),
        ("views", "b", 2, 3.0, 2.0, 0.0, 0.0),
        ("users_sent", "control", 2, 0.0, 0.0, 0.0, None),
        ("users_sent", "b", 2, 0.5, 0.5, 0.5, 0.5),
    )


def test_p_values_match_erfc(spark):
    z_scores = [0.0, 1e-9, 1.4e-4, 1.5e-4, 0.01, -0.5, 1.96, 4.0, 7.0, 7.2, -1e9]
    df = spark.createDataFrame([*zip(z_scores), (None,)], "z double")
    assert_rows_equal(
        df.select("z", two_sided_p_value(F.col("z"))),
        [
            *((z, max(math.erfc(abs(z) / math.sqrt(2)), 1e-12)) for z in z_scores),
            (None, None),
        ],
    )
