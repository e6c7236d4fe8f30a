"""Tests for lifetime user profiles, sessionization and user panel sampling."""

import math

import pytest
from pyspark.sql import functions as F

from pulsemill.jobs.logs import sample_panel
from pulsemill.jobs.profiles import PROFILE_SCHEMA, build_profiles, update_profiles
from pulsemill.operators.users import in_panel
from pulsemill.plans import users
from pulsemill.plans.sql_parts import COMBINED_LOGS
from pulsemill.sources.logs import LOGS
from tests.support import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_publishing,
    jan,
    message,
    collect_sorted_rows,
    get_sample_data_dir,
    write_source,
)


def test_profile_update_resumes_from_first_unprocessed_load_date(
    spark, tmp_path, target
):
    late_event_on_active_day = action(
        1, "2024-01-10 08:00", "like", delay=2 * 24 * 3600
    )
    source = write_source(
        tmp_path,
        feed_actions=[
            action(1, "2024-01-10 09:00"),
            action(2, "2024-01-11"),
            late_event_on_active_day,
        ],
        message_actions=[message(1, 3, "2024-01-13 10:00")],
    )
    table = build_profiles(spark, jan(10), source, target)
    with crash_before_publishing(2):
        update_profiles(spark, jan(13), source, target)
    assert table.progress() == "2024-01-11"
    update_profiles(spark, jan(12), source, target)
    assert_rows_equal(
        table.read().select("user_id", "active_days", "likes"), [(1, 1, 1), (2, 1, 0)]
    )
    for _ in range(2):
        profiles_df = (
            update_profiles(spark, jan(13), source, target)
            .read()
            .select(*PROFILE_SCHEMA)
        )
        assert_matches_sql(profiles_df, users.USER_PROFILE_UPSERT_SQL, source)


def test_row_loaded_after_profile_update_is_included_in_next_run(
    spark, tmp_path, target
):
    rows = [action(1, "2024-01-10 09:00"), action(2, "2024-01-11 09:00")]
    source = write_source(tmp_path / "evening", feed_actions=rows)
    build_profiles(spark, jan(9), source, target, buckets=3)
    update_profiles(spark, jan(10), source, target)
    source = write_source(
        tmp_path / "night", feed_actions=[*rows, action(3, "2024-01-11 23:30")]
    )
    table = update_profiles(spark, jan(11), source, target)
    assert_rows_equal(table.read().select("user_id", "views"), [(1, 1), (2, 1), (3, 1)])
    assert table.buckets == 3


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark, tmp_path):
    start = "2024-01-29 23:29:59"
    end = "2024-01-30 00:29:59"
    next_start = "2024-01-30 00:59:59.000001"
    source = write_source(
        tmp_path,
        feed_actions=[
            action(1, start),
            action(1, end, "like"),
            action(1, next_start, "share"),
        ],
        message_actions=[message(1, None, "2024-01-29 23:59:59")],
    )
    assert_rows_equal(
        users.user_sessions(spark, source),
        [
            (1, at(start), at(end), 3, 1, 1, 1),
            (1, at(next_start), at(next_start), 1, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("stride", [1, 10, 2**32])
def test_panel_sampling_rate_is_independent_of_id_stride(spark, stride):
    num_users = 100_000
    ids_df = spark.range(num_users).select((F.col("id") * stride).alias("user_id"))
    assert abs(ids_df.filter(in_panel(0.1)).count() - num_users / 10) <= 4 * math.sqrt(
        0.09 * num_users
    )
    assert ids_df.filter(in_panel(0.05) & ~in_panel(0.1)).isEmpty()


@pytest.mark.parametrize(("data", "share"), [("sample", 0.1), ("odd", 0.5)])
def test_panel_includes_all_rows_for_sampled_users(
    spark, odd_source, target, data, share
):
    source = get_sample_data_dir("sf0.001") if data == "sample" else odd_source
    panel_df = users.user_panel_sample(spark, source, share)
    user_filter = f"user_id IN {[row[0] for row in collect_sorted_rows(panel_df)]}"
    counts_sql = f"""
        SELECT user_id, count(*) FILTER (log = 'feed') AS feed_rows,
               count(*) FILTER (log = 'messages') AS message_rows
        FROM {COMBINED_LOGS} WHERE {user_filter} GROUP BY 1"""
    assert not panel_df.isEmpty()
    assert_matches_sql(panel_df, counts_sql, source)
    sample_panel(spark, source, target, share)
    for log in LOGS:
        assert_matches_sql(
            log.read(spark, target), f"FROM {log.name} WHERE {user_filter}", source
        )
