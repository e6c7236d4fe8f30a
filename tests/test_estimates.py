"""Test that estimates match exact results within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.jobs.sketches import store_user_sketches
from pulsemill.operators import sketches
from pulsemill.operators.ctr import compute_bootstrap_interval
from pulsemill.periods import Period
from pulsemill.plans import estimates
from pulsemill.plans.defaults import REPORT_WINDOW
from pulsemill.plans.feed import ctr_bootstrap_interval
from pulsemill.plans.sql_parts import (
    COMBINED_LOGS,
    IN_REPORT_WINDOW,
    LIKES,
    USER_EVENTS,
    VIEWS,
    unpivot_dimensions_sql,
)
from pulsemill.sources.logs import FEED
from tests.support import (
    action,
    jan,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
    write_source,
)


@pytest.fixture(params=["sample", "odd"])
def source(request, odd_source):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else odd_source


def collect_by_key(result, num_key_cols: int) -> dict:
    return {
        row[:num_key_cols]: row[num_key_cols:] for row in collect_sorted_rows(result)
    }


def assert_counts_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2), key


def test_rolling_active_users(spark, source):
    sql = f"""
        WITH active AS (
            SELECT DISTINCT unnest([if(log = 'feed', 'feed', 'messenger'), 'app']) AS product,
                   day, user_id FROM {USER_EVENTS})
        SELECT d.product, d.day, count(DISTINCT user_id) FILTER (a.day = d.day),
               count(DISTINCT user_id) FILTER (a.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT product, day FROM active) d
        JOIN active a ON a.product = d.product AND a.day BETWEEN d.day - 29 AND d.day
        GROUP BY 1, 2"""
    estimated_df = estimates.approx_rolling_active_users(spark, source)
    assert_counts_close(
        collect_by_key(estimated_df, 2), collect_by_key(run_duckdb(sql, source), 2)
    )


def test_stored_sketches_persist_after_logs_expire(
    spark, worked_example, tmp_path, target
):
    for period in (Period(jan(20), jan(29)), Period(jan(29), jan(30))):
        store_user_sketches(spark, worked_example, target, period)
    late_row_source = write_source(
        tmp_path / "later", feed_actions=[action(9, "2024-01-23")]
    )
    stored_df = store_user_sketches(spark, late_row_source, target).read()
    assert stored_df.count() == stored_df.select("log", "day").distinct().count()
    assert collect_by_key(sketches.estimate_rolling_active_users(stored_df), 2)[
        "app", jan(29)
    ] == (1, 4, 4)


def test_slice_reach(spark, source):
    sql = f"""
        SELECT date_trunc('week', time)::DATE, dimension, dimension_value, count(*),
               count(DISTINCT user_id), count(DISTINCT receiver_id),
               count(DISTINCT (user_id, receiver_id))
        FROM {unpivot_dimensions_sql("message_actions")}
        WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""
    estimated_df = estimates.approx_slice_reach(spark, source)
    assert_counts_close(
        collect_by_key(estimated_df, 4), collect_by_key(run_duckdb(sql, source), 4)
    )


def test_delay_percentiles(spark, source):
    sql = f"""
        SELECT log, loaded_at::DATE, count(*),
               list_sort(list((epoch_us(loaded_at) - epoch_us(time)) // 1000000))
        FROM {COMBINED_LOGS} WHERE time <= loaded_at GROUP BY ALL"""
    estimated = collect_by_key(estimates.approx_delay_percentiles(spark, source), 3)
    exact = collect_by_key(run_duckdb(sql, source), 3)
    assert estimated.keys() == exact.keys()
    for key, (delays,) in exact.items():
        for percentile, value in zip((50, 95, 99), estimated[key], strict=True):
            min_rank = max(math.floor(len(delays) * (percentile - 0.5) / 100), 1)
            max_rank = math.ceil(len(delays) * (percentile + 0.5) / 100)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_heavy_hitters(spark, source):
    sql = """
        SELECT role, id, count(*), (sum(count(*)) OVER (PARTITION BY role))::BIGINT FROM (
            SELECT unnest(['feed_user', 'post']) AS role, unnest([user_id, post_id]) AS id
            FROM feed_actions
            UNION ALL
            SELECT unnest(['sender', 'receiver']), unnest([user_id, receiver_id])
            FROM message_actions)
        WHERE id IS NOT NULL GROUP BY 1, 2"""
    estimated = collect_by_key(estimates.approx_heavy_hitters(spark, source), 2)
    exact = collect_by_key(run_duckdb(sql, source), 2)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.005 * total
    } <= estimated.keys()
    for key, (estimated_count, reported_total) in estimated.items():
        row_count, total = exact[key]
        assert reported_total == total
        assert row_count >= 0.0025 * total >= abs(estimated_count - row_count)


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    user_col = (
        F.when(F.col("id") % 200 == 0, -1).otherwise(F.col("id")).alias("user_id")
    )
    log_df = spark.range(num_rows).select(
        user_col, F.col("id").alias("post_id"), user_col.alias("receiver_id")
    )
    estimated = collect_by_key(sketches.find_heavy_hitters(log_df, log_df.limit(0)), 2)
    assert estimated == {
        ("feed_user", -1): (pytest.approx(num_rows / 200, abs=num_rows / 400), num_rows)
    }


def test_bootstrap_interval_matches_numpy_resampling(spark):
    source = get_sample_data_dir("sf0.01")
    sql = f"""
        SELECT time::DATE AS day, user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed_actions
        WHERE {IN_REPORT_WINDOW} AND user_id IS NOT NULL AND action IN ('view', 'like')
        GROUP BY ALL ORDER BY ALL"""
    intervals = collect_by_key(ctr_bootstrap_interval(spark, source), 1)
    users_by_day = run_duckdb(sql, source).to_pandas().groupby("day")
    assert len(intervals) == len(users_by_day) == 8
    for day, users in users_by_day:
        views = users.views.to_numpy()
        likes = users.likes.to_numpy()
        sample_indices = np.random.default_rng(0).integers(
            len(users), size=(20_000, len(users))
        )
        resampled_ctrs = likes[sample_indices].sum(axis=1) / views[sample_indices].sum(
            axis=1
        )
        quantiles = np.quantile(resampled_ctrs, [0.005, 0.055, 0.945, 0.995])
        num_users, ctr, ci_low, ci_high = intervals[day,]
        assert (num_users, ctr) == (len(users), likes.sum() / views.sum())
        assert (
            quantiles[0] <= ci_low <= quantiles[1]
            and quantiles[2] <= ci_high <= quantiles[3]
        )


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_source):
    feed_df = FEED.read(spark, odd_source, REPORT_WINDOW)
    assert collect_sorted_rows(
        compute_bootstrap_interval(feed_df)
    ) == collect_sorted_rows(compute_bootstrap_interval(feed_df.repartition(7)))


def test_bootstrap_skips_days_and_resamples_without_views(spark, tmp_path):
    rows = [
        action(1, "2024-01-29", "like"),
        action(None, "2024-01-29"),
        action(2, None),
    ]
    rows += [
        action(1, "2024-01-30", kind) for kind in ("view", "view", "like", "share")
    ]
    intervals_df = ctr_bootstrap_interval(
        spark, write_source(tmp_path, feed_actions=rows)
    )
    assert collect_sorted_rows(intervals_df) == [(jan(30), 1, 0.5, 0.5, 0.5)]
