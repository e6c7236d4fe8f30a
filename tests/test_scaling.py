"""Tests for the physical plans and partitioning that keep queries fast on large, skewed logs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsemill.operators.joins import SaltedDataFrame, find_hot_keys, lookup_join
from pulsemill.operators.kpis import kpis_by_slice, weekly_cube
from pulsemill.operators.ordering import with_rank, with_previous
from pulsemill.operators.posts import like_attribution
from pulsemill.plans.registry import discover_plans
from pulsemill.session import MAX_ROWS_PER_TASK_KEY, default_settings
from pulsemill.sources.exports import parse_feed_lines, read_export
from tests.support import assert_rows_equal, collect_sorted_rows

PLANS = discover_plans()
ANALYTICS = (
    "activity",
    "audience",
    "engagement",
    "feed",
    "kpis",
    "messenger",
    "quality",
)


@pytest.fixture
def explain(spark, odd_source, capsys):
    def get_physical_plan(name: str) -> str:
        PLANS[name].run(spark, odd_source).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [name for name, plan in PLANS.items() if plan.run.__module__.endswith(ANALYTICS)],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(explain, small_shards, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain(name)
    )


def test_nightly_report_pushes_down_date_filter_and_prunes_feed_id_columns(explain):
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", explain("dimension_report")
    )
    assert scans
    for filters, columns in scans:
        assert "GreaterThanOrEqual(time,2024-01-30T00:00)" in filters
        assert "LessThan(time,2024-01-31T00:00)" in filters
        assert "loaded_at" not in columns
        assert "action" not in columns or "_id" not in columns


@pytest.mark.parametrize("name", ["top_posts_daily", "top_users_daily"])
def test_top_k_limit_is_applied_before_shuffle(explain, name):
    assert re.search(r"row_number\(\), 10, Partial", explain(name))


def test_funnel_uses_broadcast_join_for_hot_keys(explain, small_shards):
    assert "BroadcastHashJoin LeftAnti" in explain("messenger_adoption_funnel")


def test_status_filter_does_not_duplicate_parsing(spark, odd_source, capsys):
    parsed_df = parse_feed_lines(
        read_export(spark, f"{odd_source}/feed_export.parquet")
    )
    parsed_df.filter("status = 'ok' AND age > 0").explain()
    assert capsys.readouterr().out.count("split(") == 1


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows, a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1)
    return spark.range(600_000).select("id", key.alias("key"))


def test_only_hot_key_is_salted_and_shards_are_balanced(skewed):
    assert find_hot_keys(skewed.filter("key > 0"), ["key"]) is None
    shard_sizes = (
        SaltedDataFrame.of(skewed, "key").rows.groupBy("key", "shard").count().collect()
    )
    shards_per_key = Counter(row.key for row in shard_sizes)
    assert [key for key, count in shards_per_key.items() if count > 1] == [0]
    assert max(row["count"] for row in shard_sizes) < 60_000


def test_skew_handling_preserves_join_results(spark, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") + 7).alias("value")
    )

    def summarise(joined_df):
        return joined_df.groupBy("key", "value").agg(F.count("*"), F.sum("id"))

    assert_rows_equal(
        summarise(lookup_join(skewed, lookup_df, "key")),
        summarise(skewed.join(lookup_df, "key")),
    )
    expected_df = skewed.join(lookup_df, "key", "left")
    assert_rows_equal(
        summarise(lookup_join(skewed, lookup_df, "key", "left")), summarise(expected_df)
    )
    with SaltedDataFrame.of(skewed, "key").pinned() as salted:
        assert_rows_equal(
            summarise(salted.join(lookup_df, "left")), summarise(expected_df)
        )


def test_ranks_are_consecutive_across_partitions(spark):
    row_count = 300_000
    df = spark.range(row_count).select(
        (F.col("id") % 2).alias("group"), "id", F.rand(1).alias("load")
    )
    ranked_df = with_rank(df, ["group"], [F.desc("id")])
    assert len(ranked_df.inputFiles()) > 2
    expected_rank = F.floor((row_count - 1 - F.col("id")) / 2) + 1
    assert collect_sorted_rows(
        ranked_df.groupBy(F.col("rank") == expected_rank).count()
    ) == [(True, row_count)]


def test_hot_key_with_identical_timestamps_is_split_across_partitions(skewed):
    events_df = skewed.withColumn("time", F.expr("TIMESTAMP_NTZ '2024-01-30 10:00:00'"))
    sparse_col = F.when(F.col("id").isin(3, 450_000), F.col("id"))
    result_df = with_previous(events_df, ["key"], ["id"], sparse_col)
    assert len(result_df.inputFiles()) >= 3
    assert_rows_equal(
        result_df.filter("key = 0").groupBy("previous").agg(F.min("id"), F.max("id")),
        [(None, 0, 3), (3, 6, 450_000), (450_000, 450_003, 599_997)],
    )


@pytest.fixture
def small_tasks(spark):
    with default_settings(spark, {MAX_ROWS_PER_TASK_KEY: "10000"}):
        yield


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_with_previous_scales_partition_count_with_input_size(skewed, small_tasks):
    events_df = skewed.withColumn("time", F.expr("TIMESTAMP_NTZ '2024-01-30 10:00:00'"))
    result_df = with_previous(events_df, ["key"], ["id"], F.col("id")).filter(
        "previous IS NOT NULL"
    )
    assert max_partition_rows(result_df.filter("key > 0")) < 25_000
    assert len(result_df.inputFiles()) >= 16
    id_gaps_df = (
        result_df.filter("key = 0").groupBy(F.col("id") - F.col("previous")).count()
    )
    assert_rows_equal(id_gaps_df, [(3, 199_999)])


@pytest.fixture
def long_feed(spark):
    """Return 300,000 actions where each user views a distinct post and likes it twice a day later."""
    is_view = F.col("id") % 3 == 0
    user_id = F.floor(F.col("id") / 3)
    return spark.range(300_000).select(
        user_id.alias("user_id"),
        user_id.alias("post_id"),
        F.when(is_view, "2024-01-29")
        .otherwise("2024-01-30")
        .cast("timestamp_ntz")
        .alias("time"),
        F.when(is_view, "view").otherwise("like").alias("action"),
    )


def test_like_attribution_bounds_partition_size_and_deduplicates_likes(
    long_feed, small_tasks
):
    likes_df = like_attribution(long_feed)
    assert max_partition_rows(likes_df) < 5_000
    assert_rows_equal(likes_df.groupBy("seconds_to_like").count(), [(86_400, 100_000)])


@pytest.mark.parametrize("report", [kpis_by_slice, weekly_cube])
def test_per_slice_user_expansion_uses_small_partitions(
    long_feed, small_tasks, capsys, report
):
    feed_df = long_feed.withColumns(
        {"gender": F.lit(1), "age": F.lit(25), "os": F.lit("iOS")}
    )
    result_df = report(feed_df, feed_df.drop("post_id", "action"))
    result_df.explain()
    assert re.search(
        r"hashpartitioning\(\w+#\d+, user_id#\d+L, 60\)", capsys.readouterr().out
    )
    assert_rows_equal(result_df.select("users").distinct(), [(100_000,)])


def test_shuffle_lookup_join_bounds_partition_size_with_many_null_keys(
    spark, skewed, small_tasks
):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0))).repartition(16)
    lookup_df = spark.range(501).select(
        F.col("id").alias("key"), F.lit(True).alias("found")
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(df, lookup_df, "key", "left")
        assert max_partition_rows(joined_df) < 25_000
        expected_df = df.join(lookup_df, "key", "left")
        assert_rows_equal(
            joined_df.groupBy("key", "found").count(),
            expected_df.groupBy("key", "found").count(),
        )
