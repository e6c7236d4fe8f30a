"""Tests that compare models with simple baselines on holdout days and check for data leakage."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.functions.stats import log_gamma
from pulsemill.models import recommendations
from pulsemill.models.segments import FEATURE_COLUMNS
from pulsemill.plans import models
from pulsemill.plans.sql_parts import (
    IN_COMPLETE_DAYS,
    LIKES,
    USER_EVENTS,
    VIEWS,
    unpivot_dimensions_sql,
)
from pulsemill.sources.logs import FEED, LOGS
from tests.brute_force import fit_prior_strength, roc_auc
from tests.support import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    jan,
    message,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
    write_source,
)

NON_NULL_PAIR_FILTER = "user_id IS NOT NULL AND post_id IS NOT NULL"

# Reference SQL for each model's output columns that derive directly from the logs.
GROUND_TRUTH_SQL = {
    "churn_prediction": f"""
        SELECT user_id, count(DISTINCT day) FILTER (day < '2024-01-17') AS active_days,
               max(day) < '2024-01-17' AS churned
        FROM {USER_EVENTS} WHERE day BETWEEN '2024-01-03' AND '2024-01-30'
        GROUP BY 1 HAVING active_days > 0""",
    "user_segments": f"""
        SELECT user_id, {VIEWS} AS views, {LIKES} AS likes,
               count(*) FILTER (log = 'messages') AS messages_sent,
               count(DISTINCT day) AS active_days
        FROM {USER_EVENTS} WHERE {IN_COMPLETE_DAYS} GROUP BY 1""",
    "kpi_forecast": f"""
        SELECT dimension, dimension_value, day,
               count(DISTINCT user_id) FILTER (time::DATE = day) AS actual_users
        FROM (SELECT *, DATE '2024-01-24' + unnest(range(7))::INT AS day
              FROM {unpivot_dimensions_sql("feed_actions")} WHERE user_id IS NOT NULL AND {IN_COMPLETE_DAYS})
        GROUP BY ALL HAVING min(time) < '2024-01-24'""",
    "like_propensity": f"""
        SELECT user_id, post_id,
               count(*) FILTER (action = 'like' AND time >= '2024-01-24') > 0 AS liked
        FROM feed_actions WHERE {NON_NULL_PAIR_FILTER} AND {IN_COMPLETE_DAYS}
        GROUP BY ALL HAVING min(time) FILTER (action = 'view') >= '2024-01-24'""",
    "post_ctr_smoothing": f"""
        SELECT post_id, count(*) AS viewers, count(*) FILTER (likes > 0) AS likers
        FROM (SELECT post_id, user_id, {LIKES} AS likes FROM feed_actions WHERE {NON_NULL_PAIR_FILTER}
              GROUP BY ALL HAVING {VIEWS} > 0)
        GROUP BY 1""",
    "behaviour_anomaly_scores": f"SELECT user_id, count(*) AS events FROM {USER_EVENTS} GROUP BY 1",
}


@pytest.fixture(scope="module")
def sample():
    return get_sample_data_dir("sf0.01")


def table(df):
    return df.toArrow().to_pandas()


def read_likes_between(source, start_date: str, end_date: str):
    sql = f"""
        SELECT DISTINCT user_id, post_id FROM feed_actions
        WHERE action = 'like' AND {NON_NULL_PAIR_FILTER} AND time::DATE BETWEEN '{start_date}' AND '{end_date}'"""
    return run_duckdb(sql, source).to_pandas()


def assert_beats_constant_baseline(probabilities, labels):
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("name", GROUND_TRUTH_SQL)
def test_rows_match_ground_truth_and_scores_are_finite_on_edge_cases(
    spark, small_shards, odd_source, name
):
    result_df = getattr(models, name)(spark, odd_source)
    ground_truth_columns = run_duckdb(GROUND_TRUTH_SQL[name], odd_source).schema.names
    assert_matches_sql(
        result_df.select(*ground_truth_columns), GROUND_TRUTH_SQL[name], odd_source
    )
    assert np.isfinite(
        table(result_df.drop(*ground_truth_columns)).select_dtypes("number")
    ).all(axis=None)


@pytest.mark.parametrize(
    ("name", "kept", "outcome"),
    [
        ("churn_prediction", "time < '2024-01-17'", "churned"),
        ("kpi_forecast", "time < '2024-01-24'", "actual_users"),
        ("post_recommendations", "time < '2024-01-24'", "none"),
        ("like_propensity", "time < '2024-01-24' OR action = 'view'", "liked"),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, tmp_path, name, kept, outcome
):
    source = get_sample_data_dir("sf0.001")
    plan = getattr(models, name)
    logs = [FEED] if "action" in kept else LOGS
    rows_by_log = {
        log.name: collect_sorted_rows(
            run_duckdb(f"FROM {log.name} WHERE {kept}", source)
        )
        for log in logs
    }
    without_holdout_df = plan(spark, write_source(tmp_path, **rows_by_log))
    assert_rows_equal(
        plan(spark, source).drop(outcome), without_holdout_df.drop(outcome)
    )


def test_churn_auc_beats_active_days_baseline(spark, sample):
    users = table(models.churn_prediction(spark, sample))
    baseline_auc = roc_auc(-users.active_days, users.churned)
    assert roc_auc(users.churn_probability, users.churned) > baseline_auc
    assert_beats_constant_baseline(users.churn_probability, users.churned)


def test_like_propensity_meets_auc_threshold(spark, sample):
    views = table(models.like_propensity(spark, sample))
    assert roc_auc(views.like_probability, views.liked) >= 0.6
    assert_beats_constant_baseline(views.like_probability, views.liked)


def test_segments_are_compact_and_ordered_by_activity(spark, sample):
    users = table(models.user_segments(spark, sample))
    features = np.log1p(users[list(FEATURE_COLUMNS)])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[users.index, users.segment].sum()
        <= 0.32 * (features**2).to_numpy().sum()
    )


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    rows = [action(user, "2024-01-10 10:00") for user in (1, 2, 3, 3, 3)]
    segments_df = models.user_segments(spark, write_source(tmp_path, feed_actions=rows))
    assert_rows_equal(
        segments_df.select("user_id", "segment"), [(1, 0), (2, 0), (3, 1)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    baseline_sql = f"""
        SELECT dimension, dimension_value, time::DATE + 7 AS day, count(DISTINCT user_id) AS naive
        FROM {unpivot_dimensions_sql("feed_actions")} GROUP BY ALL"""
    forecasts = table(models.kpi_forecast(spark, sample))
    forecasts = forecasts.merge(
        run_duckdb(baseline_sql, sample).to_pandas(), how="left"
    ).fillna({"naive": 0})
    errors = (
        forecasts[["forecast_users", "naive"]]
        .sub(forecasts.actual_users, axis=0)
        .abs()
        .sum()
    )
    assert (forecasts.forecast_users >= 0).all()
    assert errors.forecast_users < 0.85 * errors.naive


def test_prior_maximises_the_likelihood(spark, sample):
    posts = table(models.post_ctr_smoothing(spark, sample))
    (mean,), (strength,) = posts.prior_mean.unique(), posts.prior_strength.unique()
    counts = zip(posts.viewers, posts.likers, strict=True)
    assert mean == pytest.approx(posts.likers.sum() / posts.viewers.sum())
    assert strength == pytest.approx(fit_prior_strength(counts, mean), rel=0.01)
    expected = (posts.likers + strength * mean) / (posts.viewers + strength)
    assert np.allclose(posts.smoothed_ctr, expected)


def test_log_gamma(spark):
    input_df = spark.range(-24, 40).select(F.pow(F.lit(2), "id").alias("x"))
    for x, result in input_df.select("x", log_gamma(F.col("x"))).collect():
        assert result == pytest.approx(math.lgamma(x), rel=1e-10, abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, sample):
    recommended = table(models.post_recommendations(spark, sample))
    train_likes = read_likes_between(sample, "2023-12-18", "2024-01-23")
    holdout_likes = read_likes_between(sample, "2024-01-24", "2024-01-30")
    popularity = (
        train_likes.post_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    baseline = {
        (user, post)
        for user, liked_posts in train_likes.groupby("user_id").post_id
        for post in popularity.drop(liked_posts).index[:10]
    }
    assert len(recommended) == len(baseline) and recommended.merge(train_likes).empty
    assert recommended.post_id.isin(train_likes.post_id).all()
    assert len(recommended.merge(holdout_likes)) > 2 * len(
        baseline & set(holdout_likes.itertuples(index=False))
    )


def test_top_k_recommendations_are_a_prefix_of_full_ranking(
    spark, small_shards, odd_source, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 4)
    feed_df = FEED.read(spark, odd_source)
    train_likes = read_likes_between(odd_source, "1900-01-01", "2024-01-23")
    full_ranking = collect_sorted_rows(
        recommendations.recommend_posts(feed_df, jan(24), count=100)
    )
    for user, liked_posts in train_likes.groupby("user_id").post_id:
        ranking = sorted(
            (position, -score, post)
            for u, position, post, score in full_ranking
            if u == user
        )
        assert {post for *_, post in ranking} == set(train_likes.post_id) - set(
            liked_posts
        )
        assert ranking == sorted(ranking, key=lambda entry: entry[1:])
    top_k_df = recommendations.recommend_posts(feed_df, jan(24), count=3)
    assert_rows_equal(top_k_df, [row for row in full_ranking if row[1] <= 3])


def test_anomaly_scores_flag_bots_and_spammers_but_not_duplicate_events(
    spark, tmp_path
):
    def event_time(offset_seconds: int):
        return at("2024-01-10 09:00") + timedelta(seconds=offset_seconds)

    bot_id = 1001
    spammer_id = 1002
    redelivered_user_id = 1003
    feed_rows = [
        action(user, event_time(40 * n))
        for user in range(100)
        for n in range(1 + user % 30)
    ]
    feed_rows += [action(bot_id, event_time(n)) for n in range(300)] + [
        action(redelivered_user_id, event_time(0))
    ] * 500
    message_rows = [message(user, user ^ 1, event_time(user)) for user in range(100)]
    message_rows += [
        message(spammer_id, user, event_time(15 * user)) for user in range(60)
    ]
    source = write_source(
        tmp_path, feed_actions=feed_rows, message_actions=message_rows
    )
    flagged_df = models.behaviour_anomaly_scores(spark, source).where("is_suspicious")
    assert_rows_equal(
        flagged_df.select("user_id", "main_signal"),
        [(bot_id, "peak_pace"), (spammer_id, "cold_contacts")],
    )
