"""Post performance, like attribution and click-through rate (CTR) analysis."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import ctr, posts
from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS, REPORT_WINDOW
from pulsemill.plans.sql_parts import (
    IN_COMPLETE_DAYS,
    IN_REPORT_WINDOW,
    LIKES,
    VIEWS,
    unpivot_dimensions_sql,
)
from pulsemill.sources.logs import FEED


def top_posts_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most viewed posts per day, with their reach, likes and CTR."""
    return posts.get_top_posts(FEED.read(spark, source))


TOP_POSTS_DAILY_SQL = f"""
WITH posts AS (
    SELECT time::DATE AS day, post_id, {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed_actions WHERE post_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY views DESC, likes DESC, post_id))::INT
           AS position,
       post_id, views, likes, viewers, likes / views AS ctr
FROM posts WHERE views > 0 QUALIFY position <= 10
"""


def like_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each like to the user's last preceding view of the post, with the lag in seconds."""
    return posts.like_attribution(FEED.read(spark, source))


LIKE_ATTRIBUTION_SQL = """
SELECT l.user_id, l.post_id, l.time AS like_time, max(v.time) AS view_time,
       (epoch_us(l.time) - epoch_us(max(v.time))) // 1000000 AS seconds_to_like
FROM feed_actions l LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') v
  ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.time <= l.time
WHERE l.action = 'like' AND l.user_id IS NOT NULL AND l.post_id IS NOT NULL AND l.time IS NOT NULL
GROUP BY 1, 2, 3
"""


def post_attention_decay(
    spark: SparkSession, source: str, period: Period = COMPLETE_DAYS
) -> DataFrame:
    """Compute views, likes and CTR by post age in days."""
    return posts.compute_attention_decay(FEED.read(spark, source, period))


POST_ATTENTION_DECAY_SQL = f"""
WITH aged AS (
    SELECT *, (epoch_us(time) - epoch_us(min(time) OVER (PARTITION BY post_id))) // 86400000000
        AS age_days
    FROM feed_actions WHERE post_id IS NOT NULL AND {IN_COMPLETE_DAYS}
), ages AS (
    SELECT age_days::INT AS age_days, count(DISTINCT post_id) AS posts, {VIEWS} AS views,
           {LIKES} AS likes
    FROM aged GROUP BY 1
)
SELECT *, likes / nullif(views, 0) AS ctr,
       sum(views) OVER (ORDER BY age_days) / nullif(sum(views) OVER (), 0) AS cumulative_view_share
FROM ages
"""


def ctr_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Decompose the day-over-day CTR change into rate and mix effects per slice."""
    return ctr.decompose_ctr_change(FEED.read(spark, source))


CTR_CHANGE_BREAKDOWN_SQL = f"""
WITH slices AS (
    SELECT time::DATE AS day, dimension, dimension_value, {VIEWS} AS v, {LIKES} AS l
    FROM {unpivot_dimensions_sql("feed_actions")} WHERE action IN ('view', 'like') GROUP BY ALL
), days AS (
    SELECT time::DATE AS day, count(*) AS v FROM feed_actions WHERE action = 'view' GROUP BY 1
), compared AS (
    SELECT d1.day, dimension, dimension_value, d1.v AS all1, d0.v AS all0,
           sum(if(s.day = d1.day, s.v, 0)) AS v1, sum(if(s.day = d1.day, s.l, 0)) AS l1,
           sum(if(s.day = d0.day, s.v, 0)) AS v0, sum(if(s.day = d0.day, s.l, 0)) AS l0
    FROM days d1 JOIN days d0 ON d0.day = d1.day - 1
    JOIN slices s ON s.day BETWEEN d0.day AND d1.day GROUP BY ALL
)
SELECT day, dimension, dimension_value, l1 / all1 - l0 / all0 AS contribution,
       if(v1 * v0 > 0, v1 / all1 * (l1 / v1 - l0 / v0), 0) AS rate_effect,
       if(v1 * v0 > 0, (v1 / all1 - v0 / all0) * (l0 / v0), contribution) AS mix_effect
FROM compared
"""


def ctr_confidence_by_slice(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute CTR per slice with a user-level standard error and a 95% confidence interval."""
    return ctr.compute_confidence_intervals(FEED.read(spark, source, period))


CTR_CONFIDENCE_BY_SLICE_SQL = f"""
WITH members AS (
    SELECT dimension, dimension_value, user_id, {VIEWS} AS v, {LIKES} AS l
    FROM {unpivot_dimensions_sql("feed_actions")}
    WHERE {IN_REPORT_WINDOW} AND user_id IS NOT NULL AND action IN ('view', 'like') GROUP BY ALL
), rated AS (
    SELECT *, sum(l) OVER w / sum(v) OVER w AS ctr
    FROM members WINDOW w AS (PARTITION BY dimension, dimension_value) QUALIFY sum(v) OVER w > 0
)
SELECT dimension, dimension_value, count(*) AS users, sum(v)::BIGINT AS views,
       sum(l)::BIGINT AS likes, ctr,
       sqrt(users / nullif(users - 1, 0) * sum((l - ctr * v) ** 2)) / views AS std_error,
       ctr - 1.96 * std_error AS ci_low, ctr + 1.96 * std_error AS ci_high
FROM rated GROUP BY dimension, dimension_value, ctr
"""


def ctr_bootstrap_interval(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute daily CTR with a 95% confidence interval from a user-level bootstrap."""
    return ctr.compute_bootstrap_interval(FEED.read(spark, source, period))
