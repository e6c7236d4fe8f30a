"""Treatment effects and significance tests for A/B experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import experiments
from pulsemill.plans.defaults import RUN_DATE
from pulsemill.plans.sql_parts import BEFORE_RUN_DATE, COMBINED_LOGS, LIKES, VIEWS
from pulsemill.sources.logs import FEED, read_assignments, read_logs

_MEMBERS_SQL = f"""(
    SELECT experiment, user_id, min(group_name) AS group_name, min(assigned_at) AS joined
    FROM experiment_groups
    WHERE user_id IS NOT NULL AND group_name IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT group_name) = 1 AND joined < DATE '{RUN_DATE}')"""


def experiment_ctr_test(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a user-level z-test of each experiment group's CTR against its control."""
    return experiments.run_ctr_z_test(
        read_assignments(spark, source), FEED.read(spark, source), run_date
    )


# Compute the p-value by integrating the normal density over [|z|, |z| + 10] with Simpson's rule.
EXPERIMENT_CTR_TEST_SQL = f"""
WITH viewers AS (
    SELECT experiment, group_name, {VIEWS} AS v, {LIKES} AS l,
           (l * sum(v) OVER own - v * sum(l) OVER own) / sum(v) OVER own AS residual
    FROM {_MEMBERS_SQL} JOIN feed_actions USING (user_id) WHERE time >= joined AND {BEFORE_RUN_DATE}
    GROUP BY 1, 2, user_id HAVING v > 0 WINDOW own AS (PARTITION BY experiment, group_name)
), rates AS (
    SELECT experiment, group_name, count(*) AS users, sum(v)::BIGINT AS views,
           sum(l)::BIGINT AS likes, likes / views AS ctr,
           sqrt(users / nullif(users - 1, 0) * sum(residual ^ 2)) / views AS std_error
    FROM viewers GROUP BY 1, 2
), scores AS (
    SELECT g.*, g.ctr - c.ctr AS ctr_diff,
           ctr_diff / nullif(sqrt(g.std_error ^ 2 + c.std_error ^ 2), 0) AS z_score
    FROM rates g LEFT JOIN rates c
      ON c.experiment = g.experiment AND c.group_name = 'control' AND g.group_name <> 'control'
)
SELECT *, CASE WHEN z_score IS NOT NULL THEN greatest(1e-12, sqrt(2 / pi()) / 3000 * list_sum([
    if(n = 0, 1, 2 + 2 * (n % 2)) * exp(-pow(abs(z_score) + n / 1000, 2) / 2) FOR n IN range(10000)
])) END AS p_value
FROM scores
"""


def experiment_scorecard(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each experiment's CUPED-adjusted effect on four per-user metrics."""
    logs = read_logs(spark, source)
    return experiments.build_scorecard(read_assignments(spark, source), *logs, run_date)


EXPERIMENT_SCORECARD_SQL = f"""
WITH items AS (
    SELECT user_id, time, if(log = 'feed', action || 's', 'messages_sent') AS metric,
           row_number() OVER () AS item
    FROM {COMBINED_LOGS}
    UNION ALL SELECT user_id, time, 'users_sent', receiver_id FROM message_actions
), outcomes AS (
    SELECT experiment, group_name, metric,
           count(DISTINCT item) FILTER (time >= joined AND {BEFORE_RUN_DATE}) AS y,
           count(DISTINCT item) FILTER (time < joined AND time >= joined - INTERVAL 336 HOUR) AS x
    FROM (SELECT *, unnest({list(experiments.SCORECARD_METRICS)}) AS metric FROM {_MEMBERS_SQL})
    LEFT JOIN items USING (user_id, metric) GROUP BY 1, 2, 3, user_id
), adjusted AS (
    SELECT *, y - coalesce(covar_pop(x, y) OVER w / nullif(var_pop(x) OVER w, 0), 0)
                  * (x - avg(x) OVER w) AS value
    FROM outcomes WINDOW w AS (PARTITION BY experiment, metric)
), means AS (
    SELECT experiment, group_name, metric, count(*) AS users, avg(y) AS mean_value,
           avg(value) AS adjusted_mean, stddev_samp(value) / sqrt(users) AS std_error
    FROM adjusted GROUP BY 1, 2, 3
)
SELECT g.*, g.adjusted_mean - c.adjusted_mean AS effect
FROM means g LEFT JOIN means c ON c.experiment = g.experiment AND c.metric = g.metric
 AND c.group_name = 'control' AND g.group_name <> 'control'
"""
