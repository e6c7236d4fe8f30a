"""Structural analysis of the messenger's social graph."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.graph.cohesion import clustering, core_numbers
from pulsemill.graph.communities import communities
from pulsemill.graph.components import connected_components
from pulsemill.graph.edges import contact_edges, link_edges, message_edges
from pulsemill.graph.influence import page_rank
from pulsemill.graph.reach import temporal_reach
from pulsemill.graph.suggestions import suggest_contacts
from pulsemill.periods import Period
from pulsemill.plans.defaults import REPORT_WINDOW
from pulsemill.sources.logs import MESSAGES


def message_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the undirected message graph."""
    return connected_components(link_edges(MESSAGES.read(spark, source)))


def message_influence_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's PageRank over sender-to-receiver edges weighted by message count."""
    return page_rank(message_edges(MESSAGES.read(spark, source)))


def contact_core_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's k-core number in the mutual contact graph."""
    return core_numbers(contact_edges(MESSAGES.read(spark, source)))


def contact_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities in the mutual contact graph."""
    return communities(contact_edges(MESSAGES.read(spark, source)))


def contact_clustering(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient over mutual contacts."""
    return clustering(contact_edges(MESSAGES.read(spark, source)))


CONTACT_CLUSTERING_SQL = """
WITH contact AS (
    SELECT user_id AS a, receiver_id AS b FROM message_actions WHERE user_id <> receiver_id
    INTERSECT SELECT receiver_id, user_id FROM message_actions
), closed AS (
    SELECT x.a, count(*) AS n
    FROM contact x JOIN contact y ON y.a = x.a AND y.b > x.b
    JOIN contact z ON z.a = x.b AND z.b = y.b GROUP BY 1
)
SELECT a AS user_id, count(*) AS contacts, coalesce(max(n), 0) AS triangles,
       2 * triangles / nullif(contacts * (contacts - 1), 0) AS clustering
FROM contact LEFT JOIN closed USING (a) GROUP BY 1
"""


def contact_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """For each user, suggest up to ten unconnected users with at least two shared contacts."""
    return suggest_contacts(MESSAGES.read(spark, source))


CONTACT_SUGGESTIONS_SQL = """
WITH wrote AS (
    SELECT DISTINCT user_id AS a, receiver_id AS b FROM message_actions WHERE user_id <> receiver_id
), contact AS (
    FROM wrote INTERSECT SELECT b, a FROM wrote
), shared AS (
    SELECT x.a, y.b, count(*) AS n FROM contact x JOIN contact y ON y.a = x.b AND y.b <> x.a
    GROUP BY 1, 2 HAVING n >= 2
)
SELECT a AS user_id, row_number() OVER (PARTITION BY a ORDER BY n DESC, b)::INT AS position,
       b AS suggested_id, n AS shared_contacts
FROM shared ANTI JOIN (FROM wrote UNION SELECT b, a FROM wrote) USING (a, b)
QUALIFY position <= 10
"""


def message_reach_hops(
    spark: SparkSession, source: str, period: Period = REPORT_WINDOW
) -> DataFrame:
    """Compute temporal reachability from the account with the highest out-degree."""
    return temporal_reach(MESSAGES.read(spark, source, period))
