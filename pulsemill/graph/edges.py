"""Edge list builders for the message log, and shared graph operations.

Edges have ``src``, ``dst`` and an optional ``weight``; undirected graphs store each edge in both
directions. A membership table maps each ``node`` to a ``group``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.operators.conversations import unordered_pair_columns
from pulsemill.operators.events import filter_user_to_user_messages
from pulsemill.operators.joins import SaltedDataFrame, salted_join
from pulsemill.session import checkpointed


def message_edges(messages: DataFrame) -> DataFrame:
    """Build directed sender-to-receiver edges, weighted by message count."""
    return (
        filter_user_to_user_messages(messages)
        .groupBy(F.col("user_id").alias("src"), F.col("receiver_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def link_edges(messages: DataFrame) -> DataFrame:
    """Build undirected edges between users with at least one message in either direction."""
    return _to_bidirectional_edges(
        filter_user_to_user_messages(messages)
        .select(*unordered_pair_columns())
        .distinct()
    )


def contact_edges(messages: DataFrame) -> DataFrame:
    """Build undirected edges between contacts, i.e. users with messages in both directions."""
    pairs = filter_user_to_user_messages(messages).groupBy(*unordered_pair_columns())
    is_mutual = F.min("user_id") < F.max("user_id")
    return _to_bidirectional_edges(
        pairs.agg(is_mutual.alias("mutual")).filter("mutual")
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
        for src, dst in (("user_a", "user_b"), ("user_b", "user_a"))
    ]
    return pairs.select(
        F.inline(F.array(*directions)), F.lit(1).cast("long").alias("weight")
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted out-degree of each ``node`` as ``degree``."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )


def propagate_values(edges: SaltedDataFrame, node_values: DataFrame) -> DataFrame:
    """Propagate each node's columns along its edges. The output ``node`` is the destination."""
    joined = edges.join(node_values.withColumnRenamed("node", "src"), merge=True)
    return joined.withColumnRenamed("dst", "node")


def contract_graph(edges: SaltedDataFrame, membership: DataFrame) -> DataFrame:
    """Contract an undirected graph by group, summing intra-group edges into self-loops."""

    def relabel_and_reverse(directed_edges: SaltedDataFrame) -> DataFrame:
        return (
            propagate_values(directed_edges, membership.select("node", "group"))
            .groupBy(F.col("node").alias("src"), F.col("group").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )

    return relabel_and_reverse(edges.deal(relabel_and_reverse(edges)))


def resolve_group_hierarchy(levels: Sequence[DataFrame], prefix: str) -> DataFrame:
    """Map each user to their top-level group, identified by its smallest user id.

    Returns ``user_id``, ``<prefix>_id`` and ``<prefix>_size``. A group missing from the next level
    is treated as top-level.
    """
    membership = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        parents = membership.toDF("group", "parent")
        joined = salted_join(
            level.select("node", "group"), parents, "group", "left", merge=True
        )
        membership = joined.select("node", F.coalesce("parent", "group").alias("group"))
    membership = checkpointed(membership)
    group_stats = membership.groupBy("group").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    labelled = salted_join(membership, group_stats, "group", merge=True)
    return labelled.drop("group").withColumnRenamed("node", "user_id")
