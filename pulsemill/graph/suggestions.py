"""People-you-may-know recommendations based on mutual contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.graph.edges import contact_edges, degrees, link_edges, propagate_values
from pulsemill.operators.joins import SaltedDataFrame, salted_join
from pulsemill.operators.ordering import get_top_n_per_group
from pulsemill.session import checkpointed


def suggest_contacts(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return up to ``top_n`` suggestions per user, ranked by number of mutual contacts.

    A candidate must have at least two mutual contacts with the user and no messages to or from
    them. At least one of those contacts is not the user's highest-degree contact, so two-hop paths
    are expanded only through the others, and the highest-degree contact is checked afterwards for
    each pair found. This keeps counts exact without enumerating the largest hub's contact pairs.
    """
    edges = checkpointed(contact_edges(messages))
    salted_edges = SaltedDataFrame.of(edges.drop("weight"), "src")
    max_degree_contacts = checkpointed(
        propagate_values(salted_edges, degrees(edges))
        .groupBy("node")
        .agg(F.max(F.struct("degree", "src"))["src"].alias("busiest"))
    )
    first_hops = (
        propagate_values(salted_edges, max_degree_contacts)
        .filter(F.col("node") != F.col("busiest"))
        .select(F.col("src").alias("user_id"), "busiest", F.col("node").alias("src"))
    )
    join_keys = ["user_id", "suggested_id"]
    path_counts = (
        salted_join(checkpointed(first_hops), edges.select("src", "dst"), "src")
        .filter(F.col("dst") != F.col("user_id"))
        .groupBy("user_id", F.col("dst").alias("suggested_id"))
        .agg(F.count("*").alias("paths"), F.max("busiest").alias("busiest"))
        .join(link_edges(messages).toDF(*join_keys, "weight"), join_keys, "anti")
    )
    hub_lookup = edges.toDF("busiest", "suggested_id", "weight")
    candidates = (
        path_counts.join(hub_lookup, ["busiest", "suggested_id"], "left")
        .withColumn("shared_contacts", F.col("paths") + F.coalesce("weight", F.lit(0)))
        .filter(F.col("shared_contacts") >= 2)
    )
    suggestions = get_top_n_per_group(
        candidates, ["user_id"], [F.desc("shared_contacts"), "suggested_id"], top_n
    )
    return suggestions.select("user_id", "position", "suggested_id", "shared_contacts")
