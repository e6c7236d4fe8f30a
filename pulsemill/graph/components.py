"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.graph.edges import (
    contract_graph,
    resolve_group_hierarchy,
    propagate_values,
)
from pulsemill.operators.joins import SaltedDataFrame
from pulsemill.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each user's component id (its smallest user id) and size in an undirected graph.

    Each iteration assigns every node to the node with the minimum hash within two hops, then
    contracts each group into a single node. This removes a constant fraction of nodes on average,
    so even a long path needs only a logarithmic number of iterations.
    """
    edges = checkpointed(edges)
    levels = []
    while not levels or not edges.isEmpty():
        salted_edges, seed = SaltedDataFrame.of(edges, "src"), F.lit(len(levels))
        hashes = [
            F.struct(
                F.xxhash64(seed, endpoint).alias("draw"), F.col(endpoint).alias("id")
            )
            for endpoint in ("src", "dst")
        ]
        one_hop_min = edges.groupBy(F.col("src").alias("node")).agg(
            F.min(F.least(*hashes)).alias("best")
        )
        membership = (
            propagate_values(salted_edges, one_hop_min)
            .groupBy("node")
            .agg(F.min("best")["id"].alias("group"))
        )
        levels.append(checkpointed(membership))
        contracted_edges = contract_graph(salted_edges, levels[-1]).filter(
            F.col("src") != F.col("dst")
        )
        edges = checkpointed(contracted_edges, replaces=[edges])
    return resolve_group_hierarchy(levels, "component")
