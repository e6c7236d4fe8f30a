"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import total
from pulsemill.graph.edges import degrees, propagate_values
from pulsemill.operators.joins import SaltedDataFrame
from pulsemill.session import checkpointed


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's ``score`` after exactly ``iterations`` iterations from uniform ranks.

    A score is the sum of incoming contributions plus a uniform base score, which covers
    teleportation and the redistributed rank of dangling nodes. Scores sum to 1, so the base score
    is derived from the total inflow, the only value collected to the driver in each iteration.
    """
    edges = checkpointed(edges)
    receivers = edges.select(F.col("dst").alias("src"), F.lit(0).alias("weight"))
    nodes = checkpointed(degrees(edges.select("src", "weight").unionByName(receivers)))
    num_nodes = max(nodes.count(), 1)
    state = nodes.withColumn("inflow", F.lit(0.0))
    base_score = 1 / num_nodes
    with SaltedDataFrame.of(edges, "src").pinned() as salted_edges:
        for _ in range(iterations):
            rank_share = F.try_divide(
                damping * (F.col("inflow") + base_score), "degree"
            ).alias("share")
            contributions = propagate_values(
                salted_edges, state.select("node", rank_share)
            )
            state = checkpointed(
                contributions.unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("degree").alias("degree"),
                    total(F.col("share") * F.col("weight")).alias("inflow"),
                ),
                replaces=[state],
            )
            base_score = (1 - state.agg(total("inflow")).first()[0]) / num_nodes
    return state.select(
        F.col("node").alias("user_id"), (F.col("inflow") + base_score).alias("score")
    )
