"""Per-user cohesion metrics: k-core numbers and local clustering coefficients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.graph.edges import degrees, propagate_values
from pulsemill.operators.joins import SaltedDataFrame, salted_join
from pulsemill.session import checkpointed


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each user's contact count and core number in an undirected graph.

    Each node's upper bound starts at its degree and is iteratively updated to the h-index of its
    neighbours' bounds. The bounds never increase and converge to the core numbers (Lu, Zhou, Zhang
    and Stanley, 2016).
    """
    edges = checkpointed(edges)
    initial_bounds = {"bound": F.col("degree"), "before": F.lit(None).cast("long")}
    nodes = checkpointed(degrees(edges).withColumns(initial_bounds))
    with SaltedDataFrame.of(edges.drop("weight"), "src").pinned() as salted_edges:
        while not nodes.filter(_bound_decreased()).isEmpty():
            nodes = checkpointed(
                _update_core_bounds(salted_edges, nodes), replaces=[nodes]
            )
    return nodes.select(
        F.col("node").alias("user_id"),
        F.col("degree").alias("contacts"),
        F.col("bound").cast("int").alias("core_number"),
    )


def _bound_decreased() -> Column:
    """Check whether ``bound`` is below ``before``. The initial null is treated as infinity."""
    return ~F.col("bound").eqNullSafe(F.col("before"))


def get_active_nodes(edges: SaltedDataFrame, nodes: DataFrame) -> DataFrame:
    """Return the neighbours of nodes whose bound just decreased. Only these can change next."""
    return (
        propagate_values(edges, nodes.filter(_bound_decreased()).select("node"))
        .select("node")
        .distinct()
    )


def _update_core_bounds(edges: SaltedDataFrame, nodes: DataFrame) -> DataFrame:
    """Run one h-index iteration, shuffling only the edges of active nodes."""
    outgoing = propagate_values(edges, get_active_nodes(edges, nodes))
    incoming = edges.deal(outgoing.select("node", "src").toDF("src", "dst"))
    new_bounds = _h_index(propagate_values(incoming, nodes.select("node", "bound")))
    return (
        nodes.select("node", "degree", F.col("bound").alias("before"))
        .join(new_bounds, "node", "left")
        .withColumn("bound", F.least("bound", "before"))
    )


def _h_index(neighbour_bounds: DataFrame) -> DataFrame:
    """Use a histogram to find the largest h such that a node has h neighbours with bound >= h."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("bound"))
    )
    return (
        neighbour_bounds.groupBy("node", "bound")
        .count()
        .select("node", F.least("bound", cumulative_count).alias("bound"))
        .groupBy("node")
        .agg(F.max("bound").alias("bound"))
    )


def clustering(edges: DataFrame) -> DataFrame:
    """Compute each user's contact count, triangle count and local clustering coefficient.

    Each of the m undirected edges is oriented towards its higher-degree endpoint. This caps the
    out-degree at sqrt(2m), even for hubs, and each triangle is found exactly once by intersecting
    two adjacency lists. Neighbour pairs are never enumerated.
    """
    edges = checkpointed(edges.drop("weight"))
    node_degrees = checkpointed(edges.groupBy(F.col("src").alias("node")).count())
    rank = F.struct("count", "src")
    oriented_edges = checkpointed(
        propagate_values(SaltedDataFrame.of(edges, "src"), node_degrees)
        .groupBy(F.least("src", "node"), F.greatest("src", "node"))
        .agg(F.min(rank)["src"].alias("low"), F.max(rank)["src"].alias("high"))
        .select("low", "high")
    )
    adjacency = oriented_edges.groupBy("low").agg(
        F.collect_list("high").alias("above_low")
    )
    with_adjacency = salted_join(
        oriented_edges, adjacency.toDF("high", "above_high"), "high"
    ).join(adjacency, "low")
    triangle_nodes = with_adjacency.select(
        "low",
        "high",
        F.explode(F.array_intersect("above_low", "above_high")).alias("apex"),
    ).select(F.explode(F.array("low", "high", "apex")).alias("node"))
    triangle_counts = triangle_nodes.groupBy("node").agg(
        F.count("*").alias("triangles")
    )
    max_triangles = F.col("contacts") * (F.col("contacts") - 1.0) / 2
    return (
        node_degrees.join(triangle_counts, "node", "left")
        .fillna(0, ["triangles"])
        .toDF("user_id", "contacts", "triangles")
        .withColumn("clustering", F.try_divide("triangles", max_triangles))
    )
