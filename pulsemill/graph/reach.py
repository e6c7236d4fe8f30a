"""Temporal reachability along time-respecting paths in the message graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import known
from pulsemill.graph.edges import propagate_values
from pulsemill.operators.events import filter_user_to_user_messages
from pulsemill.operators.joins import SaltedDataFrame
from pulsemill.session import checkpointed


def temporal_reach(messages: DataFrame, origin: int | None = None) -> DataFrame:
    """Return the minimum ``hops`` and earliest arrival time per user reachable from ``origin``.

    Message times must strictly increase along a path. The origin defaults to the sender with the
    most distinct receivers. Iteration k finds the earliest arrivals within k hops. Users whose
    arrival time improved form the next frontier, and the search stops when it is empty.
    """
    edges = checkpointed(
        filter_user_to_user_messages(messages)
        .filter(known("time"))
        .select(
            F.col("user_id").alias("src"), F.col("receiver_id").alias("dst"), "time"
        )
        .distinct()
    )
    source = F.lit(_find_max_out_degree_node(edges) if origin is None else origin).cast(
        "long"
    )
    reached = checkpointed(
        edges.filter(F.col("src") == source)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("time").alias("reached_at"))
        .withColumns({"hops": F.lit(1), "moved_up": F.lit(True)})
    )
    non_source_edges = edges.filter((F.col("src") != source) & (F.col("dst") != source))
    with SaltedDataFrame.of(non_source_edges, "src").pinned() as salted_edges:
        for hops in count(2):
            frontier = reached.filter("moved_up").select("node", "reached_at")
            if frontier.isEmpty():
                break
            arrivals = propagate_values(salted_edges, frontier).filter(
                F.col("time") > F.col("reached_at")
            )
            merged = _merge_earliest_arrivals(
                reached, arrivals.select("node", "time"), hops
            )
            reached = checkpointed(merged, replaces=[reached])
    return reached.select(F.col("node").alias("user_id"), "hops", "reached_at")


def _find_max_out_degree_node(edges: DataFrame) -> int | None:
    out_degrees = edges.groupBy("src").agg(F.count_distinct("dst").alias("receivers"))
    top_sender = out_degrees.orderBy(F.desc("receivers"), "src").first()
    return top_sender["src"] if top_sender else None


def _merge_earliest_arrivals(
    reached: DataFrame, arrivals: DataFrame, hops: int
) -> DataFrame:
    earliest_arrival = F.least(F.min("reached_at"), F.min("time"))
    return (
        reached.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            earliest_arrival.alias("reached_at"),
            F.coalesce(F.min("hops"), F.lit(hops)).alias("hops"),
            (~earliest_arrival.eqNullSafe(F.min("reached_at"))).alias("moved_up"),
        )
    )
