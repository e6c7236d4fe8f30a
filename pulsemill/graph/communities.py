"""Parallel Louvain community detection (Blondel et al., 2008) with refinement."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.metrics import total
from pulsemill.graph.edges import (
    contract_graph,
    degrees,
    resolve_group_hierarchy,
    propagate_values,
)
from pulsemill.operators.joins import SaltedDataFrame, salted_join
from pulsemill.session import checkpointed, release_checkpoints

# Percentage of nodes eligible to move per iteration. Moving all at once would cause oscillation.
MOVE_PROBABILITY_PERCENT = 70


def communities(edges: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return each user's community id (its smallest user id) and size in an undirected graph.

    Users move to the neighbouring community with the highest modularity gain until the improvement
    is within ``tolerance``. Communities are then merged the same way on the contracted graph,
    followed by user-level refinement to correct earlier merges. This repeats until no merge
    improves modularity.

    Moves follow edges, so a community never spans multiple connected components. The result is
    deterministic because randomness is hash-based and all sums are integers.
    """
    user_edges = SaltedDataFrame.of(checkpointed(edges), "src")
    total_degree = user_edges.rows.agg(total("weight")).first()[0] or 1
    seeds = count()
    membership = _init_singleton_communities(user_edges)
    with _build_inbound_edges(user_edges, membership).pinned() as inbound_edges:
        while True:
            membership = _optimise_modularity(
                inbound_edges, membership, total_degree, tolerance, seeds
            )
            group_edges = SaltedDataFrame.of(
                checkpointed(contract_graph(user_edges, membership)), "src"
            )
            singletons = _init_singleton_communities(group_edges)
            with _build_inbound_edges(
                group_edges, singletons
            ).pinned() as inbound_group_edges:
                merged = _optimise_modularity(
                    inbound_group_edges, singletons, total_degree, tolerance, seeds
                )
            if merged is singletons:
                return resolve_group_hierarchy([membership], "community")
            parents = merged.select(
                F.col("node").alias("group"), F.col("group").alias("parent")
            )
            reassigned = salted_join(membership, parents, "group", merge=True).select(
                "node", "degree", F.col("parent").alias("group")
            )
            membership = checkpointed(
                reassigned, replaces=[membership, merged, group_edges.rows]
            )


def _init_singleton_communities(edges: SaltedDataFrame) -> DataFrame:
    return checkpointed(degrees(edges.rows)).withColumn("group", F.col("node"))


def _build_inbound_edges(edges: SaltedDataFrame, nodes: DataFrame) -> SaltedDataFrame:
    """Drop self-loops and reverse each edge, attaching the degree of its new destination."""
    return edges.deal(
        propagate_values(edges, nodes)
        .select(
            F.col("node").alias("src"), F.col("src").alias("dst"), "weight", "degree"
        )
        .filter(F.col("src") != F.col("dst"))
    )


def _optimise_modularity(
    edges: SaltedDataFrame,
    membership: DataFrame,
    total_degree: int,
    tolerance: float,
    seeds: Iterator[int],
) -> DataFrame:
    """Reassign nodes while modularity improves. Return ``membership`` itself if it never does.

    Each iteration scores its input assignment, so its moves are evaluated in the next iteration.
    """
    best_membership, best_score = membership, None
    while True:
        updated = checkpointed(
            _move_nodes(edges, membership, total_degree, next(seeds))
        )
        score, num_improvable = updated.agg(
            total("score"), F.count_if("restless")
        ).first()
        if best_score is not None and score - best_score <= tolerance * total_degree**2:
            release_checkpoints(membership, updated)
            return best_membership
        if best_membership is not membership:
            release_checkpoints(best_membership)
        if not num_improvable:
            release_checkpoints(updated)
            return membership
        best_membership = membership
        best_score = score
        membership = updated


def _move_nodes(
    edges: SaltedDataFrame, membership: DataFrame, total_degree: int, seed: int
) -> DataFrame:
    """Run one iteration of the Louvain local moving phase.

    ``restless`` flags nodes that have a better candidate group, whether or not they moved. Up to a
    constant, ``score`` sums to the input assignment's modularity times ``total_degree`` squared.
    """
    membership = membership.select("node", "degree", "group")
    group_stats = membership.groupBy("group").agg(
        F.sum("degree").alias("volume"), (F.count("*") == 1).alias("single")
    )
    with_stats = salted_join(membership, group_stats, "group", merge=True)
    candidates = (
        propagate_values(edges, with_stats.drop("degree"))
        .unionByName(
            with_stats.withColumn("own", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("node", "degree", "group", "volume", "single")
        .agg(total("weight").alias("weight"), (F.count("own") > 0).alias("own"))
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("own"), F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") / total_degree * volume_without_node
    tiebreaker = F.xxhash64(F.lit(seed), "group")
    candidate = F.struct(
        gain, "own", tiebreaker.alias("draw"), "group", "single", "weight", "volume"
    )
    best = F.max(candidate)
    current = F.max(F.when(F.col("own"), candidate))
    is_eligible = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(100)) < MOVE_PROBABILITY_PERCENT
    )
    # A singleton only joins another singleton with a higher hash, which prevents swaps.
    should_move = F.when(
        best["single"] & current["single"], best["draw"] > current["draw"]
    ).otherwise(is_eligible)
    internal_weight, volume = (
        current[name].cast("decimal(18, 0)") for name in ("weight", "volume")
    )
    return candidates.groupBy("node", "degree").agg(
        F.when(should_move, best["group"]).otherwise(current["group"]).alias("group"),
        (~best["own"]).alias("restless"),
        (internal_weight * total_degree - volume * F.col("degree")).alias("score"),
    )
