"""Brute-force reference implementations of the graph algorithms and model metrics."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd


def build_adjacency(pairs: Iterable[tuple], mutual: bool) -> dict[int, set[int]]:
    """Build an undirected graph from (sender, receiver) pairs, reciprocal only if ``mutual``."""
    edges = {(a, b) for a, b in pairs if None not in (a, b) and a != b}
    graph = defaultdict(set)
    for a, b in edges:
        if not mutual or (b, a) in edges:
            graph[a].add(b)
            graph[b].add(a)
    return dict(graph)


def connected_components(graph: dict[int, set[int]]) -> list[tuple]:
    rows, unvisited = [], set(graph)
    while unvisited:
        members, frontier = set(), {min(unvisited)}
        while frontier:
            members |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in graph[node]
            } - members
        component_id = min(members)
        rows += [(node, component_id, len(members)) for node in members]
        unvisited -= members
    return rows


def core_numbers(graph: dict[int, set[int]]) -> list[tuple]:
    rows, remaining, k = [], set(graph), 1
    while remaining:
        peeled = {node for node in remaining if len(graph[node] & remaining) <= k}
        rows += [(node, len(graph[node]), k) for node in peeled]
        remaining -= peeled
        k += not peeled
    return rows


def page_rank(pairs: Iterable[tuple], iterations: int = 20) -> list[tuple]:
    weights = Counter((a, b) for a, b in pairs if None not in (a, b) and a != b)
    nodes = {node for pair in weights for node in pair}
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return list(scores.items())


def temporal_reachability(messages: Iterable[tuple]) -> list[tuple]:
    """Scan (sender, receiver, time) in time order for each user's minimum hops and first arrival."""
    messages = sorted(
        {(t, a, b) for a, b, t in messages if None not in (a, b, t) and a != b}
    )
    out_degrees = Counter(a for a, _ in {(a, b) for _, a, b in messages})
    origin = min(out_degrees, key=lambda a: (-out_degrees[a], a), default=None)
    arrivals = defaultdict(list)
    for time, a, b in messages:
        hops = (
            [0]
            if a == origin
            else [n for n, arrived_at in arrivals[a] if arrived_at < time]
        )
        if hops and b != origin:
            arrivals[b].append((min(hops) + 1, time))
    return [
        (user, min(n for n, _ in paths), paths[0][1])
        for user, paths in arrivals.items()
        if paths
    ]


def modularity(graph: dict[int, set[int]], community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    volumes = Counter()
    for node, neighbors in graph.items():
        volumes[community[node]] += len(neighbors)
    internal_degree = sum(
        community[a] == community[b]
        for a, neighbors in graph.items()
        for b in neighbors
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def fit_prior_strength(posts: Iterable[tuple[int, int]], mean: float) -> float:
    """Return the prior strength that maximises the beta-binomial likelihood of (viewers, likers)."""
    posts = Counter(posts)

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(strength: float) -> float:
        a, b = strength * mean, strength * (1 - mean)
        return sum(
            w * (log_beta(k + a, n - k + b) - log_beta(a, b))
            for (n, k), w in posts.items()
        )

    return max(np.geomspace(1, 1000, 2000), key=log_likelihood)
