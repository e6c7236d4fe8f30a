"""Test graph algorithms against brute-force implementations on challenging topologies."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest

from pulsemill.graph.cohesion import get_active_nodes
from pulsemill.operators.joins import SaltedDataFrame
from pulsemill.plans import graph
from pulsemill.plans.sql_parts import IN_REPORT_WINDOW
from pulsemill.session import checkpointed
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    message,
    collect_sorted_rows,
    run_duckdb,
    get_sample_data_dir,
    write_source,
)


def mutual(pairs) -> list[tuple]:
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def write_graph_source(source_dir, edges) -> str:
    return write_source(
        source_dir, message_actions=[message(src, dst) for src, dst in edges]
    )


def read_edges(source) -> list[tuple]:
    return collect_sorted_rows(
        run_duckdb("SELECT user_id, receiver_id FROM message_actions", source)
    )


@pytest.fixture(scope="module")
def shapes(tmp_path_factory):
    """Write a long path, a lollipop graph, two linked hubs, random edges and edge-case rows."""
    rng = random.Random(1)
    edges = mutual(
        [
            *pairwise(range(100, 125)),
            *combinations(range(200, 206), 2),
            *pairwise(range(205, 210)),
            *[(hub, leaf) for hub in (300, 301) for leaf in range(302, 350)],
            (300, 301),
            (-(2**63), 2**63 - 1),
        ]
    )
    edges += [(rng.randrange(400, 430), rng.randrange(400, 430)) for _ in range(450)]
    edges += [(1, 1), (None, 2), (3, None), (4, 5), (4, 5), (0, 4)]
    return write_graph_source(tmp_path_factory.mktemp("shapes"), edges)


def test_connected_components(spark, small_shards, shapes):
    expected = brute_force.connected_components(
        brute_force.build_adjacency(read_edges(shapes), mutual=False)
    )
    assert_rows_equal(graph.message_components(spark, shapes), expected)


def test_core_numbers(spark, small_shards, shapes):
    expected = brute_force.core_numbers(
        brute_force.build_adjacency(read_edges(shapes), mutual=True)
    )
    assert_rows_equal(graph.contact_core_numbers(spark, shapes), expected)


def test_page_rank(spark, small_shards, shapes):
    scores = collect_sorted_rows(graph.message_influence_rank(spark, shapes))
    assert_rows_equal(scores, brute_force.page_rank(read_edges(shapes)))
    assert sum(score for _, score in scores) == pytest.approx(1)


def test_clustering_coefficients(spark, small_shards, shapes):
    clustering_df = graph.contact_clustering(spark, shapes)
    assert_matches_sql(clustering_df, graph.CONTACT_CLUSTERING_SQL, shapes)


def test_temporal_reachability_tracks_earliest_arrival_and_min_hops_separately(
    spark, tmp_path
):
    def at_minute(offset: int):
        return at("2024-01-25 10:00") + timedelta(minutes=offset)

    path_edges = [(1, 2, 1), (2, 3, 2), (3, 4, 3), (1, 4, 9), (4, 5, 4), (4, 6, 10)]
    ignored_edges = [(2, 7, 1), (5, 8, 0), (3, 1, 5)]
    rows = [
        message(src, dst, at_minute(offset))
        for src, dst, offset in path_edges + ignored_edges
    ]
    expected = [(2, 1, 1), (3, 2, 2), (4, 1, 3), (5, 4, 4), (6, 2, 10)]
    assert_rows_equal(
        graph.message_reach_hops(spark, write_source(tmp_path, message_actions=rows)),
        [(user, hops, at_minute(offset)) for user, hops, offset in expected],
    )


def test_temporal_reachability_on_edge_case_data(spark, small_shards, odd_source):
    sql = f"SELECT user_id, receiver_id, time FROM message_actions WHERE {IN_REPORT_WINDOW}"
    expected = brute_force.temporal_reachability(
        collect_sorted_rows(run_duckdb(sql, odd_source))
    )
    assert_rows_equal(graph.message_reach_hops(spark, odd_source), expected)


def validate_and_compute_modularity(rows, source) -> float:
    """Assert that the communities form a valid graph partition and return its modularity."""
    adjacency = brute_force.build_adjacency(read_edges(source), mutual=True)
    component_by_user = {
        user: label for user, label, _ in brute_force.connected_components(adjacency)
    }
    community_by_user = {user: label for user, label, _ in rows}
    sizes = Counter(community_by_user.values())
    assert len(rows) == len(adjacency) and community_by_user.keys() == adjacency.keys()
    for user, label, size in rows:
        assert community_by_user[label] == label <= user and size == sizes[label]
        assert component_by_user[user] == component_by_user[label]
    return brute_force.modularity(adjacency, community_by_user)


def test_sample_communities_have_high_modularity(spark):
    source = get_sample_data_dir("sf0.01")
    assert (
        validate_and_compute_modularity(
            collect_sorted_rows(graph.contact_communities(spark, source)), source
        )
        >= 0.75
    )


def test_communities_are_robust_to_hubs_and_row_order(spark, tmp_path, request):
    clique_edges = [
        pair for n in range(0, 96, 8) for pair in combinations(range(n, n + 8), 2)
    ]
    edges = mutual([*clique_edges, *[(1000, user) for user in range(96)], (2000, 2001)])
    source = write_graph_source(tmp_path / "forward", edges)
    communities = collect_sorted_rows(graph.contact_communities(spark, source))
    assert validate_and_compute_modularity(communities, source) >= 0.65
    request.getfixturevalue("small_shards")
    assert_rows_equal(
        graph.contact_communities(
            spark, write_graph_source(tmp_path / "back", edges[::-1])
        ),
        communities,
    )


@pytest.mark.parametrize(
    ("groups", "size", "contacts", "between"),
    [(10, 1000, 12, 0.28), (4, 2000, 10, 0.13), (3, 5000, 16, 0.04)],
)
def test_detects_large_sparse_communities(
    spark, tmp_path, groups, size, contacts, between
):
    """Use random planted-partition graphs with a ground-truth modularity of about 0.62."""
    rng, pairs = random.Random(0), []
    for user in rng.choices(range(groups * size), k=groups * size * contacts // 2):
        group = user // size + (
            rng.randrange(1, groups) if rng.random() < between else 0
        )
        pairs.append((user, group % groups * size + rng.randrange(size)))
    source = write_graph_source(tmp_path, mutual(pairs))
    assert (
        validate_and_compute_modularity(
            collect_sorted_rows(graph.contact_communities(spark, source)), source
        )
        >= 0.6
    )


def test_communities_keep_merging_after_local_moves_converge(spark, tmp_path):
    clique_edges = [
        pair for n in range(0, 256, 4) for pair in combinations(range(n, n + 4), 2)
    ]
    ring_edges = [(n + 3, (n + 4) % 256) for n in range(0, 256, 4)]
    source = write_graph_source(tmp_path, mutual([*clique_edges, *ring_edges]))
    assert (
        validate_and_compute_modularity(
            collect_sorted_rows(graph.contact_communities(spark, source)), source
        )
        >= 0.89
    )


def test_community_detection_avoids_broadcast_joins(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_checkpoint(df, replaces=()):
        df.explain()
        return checkpointed(df, replaces)

    monkeypatch.setattr(
        "pulsemill.graph.communities.checkpointed", explain_and_checkpoint
    )
    triangle_edges = [*combinations((1, 2, 3), 2), *combinations((4, 5, 6), 2)]
    communities_df = graph.contact_communities(
        spark, write_graph_source(tmp_path, mutual(triangle_edges))
    )
    assert_rows_equal(
        communities_df, [(user, 1 if user < 4 else 4, 3) for user in range(1, 7)]
    )
    communities_df.explain()
    physical_plans = capsys.readouterr().out
    assert (
        "SortMergeJoin" in physical_plans and "BroadcastExchange" not in physical_plans
    )


def test_recomputes_only_neighbours_of_nodes_with_decreased_bounds(spark):
    edges_df = spark.createDataFrame(mutual(pairwise(range(8))), "src long, dst long")
    bounds = [(node, 1 if node == 3 else 2, 2) for node in range(8)]
    nodes_df = spark.createDataFrame(bounds, "node long, bound long, before long")
    assert_rows_equal(
        get_active_nodes(SaltedDataFrame.of(edges_df, "src"), nodes_df), [(2,), (4,)]
    )


def test_suggestions_count_hubs_but_require_two_common_contacts(spark, tmp_path):
    hub_edges = [(0, user) for user in range(1, 200)]
    edges = [
        *mutual([*hub_edges, (500, 1), (500, 2), (500, 3), (501, 1), (501, 2)]),
        (3, 2),
        (500, 0),
    ]
    assert_rows_equal(
        graph.contact_suggestions(spark, write_graph_source(tmp_path, edges)),
        [(0, 1, 501, 2), (1, 1, 2, 3), (1, 2, 3, 2), (2, 1, 1, 3), (3, 1, 1, 2)]
        + [(500, 1, 501, 2), (501, 1, 0, 2), (501, 2, 500, 2)],
    )
