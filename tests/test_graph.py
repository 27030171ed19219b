from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, connect_duckdb, frame, collect_records
from velolake.analytics import queries
from velolake.definitions import load_sql_definition
from velolake.graph.communities import find_communities
from velolake.graph.components import connected_components
from velolake.graph.pagerank import page_rank
from velolake.graph.paths import shortest_paths
from velolake.tables import Table


def create_edges_df(spark, edges, value_col="weight"):
    table = Table("edges", dict.fromkeys(["src", "dst", value_col], "bigint"))
    return frame(spark, table, [dict(zip(table.columns, edge)) for edge in edges])


def to_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    return nodes, weights


def query_route_counts(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("velolake.analytics", "route_counts"))
        .fetchall()
    )


def reference_page_rank(weights):
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    uniform = np.ones(num_nodes) / max(num_nodes, 1)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), uniform
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, 0.15 * uniform
    ).tolist()


def modularity(weights, labels):
    normalized = weights / weights.sum()
    null_model = np.outer(normalized.sum(axis=1), normalized.sum(axis=1))
    return (normalized - null_model)[np.equal.outer(labels, labels)].sum()


def greedy_modularity(weights):
    """Return the modularity reached by greedily merging the highest-gain pair of communities."""
    normalized = weights / weights.sum()
    gains = 2 * (normalized - np.outer(normalized.sum(axis=1), normalized.sum(axis=1)))
    score = gains.trace() / 2
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        score += gains[i, j]
        gains[i] = gains[:, i] = gains[i] + gains[j]
        gains[j] = gains[:, j] = -np.inf
    return score


def test_flow_rank_matches_exact_page_rank_solution(spark, data_dir):
    nodes, weights = to_adjacency_matrix(query_route_counts(data_dir))
    weighted_degrees = [weights.sum(axis=axis).astype(int).tolist() for axis in (1, 0)]
    ranked = collect_records(
        queries.station_flow_rank(spark, data_dir).orderBy("station_id")
    )
    assert [tuple(row.values())[:3] for row in ranked] == list(
        zip(nodes, *weighted_degrees)
    )
    assert [row["flow_score"] for row in ranked] == pytest.approx(
        reference_page_rank(weights), 1e-8
    )


def test_page_rank_converges_on_long_cycle_with_dangling_node(spark):
    edges = [(node, (node + 1) % 20, 1) for node in range(20)] + [
        (0, 99, 3),
        (50, 50, 1),
    ]
    scores = [
        row.score
        for row in page_rank(create_edges_df(spark, edges)).orderBy("node").collect()
    ]
    assert scores == pytest.approx(
        reference_page_rank(to_adjacency_matrix(edges)[1]), 1e-8
    )


def test_connected_components_handles_long_chain(spark):
    chain = Random(5).sample(range(2, 1000), 998)
    edges_df = create_edges_df(
        spark, [*zip(chain, chain[1:]), (1, 1), (chain[1], chain[0])]
    )
    components_df = connected_components(spark.range(1000).toDF("node"), edges_df)
    assert_same_rows(components_df, [(node, min(node, 2)) for node in range(1000)])


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    chain = [(node, node + 1, 1) for node in range(12)]
    edges_df = create_edges_df(
        spark, [*chain, (0, 2, 2), (0, 12, 13), (5, 0, 1), (99, 0, 1)], "cost"
    )
    paths_df = shortest_paths(spark.range(1).toDF("node"), edges_df)
    assert_same_rows(paths_df, [(node, node, node - (node >= 2)) for node in range(13)])


def assert_community_quality(spark, data_dir):
    nodes, weights = to_adjacency_matrix(
        [route for route in query_route_counts(data_dir) if route[0] != route[1]]
    )
    weights = weights + weights.T
    actual = collect_records(
        queries.station_communities(spark, data_dir).orderBy("station_id")
    )
    labels = [row["community_id"] for row in actual]
    expected = [
        (node, int(weighted_degree), nodes[labels.index(label)], labels.count(label))
        for node, weighted_degree, label in zip(
            nodes, weights.sum(axis=1), labels, strict=True
        )
    ]
    assert_same_rows(actual, expected)
    assert modularity(weights, labels) >= 0.9 * greedy_modularity(weights)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "awkward_dir"])
def test_community_modularity_is_close_to_greedy_baseline(spark, request, folder):
    assert_community_quality(spark, request.getfixturevalue(folder))


def test_communities_match_cliques_and_do_not_span_components(spark):
    cliques = [range(0, 5), range(10, 15), range(20, 22), range(30, 32)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        (4, 10, 1)
    ]
    members = {}
    for node, community in (
        find_communities(create_edges_df(spark, edges)).orderBy("node").collect()
    ):
        members.setdefault(community, []).append(node)
    assert list(members.values()) == [list(clique) for clique in cliques]


def test_empty_input_returns_no_communities(spark, empty_dir):
    assert queries.station_communities(spark, empty_dir).isEmpty()
