"""Community detection using a parallel variant of the Louvain method.

Based on Blondel et al., "Fast unfolding of communities in large networks" (2008): nodes move to the
neighbouring community with the highest modularity gain, then each community is collapsed into one
node and the process repeats. Here many nodes move at once, so their moves can conflict. An
iteration is accepted only if modularity increases, and is otherwise retried with fewer nodes.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from velolake.sources.scratch import materialize

_GAIN_EPSILON = 1e-12


class _CommunityAssignment(NamedTuple):
    """Each node's `community` and best `target`, with the modularity and potential gains."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    best_gain: float
    best_node: int


def _build_level_graph(edges: DataFrame) -> DataFrame:
    """Sum symmetric edge weights per node pair, adding self-loops and the `degree` of `src`."""
    with_self_loops = edges.selectExpr(
        "src", "stack(2, dst, weight, src, 0L) AS (dst, weight)"
    )
    edge_weights = with_self_loops.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    degrees = edge_weights.groupBy("src").agg(F.sum("weight").alias("degree"))
    return materialize(edge_weights.join(degrees, "src"))


def _evaluate_assignment(
    graph: DataFrame, members: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute modularity for `members` (node, degree, community) and find each node's best move."""
    sizes = members.groupBy("community").agg(F.sum("degree").alias("size"))
    neighbours = members.join(sizes, "community").selectExpr(
        "node AS dst", "community", "size"
    )
    # `fit` compares a node's edge weight to a community's other members with the weight expected
    # under the null model.
    expected_weight = f"degree / {total_degree} * (size - IF(is_own, degree, 0))"
    candidates = (
        graph.join(neighbours, "dst")
        .groupBy("src", "degree", "community", "size")
        .agg(
            expr("any(src = dst) AS is_own"),
            expr("sum(weight) AS weight"),
            expr("sum(IF(src = dst, 0, weight)) AS to_others"),
        )
        .withColumn(
            "fit", expr(f"2 * (to_others - {expected_weight}) / {total_degree}")
        )
    )
    nodes = materialize(
        candidates.groupBy("src", "degree")
        .agg(
            expr("max(struct(fit, is_own, size, community)) AS best"),
            expr(
                "max(struct(fit, weight, size, community)) FILTER (WHERE is_own) AS own"
            ),
        )
        .selectExpr(
            "src AS node",
            "degree",
            "own.community",
            "best.community AS target",
            "(best.size, best.community) > (own.size, own.community) AS target_is_larger",
            "best.fit - own.fit AS gain",
            f"(own.weight - degree / {total_degree} * own.size) / {total_degree} AS worth",
        )
    )
    totals = nodes.selectExpr(
        "sum(worth)", "sum(gain)", "max(gain)", "max((gain, node)).node"
    )
    return _CommunityAssignment(nodes, *totals.first())


def _move_nodes(
    graph: DataFrame, total_degree: int, tolerance: float
) -> DataFrame | None:
    """Return each `node`'s `community` after one local moving phase, or None if no node moved."""
    singletons = graph.filter("src = dst").selectExpr(
        "src AS node", "degree", "src AS community"
    )
    initial = current = _evaluate_assignment(graph, singletons, total_degree)
    sample_modulus = 2
    for iteration in count():
        if current.best_gain < _GAIN_EPSILON or current.total_gain < tolerance * abs(
            current.modularity
        ):
            return (
                None
                if current is initial
                else current.nodes.select("node", "community")
            )
        # Singletons would just swap communities, so the first iteration only moves to larger ones.
        should_move = (
            f"pmod(xxhash64(node, {iteration}), {sample_modulus}) = 0"
            if iteration
            else "target_is_larger"
        )
        community = f"IF({should_move} OR node = {current.best_node}, target, community) AS community"
        candidate = _evaluate_assignment(
            graph, current.nodes.selectExpr("node", "degree", community), total_degree
        )
        if candidate.modularity > current.modularity + _GAIN_EPSILON / 2:
            current, sample_modulus = candidate, 2
        else:
            sample_modulus *= 2


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each `node` a `community`, given undirected edges with a positive integer `weight`.

    Nodes only join a neighbour's community, so disconnected nodes never share one. Stops when the
    combined relative modularity gain of all remaining moves is below `tolerance`.
    """
    graph = _build_level_graph(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    total_degree = graph.agg(F.sum("weight")).first()[0]
    members = graph.filter("src = dst").selectExpr("src AS node", "src AS community")
    while (
        total_degree
        and (mapping := _move_nodes(graph, total_degree, tolerance)) is not None
    ):
        members = _map_nodes_to_communities(members, "community", mapping)
        graph = _build_level_graph(
            _map_nodes_to_communities(
                _map_nodes_to_communities(graph, "src", mapping), "dst", mapping
            )
        )
    return materialize(members.select("node", "community"))


def _map_nodes_to_communities(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace the node ids in `column` with their community ids from `mapping`."""
    joined = df.join(mapping.toDF(column, "merged_into"), column)
    return joined.drop(column).withColumnRenamed("merged_into", column)
