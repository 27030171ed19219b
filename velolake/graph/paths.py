"""Single-source shortest paths, relaxing edges until convergence (Bellman-Ford)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from velolake.sources.scratch import materialize

STEPS_PER_PASS = 4


def _relax(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of newly improved nodes; self-loops retain existing distances."""
    candidate = "struct(total + cost AS total, legs + int(src <> dst) AS legs, src <> dst AS improved)"
    return (
        distances.join(edges, expr("node = src AND (improved OR src = dst)"))
        .groupBy("dst")
        .agg(expr(f"min({candidate}) AS best"))
        .selectExpr("dst AS node", "best.*")
    )


def shortest_paths(source: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `source` over edges with a non-negative `cost`.

    `total` is the minimum path cost, and `legs` is the minimum hop count at that cost.
    """
    distances = materialize(
        source.selectExpr("node", "0L AS total", "0 AS legs", "true AS improved")
    )
    non_loop_edges = materialize(
        edges.filter("src <> dst").select("src", "dst", "cost")
    )
    nodes = (
        non_loop_edges.selectExpr("dst AS node")
        .union(distances.select("node"))
        .distinct()
    )
    edges = materialize(
        non_loop_edges.union(
            nodes.selectExpr("node AS src", "node AS dst", "0L AS cost")
        )
    )
    while not distances.filter("improved").isEmpty():
        for _ in range(STEPS_PER_PASS):
            distances = _relax(distances, edges)
        distances = materialize(distances)
    return distances.drop("improved")
