"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from velolake.operators.skew import salted_join
from velolake.sources.scratch import materialize

# Edges in this module are stored as (high, low): the larger and the smaller node id.
_SYMMETRIC_EDGES_EXPR = "stack(2, high, low, low, high) AS (node, other)"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    # The join key is skewed: a large component's root is the `low` end of most of its edges.
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbour."""
    by_node = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy("node")
    return (
        by_node.agg(expr("count(*) > 1 AND any(other < node) AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`, holding the smallest reachable `node` id.

    Edges are treated as undirected.
    """
    stars = materialize(
        edges.filter("src <> dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    components = stars.selectExpr("high AS node", "low AS component")
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
