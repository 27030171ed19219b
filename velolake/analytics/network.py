"""Graph analytics on the network of stations connected by trips.

Trips are scanned once and aggregated to one edge per route; the algorithms iterate on those edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from velolake.analytics.routes import ROUTE, route_counts, routed_trips
from velolake.graph.communities import find_communities
from velolake.graph.components import connected_components
from velolake.graph.pagerank import page_rank
from velolake.graph.paths import shortest_paths
from velolake.operators.medians import compute_medians
from velolake.sources.scratch import materialize

_EXCLUDE_ROUND_TRIPS = "start_station_id <> end_station_id"


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return materialize(route_counts(trips).toDF("src", "dst", "weight"))


def _aggregate_node_traffic(edges: DataFrame) -> DataFrame:
    """Sum each node's outgoing and incoming edge weights as `departures` and `arrivals`."""
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, outward, inward)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("outward").alias("departures"), F.sum("inward").alias("arrivals")
    )


def compute_station_page_rank(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank, with edges weighted by trip count."""
    edges = _build_route_edges(trips)
    ranked = _aggregate_node_traffic(edges).join(page_rank(edges), "node")
    return ranked.selectExpr(
        "node AS station_id", "departures", "arrivals", "score AS flow_score"
    )


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Find connected components of stations, linking pairs that have trips in both directions."""
    routes = materialize(trips.select(ROUTE).distinct().toDF("src", "dst"))
    edges = routes.filter("src <> dst").join(
        routes.toDF("dst", "src"), ["src", "dst"], "left_semi"
    )
    stations = routes.selectExpr("explode(array(src, dst)) AS node").dropna().distinct()
    components = connected_components(stations, edges.filter("src < dst"))
    component_sizes = components.groupBy("component").agg(
        count("*").alias("area_stations")
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(count("*").alias("links"))
    return (
        components.join(component_sizes, "component")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS station_id",
            "component AS area_id",
            "area_stations",
            "coalesce(links, 0) AS links",
        )
    )


def compute_travel_times_from_hub(trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Compute shortest paths from the busiest station, using median trip duration as edge cost."""
    start_counts = (
        trips.filter("start_station_id IS NOT NULL").groupBy("start_station_id").count()
    )
    hub = (
        start_counts.orderBy(desc("count"), "start_station_id")
        .limit(1)
        .toDF("node", "trips")
    )
    valid_trips = routed_trips(trips).filter(f"{_EXCLUDE_ROUND_TRIPS} AND duration > 0")
    edges = compute_medians(valid_trips, ROUTE, "duration").filter(
        f"sample_size >= {min_trips}"
    )
    paths = shortest_paths(
        hub, edges.select(*ROUTE, "lower_median").toDF("src", "dst", "cost")
    )
    return paths.selectExpr("node AS station_id", "total AS total_sec", "legs")


def detect_station_communities(trips: DataFrame) -> DataFrame:
    """Detect communities of densely connected stations, identified by their lowest station id."""
    edges = _build_route_edges(trips.filter(_EXCLUDE_ROUND_TRIPS))
    memberships = find_communities(edges)
    communities = memberships.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_stations")
    )
    return (
        _aggregate_node_traffic(edges)
        .join(memberships, "node")
        .join(communities, "community")
        .selectExpr(
            "node AS station_id",
            "departures + arrivals AS trip_ends",
            "community_id",
            "community_stations",
        )
    )
