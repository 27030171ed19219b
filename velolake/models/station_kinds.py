"""Clustering of stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, hour, lit

from velolake.operators.facts import departures
from velolake.sources.scratch import materialize


def build_hourly_profiles(trips: DataFrame, min_departures: int) -> DataFrame:
    """Compute hourly shares (`features`) and `peak_hour` per station with enough `departures`."""
    counts_sql = (
        "transform(sequence(0, 23), hour -> coalesce(try_element_at(hours, hour), 0))"
    )
    return (
        departures(trips)
        .groupBy("station_id", hour("starttime").alias("start_hour"))
        .agg(count("*").alias("trips"))
        .groupBy("station_id")
        .agg(
            F.sum("trips").alias("departures"),
            expr("map_from_entries(collect_list(struct(start_hour, trips))) AS hours"),
        )
        .filter(f"departures >= {min_departures}")
        .withColumn("counts", expr(counts_sql))
        .selectExpr(
            "station_id",
            "departures",
            "int(array_position(counts, array_max(counts))) - 1 AS peak_hour",
            "transform(counts, trips -> trips / departures) AS features",
        )
        .withColumn("features", array_to_vector(col("features")))
    )


def _score_clustering(model: KMeansModel) -> tuple[int, float]:
    """Return a score that favours more non-empty clusters, then lower training cost."""
    summary = model.summary
    return sum(size > 0 for size in summary.clusterSizes), -summary.trainingCost


def cluster_stations(
    trips: DataFrame, k: int = 3, min_departures: int = 20, num_runs: int = 3
) -> DataFrame:
    """Cluster the hourly profiles with k-means, keeping the best of `num_runs` random starts.

    Clusters are numbered from 1 in order of their lowest station id. There are fewer than `k`
    clusters only if there are fewer than `k` distinct profiles.
    """
    profiles = build_hourly_profiles(trips, min_departures)
    profiles = materialize(profiles.sortWithinPartitions("station_id"))
    output_cols = ["station_id", "departures", "peak_hour"]
    k = min(k, profiles.select("features").distinct().count())
    if k < 2:
        return profiles.select(*output_cols, lit(1).alias("cluster_no"))
    estimators = (
        KMeans(k=k, seed=seed, initSteps=3, maxIter=100, tol=0)
        for seed in range(num_runs)
    )
    clustered_df = max(
        (kmeans.fit(profiles) for kmeans in estimators), key=_score_clustering
    ).transform(profiles)
    min_id_by_cluster = dict(
        clustered_df.groupBy("prediction").agg(F.min("station_id")).collect()
    )
    sorted_clusters = sorted(min_id_by_cluster, key=min_id_by_cluster.get)
    cluster_no = array_position(lit(sorted_clusters), col("prediction")).cast("int")
    return clustered_df.select(*output_cols, cluster_no.alias("cluster_no"))
