"""Peer groups: cluster sensors with similar daily profiles, which could share statistics and ranges."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import HOURS_PER_DAY
from furrow.operators.selection import filter_usable_readings
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage


def build_daily_profiles(df: DataFrame, reading_type: str) -> DataFrame:
    """Build each sensor's `profile` of exact medians per UTC hour of day. Sensors missing any hour are excluded."""
    filtered_df = df.filter(F.col("reading_type") == reading_type)
    readings = filter_usable_readings(filtered_df).select(
        "sensor_id", "timestamp", "value"
    )
    medians = (
        split_groups_by_size(readings, ["sensor_id"], sized_by=filtered_df)
        .subdivide(
            "hour_of_day",
            lambda subset_df: subset_df.withColumn("hour_of_day", F.hour("timestamp")),
        )
        .medians("value", F.col("value"))
    )
    profile = F.sort_array(F.collect_list(F.struct("hour_of_day", "value")))["value"]
    return (
        medians.groupBy("sensor_id")
        .agg(profile.alias("profile"))
        .filter(F.size("profile") == HOURS_PER_DAY)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, num_restarts: int = 6
) -> DataFrame:
    """Return each profile's mean, k-means `cluster` and Euclidean `distance` from the cluster centroid."""
    clustered_df = truncate_lineage(
        _assign_clusters(
            truncate_lineage(profiles.hint("rebalance")), num_clusters, num_restarts
        )
    )
    centroid = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    return join_lookup(
        clustered_df,
        clustered_df.groupBy("cluster").agg(centroid.alias("centre")),
        ["cluster"],
    ).select(
        "sensor_id",
        (
            F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY
        ).alias("profile_mean"),
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Fit k-means with several seeds in parallel and apply the lowest-cost model, to guard against poor local optima."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        for seed in range(num_restarts)
    ]
    with ThreadPoolExecutor(num_restarts) as pool:
        models = list(
            pool.map(lambda estimator: estimator.fit(features_df), estimators)
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
