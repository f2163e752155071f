"""Clustering of items by seasonal demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    transform,
    zip_with,
)

from shelfwise.functions.numbers import array_sum
from shelfwise.inputs import Inputs
from shelfwise.operators import sales
from shelfwise.plans.forecasting.scores import publish_scores
from shelfwise.session import materialize


def build_seasonal_profiles(
    monthly: DataFrame, min_active_months: int = 12
) -> DataFrame:
    """Return the ``profile`` and ``peak_month`` of each item with enough active months.

    A profile holds each calendar month's share of demand, from January to December.
    """
    shares = transform(
        "by_month", lambda quantity: quantity.cast("double") / col("total")
    )
    return (
        sales.group_by_item(sales.filter_active_months(monthly))
        .agg(
            sales.sum_by_month_of_year().alias("by_month"),
            F.sum("quantity").cast("double").alias("total"),
            count("*").alias("active_months"),
        )
        .filter(col("active_months") >= min_active_months)
        .select(
            "item",
            array_position("by_month", array_max("by_month"))
            .cast("int")
            .alias("peak_month"),
            shares.alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Assign each profile a k-means ``cluster``, using the best of several random initialisations."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0)).drop("features")
    # The default block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=num_clusters, maxIter=50, tol=1e-3, solver="row")
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.transform(features_df)
        .withColumnRenamed("prediction", "cluster")
        .drop("features")
    )


def seasonal_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster regularly sold items by seasonality, so each cluster can have its own buying calendar.

    ``distance`` is the squared distance from an item's profile to its cluster centroid. Cluster
    sizes and centroids are written to ``scores``.
    """
    profiles = build_seasonal_profiles(Inputs(spark, data_dir).monthly_demand())
    clustered = cluster_profiles(profiles, clusters)
    mean_profile = array(*(avg(col("profile")[i]) for i in range(12)))
    summary = clustered.groupBy("cluster").agg(
        count("*").alias("items"), mean_profile.alias("mean_profile")
    )
    centroids = publish_scores(summary, out_dir, "seasonal_clusters")
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    return clustered.join(broadcast(centroids), "cluster").select(
        "item", "peak_month", "cluster", array_sum(squared_diffs).alias("distance")
    )
