"""Behavioural customer segmentation, as an alternative to the segments declared in the customer file."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ordermill.operators.customers import build_customer_profiles
from ordermill.sources.warehouse import read_orders

log = logging.getLogger(__name__)

NUM_CLUSTERS = 5
MAX_ITERATIONS = 300
# K-means has converged when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.005
# A poor initialization can leave a cluster empty, in which case the fit is retried with the next seed.
SEEDS = range(5)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, order count and lifetime value.

    Clustering uses only behavioural features. Clusters are numbered by mean lifetime value, with 5 the highest.
    """
    return with_cluster(build_customer_profiles(read_orders(spark, data_dir)))


def with_cluster(customers: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster`` column to customer profiles, numbered from 1 by ascending mean lifetime value."""
    scaled_df = _with_scaled_features(customers)
    k = scaled_df.select("point").distinct().limit(num_clusters).count()
    if k < 2:
        return customers.withColumn("cluster", lit(1))
    features_df = scaled_df.withColumn("features", array_to_vector("point"))
    for seed in SEEDS:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed * num_clusters,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            log.warning(
                "The clusters were still moving after %d iterations", MAX_ITERATIONS
            )
        predictions = model.transform(features_df)
        cluster_means = (
            predictions.groupBy("prediction")
            .agg(avg("lifetime_value").alias("value"))
            .collect()
        )
        if len(cluster_means) == k:
            break
    sorted_cluster_ids = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (row.value, row.prediction))
    ]
    cluster_rank = array_position(lit(sorted_cluster_ids), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*customers.columns, cluster_rank.alias("cluster"))


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add a ``point`` array of recency, log order count and log value, each standardized to mean 0 and variance 1."""
    features = [
        F.col("recency_days"),
        F.log("total_orders"),
        log1p(greatest("lifetime_value", lit(0.0))),
    ]
    stats = customers.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    )
    scaled_features = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            features, stats.first(), strict=True
        )
    ]
    return customers.withColumn("point", array(*scaled_features))
