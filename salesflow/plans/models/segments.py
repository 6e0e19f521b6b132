"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans.sales.basics import read_sales
from salesflow.sources.folders import materialize

logger = logging.getLogger(__name__)

RFM_METRICS = ("recency_days", "sale_count", "spend")
# K-means can converge to a local optimum, so restart it while inertia / total sum of squares exceeds this.
ACCEPTABLE_INERTIA_RATIO = 0.35
MAX_KMEANS_RUNS = 6


def compute_rfm_metrics(sales: DataFrame, today: date) -> DataFrame:
    """Compute RFM metrics per buyer. ``spend`` is scaled by each currency's mean order value to be additive."""
    amount = F.when(F.col("total_amount") > 0, F.col("total_amount").cast("double"))
    purchases = sales.where("buyer_id IS NOT NULL").select(
        "buyer_id", "day", F.struct("currency_id").alias("market"), amount.alias("paid")
    )
    currency_means = materialize(
        purchases.groupBy("market").agg(F.avg("paid").alias("mean"))
    )
    return (
        purchases.join(currency_means, "market")
        .groupBy("buyer_id")
        .agg(
            F.greatest(F.datediff(F.lit(today), F.max("day")), F.lit(0)).alias(
                "recency_days"
            ),
            F.count("*").alias("sale_count"),
            F.zeroifnull(F.sum(F.col("paid") / F.col("mean"))).alias("spend"),
        )
    )


def with_segments(buyers: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised, log-transformed RFM metrics."""
    features = _standardise_features(buyers)
    if not features:
        return buyers.withColumn("segment", F.lit(0))
    vectors = buyers.select(array_to_vector(F.array(*features)).alias("features"))
    centroids = _fit_centroids(
        vectors, num_segments, total_spread=len(features) * buyers.count()
    )
    distances = (
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return (
        buyers.withColumn("distances", F.array(*distances))
        .withColumn("segment", nearest_index.cast("int"))
        .drop("distances")
    )


def _standardise_features(buyers: DataFrame) -> list[Column]:
    """Return a z-score column for each log-transformed metric, skipping constant metrics."""
    log_metrics = [F.log1p(name) for name in RFM_METRICS]
    stats = buyers.select(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.max(col) > F.min(col))
            for col in log_metrics
        )
    )
    return [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_metrics, stats.first())
        if varies
    ]


def _fit_centroids(
    vectors: DataFrame, num_segments: int, total_spread: float
) -> list[list[float]]:
    runs = []
    for seed in range(MAX_KMEANS_RUNS):
        model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        runs.append((model.summary.trainingCost / total_spread, centroids))
        if runs[-1][0] <= ACCEPTABLE_INERTIA_RATIO:
            break
    inertia_ratio, centroids = min(runs)
    logger.info(
        "the segments leave %.1f%% of the spread between buyers", 100 * inertia_ratio
    )
    return centroids


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2025, 12, 1),
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers by their RFM metrics. Segment 0 holds the most recent buyers."""
    return with_segments(
        materialize(compute_rfm_metrics(read_sales(spark, data_dir), today)), segments
    )
