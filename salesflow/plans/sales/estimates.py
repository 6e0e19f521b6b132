"""Approximate aggregations using sketches: compact summaries built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans.orders.lines import read_embedded_lines
from salesflow.plans.sales.basics import read_sales
from salesflow.sources.folders import materialize

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketches are merged in this many groups first, so that no task has to merge them all.
MERGE_GROUPS = 256


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by seller and month, by seller, by month, and overall.

    Only the finest grain scans the orders; coarser levels merge its HyperLogLog sketches.
    """
    level = F.get(F.lit(["seller_month", "seller", "month", "all"]), F.grouping_id())
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        read_sales(spark, data_dir)
        .where("buyer_id IS NOT NULL")
        .groupBy("seller_id", "month")
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("buyer_id", HLL_BITS).alias("sketch"),
        )
        .cube("seller_id", "month")
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sale_count"),
            F.least(estimate, F.sum("sales")).alias("buyers"),
        )
        .select("level", "seller_id", "month", "sale_count", "buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per currency and month.

    The sketch uses doubles, which lose precision for large amounts, so a second pass looks up the
    exact decimal amount for each estimate.
    """
    amounts = (
        read_sales(spark, data_dir)
        .where("total_amount IS NOT NULL")
        .select(F.struct("currency_id", "month").alias("market"), "total_amount")
        .withColumn("estimate", F.col("total_amount").cast("double"))
    )
    estimates = F.percentile_approx(
        "estimate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    market_quantiles = materialize(
        amounts.groupBy("market")
        .agg(F.count("*").alias("sale_count"), estimates.alias("estimates"))
        .select(
            "market", "sale_count", F.posexplode("estimates").alias("place", "estimate")
        )
    )
    quantile_cols = (
        F.min(F.when(F.col("place") == index, F.col("total_amount"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        amounts.join(market_quantiles, ["market", "estimate"])
        .groupBy("market.currency_id", "market.month", "sale_count")
        .agg(*quantile_cols)
    )


def approx_frequent_listings(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent listings (heavy hitters) directly from the raw order pages.

    Reports every listing with at least ``share`` of all lines, and none with less than half of that:
    the frequent-items sketch is sized to keep its error below a quarter of ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    max_items_tracked = F.lit(int(20 / share))
    candidate_count = F.lit(int(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", "item_id", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, candidate_count
    )
    return (
        read_embedded_lines(spark, data_dir, "item_id")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        # Spark cannot merge an empty set of sketches; a grouping key avoids that on empty input.
        .groupBy(F.col("lines") > 0)
        .agg(F.sum("lines").alias("total_lines"), frequent_items.alias("frequent"))
        .select(
            F.inline_outer("frequent").alias("item_id", "estimated_lines"),
            "total_lines",
        )
        .where(F.col("estimated_lines") >= 0.75 * share * F.col("total_lines"))
    )
