"""Listing analytics: best-sellers, earnings, price history and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.money import multiply_by_quantity, money_difference, sum_money
from salesflow.functions.times import time_bucket
from salesflow.operators.cooccurrence import find_frequent_pairs
from salesflow.operators.timelines import Timeline
from salesflow.plans.sales.basics import (
    LINE_ORDER,
    earnings_per_unit,
    read_current_lines,
    read_sales,
)
from salesflow.schemas import LINE_KEY
from salesflow.sources.folders import materialize
from salesflow.sources.tables import read_table


def top_listings(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each seller's top listings by units sold. Each task shuffles only its local top N."""
    sales = read_sales(spark, data_dir).select("order_id", "seller_id")
    rank_window = Window.partitionBy("seller_id").orderBy(F.desc("units"), "item_id")
    return (
        read_current_lines(spark, data_dir, "title", "quantity")
        .join(sales, "order_id")
        .groupBy("seller_id", "item_id")
        .agg(
            F.max_by(
                "title", F.when(F.isnotnull("title"), F.struct(*LINE_ORDER, *LINE_KEY))
            ).alias("title"),
            F.try_sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("sale_count"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("seller_id", "place", "item_id", "title", "units", "sale_count")
    )


def listing_fees_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each listing's revenue after discounts and marketplace fees."""
    columns = ("currency_id", "quantity", "unit_price", "full_unit_price", "sale_fee")
    fee_share = F.try_divide(
        F.col("fees").cast("double"), F.col("gross").cast("double")
    )
    return (
        read_current_lines(spark, data_dir, *columns)
        .where("unit_price IS NOT NULL")
        .join(read_sales(spark, data_dir), "order_id", "semi")
        .groupBy("item_id", "currency_id")
        .agg(
            F.try_sum("quantity").alias("units"),
            *(
                sum_money(multiply_by_quantity(amount)).alias(name)
                for name, amount in earnings_per_unit().items()
            ),
        )
        .withColumns({"net": money_difference("gross", "fees"), "fee_share": fee_share})
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each listing's price history from orders, with one row per constant-price interval."""
    orders = read_table(spark, data_dir, "stored_orders").select(
        "order_id", "date_created"
    )
    prices = (
        read_current_lines(spark, data_dir, "currency_id", "unit_price")
        .where("unit_price IS NOT NULL")
        .join(orders, "order_id")
    )
    listing_key = ["item_id", "currency_id"]
    return (
        Timeline(
            listing_key,
            ["date_created", "line_id", "order_id", "variation_id"],
            time_bucket("date_created"),
        )
        .spells(prices, "unit_price", "date_created")
        .select(
            *listing_key,
            "spell_no",
            "unit_price",
            F.col("previous_value").alias("previous_price"),
            "first_at",
            "last_at",
            F.col("row_count").alias("line_count"),
        )
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of listings that were bought in the same cart at least twice, with their lift.

    A basket is all sales of one cart, or a single sale that has no cart.
    """
    standalone_order_id = F.when(F.isnull("pack_id"), F.col("order_id")).alias(
        "order_id"
    )
    sales = read_sales(spark, data_dir).withColumn(
        "basket", F.struct("pack_id", standalone_order_id)
    )
    basket_items = materialize(
        read_table(spark, data_dir, "stored_items")
        .join(sales.select("order_id", "basket"), "order_id")
        .select("basket", F.col("item_id").alias("item"))
        .distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    support_count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets") * float(basket_count) / support_count_product
    return find_frequent_pairs(basket_items).withColumn("lift", lift)
