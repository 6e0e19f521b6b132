"""Group orders and listings into connected components by shared IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.components import group_by_links
from salesflow.operators.groups import with_group_values
from salesflow.plans.sales.basics import read_current_lines
from salesflow.sources.folders import materialize
from salesflow.sources.tables import read_table


def purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into purchases, linking them transitively by shared carts and shipments."""
    orders = read_table(spark, data_dir, "stored_orders")
    links = orders.unpivot(
        "order_id", ["pack_id", "shipping_id"], "kind", "id"
    ).dropna()
    purchases = (
        group_by_links(links, "order_id", "kind", "id")
        .transform(
            with_group_values,
            ["component"],
            "node",
            least=F.min("node"),
            size=F.count("*"),
        )
        .withColumnRenamed("node", "order_id")
    )
    return orders.join(purchases, "order_id", "left").select(
        "order_id",
        F.coalesce("least", "order_id").alias("purchase_id"),
        F.coalesce("size", F.lit(1)).alias("purchase_size"),
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each seller's listings into product families by shared SKUs to identify relistings."""
    order_sellers = read_table(spark, data_dir, "stored_orders").select(
        "order_id", "seller_id"
    )
    listing_skus = materialize(
        read_current_lines(spark, data_dir, "sku", "quantity")
        .join(order_sellers, "order_id")
        .groupBy("seller_id", "item_id", "sku")
        .agg(F.try_sum("quantity").alias("units"))
    ).withColumn("node", F.concat_ws(":", "seller_id", "item_id"))
    components = group_by_links(
        listing_skus.where("sku != ''"), "node", "seller_id", "sku"
    )
    listings = (
        listing_skus.groupBy("node", "seller_id", "item_id")
        .agg(F.try_sum("units").alias("units"))
        .join(components, "node", "left")
        .select(
            "seller_id",
            "item_id",
            "units",
            F.coalesce("component", "node").alias("family"),
        )
    )
    return with_group_values(
        listings,
        ["family"],
        "item_id",
        family_item_id=F.min("item_id"),
        family_size=F.count("*"),
        family_units=F.try_sum("units"),
    ).drop("units", "family")
