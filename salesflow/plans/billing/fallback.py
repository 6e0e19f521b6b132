"""Fall back to billing reports when marketplace policy blocks the order search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.money import sum_money
from salesflow.plans.billing.charges import read_sale_fees
from salesflow.plans.runs.health import policy_blocked_runs
from salesflow.sources.tables import read_table


def billing_fallback_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each seller's orders from its billed sale fees.

    Returns one row per order, seller and currency. ``is_stored`` is false if the order is missing from
    the orders table, and ``search_blocked`` is true if the seller's order search was blocked.
    """
    blocked_by_seller = policy_blocked_runs(spark, data_dir).groupBy("seller_id")
    reports = (
        read_table(spark, data_dir, "report_runs")
        .join(
            blocked_by_seller.agg(F.bool_or("needs_fallback").alias("search_blocked")),
            "seller_id",
            "left",
        )
        .select("report_id", "seller_id", "search_blocked")
    )
    stored_orders = read_table(spark, data_dir, "stored_orders")
    return (
        read_sale_fees(
            spark, data_dir, "report_id", "charged_at", "item_id", "currency_id"
        )
        .join(reports, "report_id")
        .groupBy("order_id", "seller_id", "currency_id", "search_blocked")
        .agg(
            F.min("charged_at").alias("first_charged_at"),
            F.count_distinct("item_id").alias("listings"),
            sum_money("amount").alias("fees"),
        )
        .join(
            stored_orders.select("order_id", F.lit(True).alias("is_stored")),
            "order_id",
            "left",
        )
        .fillna(False, ["is_stored", "search_blocked"])
    )
