"""Shared definitions and readers for sales and current order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import truncate_to_day, truncate_to_month
from salesflow.operators.groups import last_per_key
from salesflow.schemas import LINE_KEY
from salesflow.sources.tables import read_table

# These predicates are SQL strings so that catalog views can reuse them.
IS_SALE = "lower(status) = 'paid'"
IS_CANCELLED = "lower(status) = 'cancelled'"

LINE_ORDER = ("synced_at", "line_id")
DAYS_PER_WEEK = 7


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders, adding the UTC ``day`` and ``month`` of their creation."""
    orders = read_table(spark, data_dir, "stored_orders")
    return orders.withColumns(
        {
            "day": truncate_to_day("date_created"),
            "month": truncate_to_month("date_created"),
        }
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paid orders."""
    return read_orders(spark, data_dir).where(IS_SALE)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order lines. Lines written by a load have unique keys and a null ``line_id``."""
    items = read_table(spark, data_dir, "stored_items")
    return (
        items
        if "line_id" in items.columns
        else items.select(F.lit(None).cast("long").alias("line_id"), "*")
    )


def read_current_lines(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the latest synced line per key, selecting only key and ordering columns plus ``extra_cols``."""
    items = read_lines(spark, data_dir).select(*LINE_KEY, *LINE_ORDER, *extra_cols)
    return last_per_key(items, LINE_KEY, LINE_ORDER)


def earnings_per_unit() -> dict[str, Column]:
    """Return expressions for a line's per-unit gross revenue, discount and fees."""
    discount = F.greatest(F.col("full_unit_price") - F.col("unit_price"), F.lit(0))
    return {
        "gross": F.col("unit_price"),
        "discount": discount,
        "fees": F.col("sale_fee"),
    }
