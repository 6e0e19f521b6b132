"""Data quality checks and repairs for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import quoted
from salesflow.functions.money import (
    multiply_by_quantity,
    money_difference,
    sum_money_strict,
)
from salesflow.operators.groups import last_per_key, union_all
from salesflow.plans.sales.basics import LINE_ORDER, read_current_lines, read_lines
from salesflow.schemas import LINE_KEY
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

PROFILED_TABLES = ("stored_orders", "stored_items", "stored_sellers")
# Primary-strength Unicode collation: ignores case and accents, but not spaces.
SKU_COLLATION = "UNICODE_CI_AI"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts per column, plus empty count and max length for strings.

    Scans all columns in one pass and pre-aggregates by value to avoid a single task per column.
    """
    string_values = F.array(
        *(F.col(quoted(name)).cast("string") for name in df.columns)
    )
    value_counts = (
        df.select(F.posexplode(string_values).alias("id", "value"))
        .groupBy("id", "value")
        .count()
    )
    # Zero-count placeholders ensure every column is reported, even for an empty table.
    placeholders = df.sparkSession.range(len(df.columns)).withColumn("count", F.lit(0))
    row_count = F.col("count")
    is_string = F.get(F.lit([dtype == "string" for _, dtype in df.dtypes]), "id")
    return (
        union_all(value_counts, placeholders)
        .groupBy("id")
        .agg(
            F.get(F.lit(df.columns), "id").alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(F.col("value") == "", row_count).when(is_string, 0)).alias(
                "empty_count"
            ),
            F.when(is_string, F.max(F.length("value"))).alias("max_length"),
        )
        .drop("id")
    )


def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the orders, items and sellers tables to sanity-check a load."""

    def profile_table(table_name: str) -> DataFrame:
        column_stats = profile_columns(read_table(spark, data_dir, table_name))
        return column_stats.select(F.lit(table_name).alias("table_name"), "*")

    return union_all(*map(profile_table, PROFILED_TABLES))


def stored_items_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the items table, keeping the latest line per key and quarantining the rest.

    A database unique constraint treats nulls as distinct, so every load reinserts rows with a
    null variation.
    """
    items = read_lines(spark, data_dir)
    items_with_line_id = items.where("line_id IS NOT NULL")
    duplicate_count = (F.count("*") - 1).alias("removed")
    store = Store(spark, out_dir).publish(
        {
            "repaired_items": last_per_key(
                items, LINE_KEY, LINE_ORDER, duplicate_count
            ),
            "removed_items": items_with_line_id.join(
                read_current_lines(spark, data_dir), "line_id", "anti"
            ),
        }
    )
    return store.read("repaired_items").drop("raw_json")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with line totals, flagging orphaned lines and orders without lines."""
    line_totals = (
        read_current_lines(spark, data_dir, "currency_id", "unit_price", "quantity")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_money_strict(multiply_by_quantity("unit_price")).alias("lines_amount"),
            F.min("currency_id").alias("least_currency"),
            F.max("currency_id").alias("greatest_currency"),
        )
    )
    orders = read_table(spark, data_dir, "stored_orders").withColumn(
        "is_stored", F.lit(True)
    )
    currency = F.col("currency_id")
    is_mixed_currency = (currency != F.col("least_currency")) | (
        currency != F.col("greatest_currency")
    )
    match_status = (
        F.when(F.isnull("is_stored"), "no_order")
        .when(F.isnull("line_count"), "no_lines")
        .when(is_mixed_currency, "mixed_currency")
        .when(F.isnull("total_amount") | F.isnull("lines_amount"), "unknown")
        .when(F.col("total_amount") == F.col("lines_amount"), "match")
        .otherwise("mismatch")
    )
    difference = money_difference("total_amount", "lines_amount")
    return orders.join(line_totals, "order_id", "full").select(
        "order_id",
        F.zeroifnull("line_count").alias("line_count"),
        "total_amount",
        "lines_amount",
        F.when(match_status.isin("match", "mismatch"), difference).alias("difference"),
        match_status.alias("verdict"),
    )


def sku_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each seller's SKUs, ignoring case and accents, under the most frequent spelling."""
    order_sellers = read_table(spark, data_dir, "stored_orders").select(
        "order_id", "seller_id"
    )
    return (
        read_current_lines(spark, data_dir, "sku", "quantity")
        .where("sku != ''")
        .join(order_sellers, "order_id")
        .groupBy("seller_id", "sku")
        .agg(F.count("*").alias("lines"), F.try_sum("quantity").alias("units"))
        .groupBy("seller_id", F.collate("sku", SKU_COLLATION).alias("alike"))
        .agg(
            F.min_by("sku", F.struct(-F.col("lines"), "sku")).alias("sku"),
            F.count("*").alias("spellings"),
            F.sum("lines").alias("line_count"),
            F.try_sum("units").alias("units"),
        )
        .drop("alike")
    )
