"""Sales and revenue by day, week and month.

Window functions run over daily or monthly aggregates, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.money import sum_money, total_or_zero
from salesflow.plans.sales.basics import (
    IS_CANCELLED,
    IS_SALE,
    DAYS_PER_WEEK,
    read_orders,
    read_sales,
)
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

_ACCOUNT_KEY = ("seller_id", "currency_id")


def daily_seller_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report orders, sales, cancellations and revenue for each seller, currency and day.

    If the report already exists in the store, only the days present in the input are overwritten.
    """
    orders = read_orders(spark, data_dir)
    is_sale = F.expr(IS_SALE)
    report = orders.groupBy(*_ACCOUNT_KEY, "day").agg(
        F.count("*").alias("order_count"),
        F.count_if(is_sale).alias("sale_count"),
        F.count_if(F.expr(IS_CANCELLED)).alias("cancelled_count"),
        sum_money(F.when(is_sale, F.col("total_amount"))).alias("revenue"),
        sum_money(F.when(is_sale, F.col("paid_amount"))).alias("collected"),
        F.count_distinct(F.when(is_sale, F.col("buyer_id"))).alias("buyers"),
    )
    store = Store(spark, out_dir)
    if "daily_sales" in store.tables:
        input_days = orders.select("day").distinct()
        report = report.unionByName(
            store.read("daily_sales").join(input_days, "day", "anti")
        )
    return store.publish({"daily_sales": report}).read("daily_sales")


def rolling_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling seven-day sales, along with the previous week's revenue."""
    day_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("day_no")
    week_window = day_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    prev_week_window = day_window.rangeBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    rolling_metrics = {
        "sale_count": F.sum("sales").over(week_window),
        "revenue": total_or_zero(F.sum("amount").over(week_window)),
        "buyers": F.sum("buyer_change").over(day_window),
        "previous_revenue": total_or_zero(F.sum("amount").over(prev_week_window)),
    }
    return (
        _daily_sales_with_buyer_deltas(read_sales(spark, data_dir))
        .withColumn("day_no", F.unix_date("day"))
        .withColumns(rolling_metrics)
        .where("sales > 0")
        .select(*_ACCOUNT_KEY, "day", *rolling_metrics)
    )


def _daily_sales_with_buyer_deltas(sales: DataFrame) -> DataFrame:
    """Return daily sales and the daily change in the rolling seven-day distinct buyer count.

    Avoids collecting sets of buyers: each buyer contributes +1 on a purchase day, and -1 a week
    later or on their next purchase day, whichever comes first.
    """
    next_purchase = F.lead("day").over(
        Window.partitionBy(*_ACCOUNT_KEY, "buyer_id").orderBy("day")
    )
    exit_day = F.least(F.date_add("day", DAYS_PER_WEEK), next_purchase)
    is_entry = F.col("move") == 0
    has_buyer = F.isnotnull("buyer_id")
    return (
        sales.groupBy(*_ACCOUNT_KEY, "buyer_id", "day")
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("amount"))
        .withColumn("moves", F.array("day", exit_day))
        .drop("day")
        .select("*", F.posexplode("moves").alias("move", "day"))
        .groupBy(*_ACCOUNT_KEY, "day")
        .agg(
            F.sum(F.when(is_entry, F.col("sales"))).alias("sales"),
            F.sum(F.when(is_entry, F.col("amount"))).alias("amount"),
            F.sum(F.when(~has_buyer, 0).when(is_entry, 1).otherwise(-1)).alias(
                "buyer_change"
            ),
        )
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by currency, site and month, with subtotals for each site and currency."""
    seller_sites = read_table(spark, data_dir, "stored_sellers").select(
        "seller_id", "site_id"
    )
    group_cols = ["currency_id", "site_id", "month"]
    level = (
        F.when(F.grouping("site_id") == 1, "currency")
        .when(F.grouping("month") == 1, "site")
        .otherwise("month")
    )
    return (
        read_sales(spark, data_dir)
        .groupBy(*_ACCOUNT_KEY, "month")
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("amount"))
        .join(seller_sites, "seller_id", "left")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("seller_id").alias("sellers"),
            sum_money("amount").alias("revenue"),
        )
        .select("level", *group_cols, "sale_count", "sellers", "revenue")
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly buyer retention, with cohorts defined by first purchase month."""
    months_later = F.months_between("month", "cohort").cast("int").alias("months_later")
    cohort_window = Window.partitionBy("seller_id", "cohort").orderBy("months_later")
    return (
        read_sales(spark, data_dir)
        .where("buyer_id IS NOT NULL")
        .select("seller_id", "buyer_id", "month")
        .distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("seller_id", "buyer_id"))
        )
        .groupBy("seller_id", "cohort", months_later)
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", F.first("buyers").over(cohort_window))
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )
