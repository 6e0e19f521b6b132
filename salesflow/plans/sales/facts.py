"""Line-level sales fact table for reporting, refreshed incrementally after each load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.money import (
    multiply_by_quantity,
    money_difference,
    total_or_zero,
)
from salesflow.functions.times import truncate_to_day, time_literal
from salesflow.operators.groups import union_all
from salesflow.plans.orders.load import load_pages
from salesflow.plans.runs.starts import read_runs
from salesflow.plans.sales.basics import IS_SALE, earnings_per_unit
from salesflow.schemas import LINE_KEY
from salesflow.sources.folders import scratch
from salesflow.sources.ledger import ITEMS, ORDERS, SELLERS, UpsertTable
from salesflow.sources.store import Store
from salesflow.sources.tables import read_for_parsing

SALES_FACTS = UpsertTable("sales_facts", LINE_KEY)


def build_sales_facts(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each paid order line with its seller, day and earnings. Earnings are null without a unit price."""
    sales = orders.where(IS_SALE).select(
        "order_id",
        "seller_id",
        "buyer_id",
        truncate_to_day("date_created").alias("day"),
    )
    earnings = (
        F.when(
            F.isnotnull("unit_price"), total_or_zero(multiply_by_quantity(amount))
        ).alias(name)
        for name, amount in earnings_per_unit().items()
    )
    return (
        items.join(sales, "order_id")
        .join(sellers.select("seller_id", "site_id"), "seller_id", "left")
        .select(
            *LINE_KEY,
            "seller_id",
            "site_id",
            "buyer_id",
            "day",
            "sku",
            "quantity",
            "currency_id",
            *earnings,
        )
        .withColumn("net", money_difference("gross", "fees"))
    )


def refresh_facts(store: Store) -> None:
    """Incrementally refresh ``SALES_FACTS``, recomputing only orders in rewritten files or with changed sellers."""
    as_of = store.notes.get("sales_facts_version")
    sellers = SELLERS.read(store, "seller_id", "site_id")
    if as_of is None:
        facts = build_sales_facts(ORDERS.read(store), ITEMS.read(store), sellers)
        store.publish(SALES_FACTS.seed(store, facts), sales_facts_version=store.version)
        return
    prev_snapshot = Store(store.spark, store.root.path, as_of)
    if all(
        store.parts(source.table) == prev_snapshot.parts(source.table)
        for source in (ORDERS, ITEMS, SELLERS)
    ):
        return
    with scratch(store.spark) as materializer:
        changes = [
            source.read_differing(store, prev_snapshot).select("order_id")
            for source in (ORDERS, ITEMS)
        ]
        changed_sellers = materializer(
            sellers.subtract(SELLERS.read(prev_snapshot, *sellers.columns))
        )
        if not changed_sellers.isEmpty():
            changes.append(
                SALES_FACTS.read(store)
                .join(changed_sellers, "seller_id", "semi")
                .select("order_id")
            )
        order_ids = materializer(union_all(*changes).distinct())
        facts = build_sales_facts(
            ORDERS.lookup(store, order_ids), ITEMS.lookup(store, order_ids), sellers
        )
        store.publish(
            SALES_FACTS.replace(store, order_ids, facts),
            sales_facts_version=store.version,
        )


def sales_facts_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 12, 6),
) -> DataFrame:
    """Load the pages in two batches split at ``cutoff``, refreshing the fact table after each."""
    store = Store(spark, out_dir)
    runs = read_runs(spark, data_dir)
    pages = read_for_parsing(spark, data_dir, "order_pages")
    is_before_cutoff = F.col("fetched_at") < time_literal(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        refresh_facts(load_pages(store, data_dir, runs, pages.where(batch_filter)))
    return SALES_FACTS.read(store)
