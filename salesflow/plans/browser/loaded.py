"""Browse orders and items through the catalog while they are still being loaded."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.groups import union_all
from salesflow.operators.paging import page_offset
from salesflow.plans.browser.pages import DEFAULT_PAGE_SIZE, read_pages
from salesflow.plans.orders.load import read_start_items
from salesflow.sources import catalog
from salesflow.sources.ledger import ITEMS, ORDERS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_seed_table, read_table
from salesflow.streaming.logs import iter_log_streams, run_available_now
from salesflow.streaming.orders import upsert_orders_and_items_stream

logger = logging.getLogger(__name__)

LOADED_TABLES = {"loaded_orders": ORDERS, "loaded_items": ITEMS}
_DISPLAY_COLUMNS = (
    "order_id",
    "item_id",
    "variation_id",
    "status",
    "total_amount",
    "quantity",
    "synced_at",
)


def read_first_middle_last_pages(
    spark: SparkSession, schema: str, table: str, page_size: int
) -> DataFrame:
    """Read the first, middle and last pages of a table or view, adding ``table_name`` and ``page_no``."""
    last_page = max(
        1,
        math.ceil(catalog.read_catalog_table(spark, schema, table).count() / page_size),
    )
    page_rows = read_pages(
        spark,
        schema,
        table,
        sorted({1, math.ceil(last_page / 2), last_page}),
        page_size,
    )
    return page_rows.withColumns(
        {"table_name": F.lit(table), "page_no": F.ceil(F.col("row_no") / page_size)}
    )


def loaded_tables_browse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str = "marketplace",
    page_size: int = DEFAULT_PAGE_SIZE,
    in_place: bool = False,
) -> DataFrame:
    """Stream orders and items into tables that stay queryable, and return their first, middle and last pages.

    The ``loaded_orders`` and ``loaded_items`` views are registered once, and every query sees the latest
    commit. Whenever the stream catches up, the latest order is read and its sync time is logged.
    """
    catalog.validate_and_quote_schema(schema)
    page_offset(1, page_size)
    store = Store(spark, out_dir)
    details = read_table(spark, data_dir, "order_details")
    store.publish(
        {
            **ORDERS.seed(store, read_seed_table(store, data_dir, ORDERS)),
            **ITEMS.seed(store, read_start_items(store, data_dir)),
        }
    )
    for name, ledger in LOADED_TABLES.items():
        catalog.register_store_view(store, ledger.table, schema, name)
    for (pages,) in iter_log_streams(
        store.root / "inboxes/orders_and_items", data_dir, ["order_pages"], in_place
    ):
        run_available_now(upsert_orders_and_items_stream(store, details, pages))
        latest_order = read_pages(spark, schema, "loaded_orders", [1], page_size=1)
        logger.info(
            "loaded up to %s", latest_order.select(F.max("synced_at")).first()[0]
        )
    page_rows = union_all(
        *(
            read_first_middle_last_pages(spark, schema, name, page_size)
            for name in LOADED_TABLES
        )
    )
    return page_rows.select("table_name", "row_no", "page_no", *_DISPLAY_COLUMNS)
