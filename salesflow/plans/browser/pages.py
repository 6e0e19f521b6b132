"""Paginate tables and export pages or whole tables as CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.paging import (
    SortKey,
    get_numbered_pages,
    page_offset,
    seek_page,
    with_row_numbers,
)
from salesflow.plans.sales.basics import read_lines
from salesflow.schemas import LINE_KEY
from salesflow.sources import catalog
from salesflow.sources.csv_files import export_csv, read_csv, write_page_csv
from salesflow.sources.folders import resolve_output_folder
from salesflow.sources.tables import read_table

logger = logging.getLogger(__name__)

DEFAULT_PAGE_SIZE = 50
DEFAULT_SORTS = {
    "stored_orders": SortKey.parse("-date_created,order_id"),
    "loaded_orders": SortKey.parse("-synced_at,order_id"),
    "loaded_items": [
        *SortKey.parse("-synced_at"),
        *(SortKey(name, nulls_first=True) for name in LINE_KEY),
    ],
}


def read_pages(
    spark: SparkSession,
    schema: str,
    table: str,
    page_numbers: Sequence[int],
    page_size: int,
    sort_by: str | None = None,
) -> DataFrame:
    """Read pages of a catalog table or view, sorted by ``sort_by``, else its default sort or first column.

    If the sort keys may not be unique, a hash of the whole row is the tiebreaker, so pages never overlap.
    """
    df = catalog.read_catalog_table(spark, schema, table)
    if not sort_by and table in DEFAULT_SORTS:
        return get_numbered_pages(df, DEFAULT_SORTS[table], page_numbers, page_size)
    sort_keys = SortKey.parse(sort_by) if sort_by else [SortKey(df.columns[0])]
    df = df.withColumn("_tie", F.xxhash64(F.to_json(F.struct("*"))))
    return get_numbered_pages(
        df, [*sort_keys, SortKey("_tie")], page_numbers, page_size
    ).drop("_tie")


def browse_page(
    spark: SparkSession,
    schema: str,
    table: str,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    sort_by: str | None = None,
) -> DataFrame:
    """Read one page of a catalog table or view in a deterministic order."""
    return read_pages(spark, schema, table, [page], page_size, sort_by)


def table_page_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str = "marketplace",
    table: str = "stored_orders",
    page: int = 3,
    page_size: int = DEFAULT_PAGE_SIZE,
    sort_by: str | None = None,
) -> DataFrame:
    """Validate a page request, read the page in a deterministic order and export it as CSV.

    The stored orders are registered as ``marketplace.stored_orders``. Any other table or view in an
    allowed catalog schema can also be requested.
    """
    catalog.validate_and_quote_table(schema, table)
    page_offset(page, page_size)
    catalog.register_external_table(spark, data_dir, "marketplace", "stored_orders")
    page_rows = browse_page(spark, schema, table, page, page_size, sort_by)
    folder = resolve_output_folder(spark, out_dir, "export")
    file_name = f"{schema}.{table}.page{page}.csv"
    write_page_csv(page_rows, folder, file_name)
    logger.info(
        "wrote %d rows to %s/%s", page_rows.coalesce(1).count(), folder.path, file_name
    )
    return page_rows


def table_seek_page(
    spark: SparkSession,
    data_dir: str,
    after_updated: datetime | None = datetime(2025, 11, 28),
    after_order_id: int = 0,
    limit: int = 5000,
) -> DataFrame:
    """Fetch the orders after a ``(last_updated, order_id)`` cursor using keyset pagination."""
    orders = read_table(spark, data_dir, "stored_orders").select(
        "order_id", "seller_id", "status", "total_amount", "last_updated"
    )
    sort_keys = [SortKey("last_updated"), SortKey("order_id")]
    return seek_page(orders, sort_keys, (after_updated, after_order_id), limit)


def table_page_index(
    spark: SparkSession, data_dir: str, page_size: int = 250
) -> DataFrame:
    """Index each page of the items table by its first row, so a client can jump to any page."""
    page_offset(1, page_size)
    columns = ("item_id", "variation_id", "line_id")
    items = read_lines(spark, data_dir).select(*columns, "order_id")
    return (
        with_row_numbers(
            items, [SortKey(name, nulls_first=True) for name in items.columns]
        )
        .groupBy(F.ceil(F.col("row_no") / page_size).alias("page_no"))
        .agg(
            (F.min("row_no") - 1).alias("row_offset"),
            F.count("*").alias("row_count"),
            *(F.min_by(name, "row_no").alias(f"first_{name}") for name in columns),
            F.max_by("line_id", "row_no").alias("last_line_id"),
        )
    )


def table_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "stored_items",
) -> DataFrame:
    """Export a whole table as CSV files, then read them back and return the result."""
    df = read_table(spark, data_dir, table)
    folder = resolve_output_folder(spark, out_dir, "export")
    export_csv(df, folder, table)
    return read_csv(spark, (folder / table).path, df.schema)
