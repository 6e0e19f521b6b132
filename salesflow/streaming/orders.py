"""Incremental updates to orders, items and sales totals from a stream of search pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesflow.functions.money import sum_money
from salesflow.functions.times import truncate_to_day
from salesflow.operators.groups import filter_by_batch_keys, union_all
from salesflow.operators.upsert import STAMP_COLUMNS, fold, with_version_stamps
from salesflow.plans.orders.lines import LINE_COLUMNS
from salesflow.plans.orders.load import (
    REJECTED_RECORDS,
    item_changes,
    order_changes,
    read_start_items,
)
from salesflow.plans.orders.records import (
    ORDER_COLUMNS,
    RECORD_ORDER,
    parse_record_fields,
    rejected,
    valid,
)
from salesflow.plans.orders.staging import stage_lines, stage_records
from salesflow.plans.sales.basics import IS_SALE
from salesflow.sources.folders import Materializer
from salesflow.sources.ledger import ITEMS, ORDERS, UpsertTable
from salesflow.sources.store import Changes, Store
from salesflow.sources.tables import read_current, read_seed_table, read_table
from salesflow.streaming.logs import stream_logs
from salesflow.streaming.sinks import build_idempotent_writer


class SalesTotals(UpsertTable):
    """An upsert table whose versions are signed deltas that are summed rather than overwritten."""

    def fold(
        self, versions: DataFrame, preserved_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the deltas per key, dropping keys that net to zero."""
        return (
            versions.groupBy(*self.key)
            .agg(
                F.sum("sale_count").alias("sale_count"),
                sum_money("revenue").alias("revenue"),
            )
            .where("sale_count != 0 OR revenue != 0")
        )


TOTALS = SalesTotals("sales_totals", ("day", "seller_id", "currency_id"))
# Each order's contribution to the totals, stored so it can be retracted when a newer version arrives.
COUNTED_ORDERS = UpsertTable("counted_orders", ("order_id",), ("seller_id",))
_COUNTED_ORDER_COLUMNS = (
    "order_id",
    "seller_id",
    "status",
    "currency_id",
    "total_amount",
    "date_created",
)


def follow_orders(
    store: Store, start: DataFrame | None, pages: DataFrame
) -> DataStreamWriter:
    """Upsert a stream of pages into ``ORDERS``, seeded from ``start``, and store rejected records."""

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> Changes:
        return order_changes(
            store,
            start,
            stage_records(_repartition_evenly(batch_df), materialize, items=False),
        )

    return build_idempotent_writer(pages, store, "orders", build_changes)


def follow_items(
    store: Store, start: DataFrame | None, details: DataFrame, pages: DataFrame
) -> DataStreamWriter:
    """Upsert order lines from a stream of pages into ``ITEMS``, backfilling from the static ``details``."""

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> Changes:
        records = stage_records(
            _repartition_evenly(batch_df), materialize, orders=False
        )
        lines = stage_lines(
            records, filter_by_batch_keys(details, records, "run_id"), materialize
        )
        return {
            **item_changes(store, start, lines),
            **REJECTED_RECORDS.set(store, rejected(records)),
        }

    return build_idempotent_writer(pages, store, "items", build_changes)


def upsert_orders_and_items_stream(
    store: Store, details: DataFrame, pages: DataFrame
) -> DataStreamWriter:
    """Upsert orders and items in one atomic commit per micro-batch. Both tables must already exist."""

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> Changes:
        records = stage_records(_repartition_evenly(batch_df), materialize)
        lines = stage_lines(
            records, filter_by_batch_keys(details, records, "run_id"), materialize
        )
        return {
            **order_changes(store, None, records),
            **item_changes(store, None, lines),
        }

    return build_idempotent_writer(pages, store, "orders_and_items", build_changes)


def follow_sales_totals(
    store: Store, orders: DataFrame, pages: DataFrame
) -> DataStreamWriter:
    """Update ``TOTALS`` incrementally by retracting each incoming order's old state and adding its new one."""

    def build_changes(batch_df: DataFrame, materialize: Materializer) -> Changes:
        records = with_version_stamps(
            valid(parse_record_fields(_repartition_evenly(batch_df))), *RECORD_ORDER
        )
        incoming_df = materialize(
            records.select(*_COUNTED_ORDER_COLUMNS, *STAMP_COLUMNS)
        )
        existing_df = COUNTED_ORDERS.lookup(store, incoming_df)
        # Existing versions give the state to retract (-1); merged with incoming ones, the state to add (+1).
        versions = union_all(
            existing_df.withColumn("sign", F.explode(F.lit([-1, 1]))),
            incoming_df.withColumn("sign", F.lit(1)),
        )
        signed_orders = fold(
            versions, [*COUNTED_ORDERS.key, "sign"], COUNTED_ORDERS.insert_only
        )
        return {
            **COUNTED_ORDERS.add(store, incoming_df),
            **TOTALS.add(store, _compute_sales_deltas(signed_orders)),
        }

    totals = TOTALS.fold(_compute_sales_deltas(orders.withColumn("sign", F.lit(1))))
    store.publish(
        {
            **TOTALS.seed(store, totals),
            **COUNTED_ORDERS.seed(store, orders.select(*_COUNTED_ORDER_COLUMNS)),
        }
    )
    return build_idempotent_writer(pages, store, "sales_totals", build_changes)


def _repartition_evenly(pages: DataFrame) -> DataFrame:
    """Repartition a batch across all cores, regardless of file count. Parsing costs far more than the shuffle."""
    return pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "page_id"
    )


def _compute_sales_deltas(signed_orders: DataFrame) -> DataFrame:
    return signed_orders.where(IS_SALE).select(
        "seller_id",
        "currency_id",
        truncate_to_day("date_created").alias("day"),
        F.col("sign").alias("sale_count"),
        (F.col("sign") * F.col("total_amount")).alias("revenue"),
    )


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Upsert orders from a stream of search pages."""
    store = Store(spark, out_dir)
    start = read_seed_table(store, data_dir, ORDERS)
    build_writer = partial(follow_orders, store, start)
    stream_logs(
        store.root / "inboxes/orders", data_dir, ["order_pages"], build_writer, in_place
    )
    store.publish(ORDERS.seed(store, start))
    return ORDERS.read(store, *ORDER_COLUMNS, "synced_at")


def stream_items_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Upsert items from a stream of search pages, backfilling from the available order details."""
    store = Store(spark, out_dir)
    start = read_start_items(store, data_dir)
    build_writer = partial(
        follow_items, store, start, read_table(spark, data_dir, "order_details")
    )
    stream_logs(
        store.root / "inboxes/items", data_dir, ["order_pages"], build_writer, in_place
    )
    store.publish(ITEMS.seed(store, start))
    return ITEMS.read(store, *LINE_COLUMNS, "synced_at")


def stream_sales_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Maintain daily sales totals, adjusting them when an order is updated or cancelled."""
    store = Store(spark, out_dir)
    build_writer = partial(
        follow_sales_totals, store, read_current(store, data_dir, ORDERS)
    )
    stream_logs(
        store.root / "inboxes/sales_totals",
        data_dir,
        ["order_pages"],
        build_writer,
        in_place,
    )
    return TOTALS.read(
        store, "seller_id", "currency_id", "day", "sale_count", "revenue"
    )
