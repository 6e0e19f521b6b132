"""Audit how upserts change orders over time, including overwritten values and stale rows.

When unioned with incoming records, a stored order has a null fetch time, so it sorts first.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import time_literal, time_bucket
from salesflow.operators.groups import last_per_key, union_all, with_group_values
from salesflow.operators.timelines import Timeline
from salesflow.plans.orders.details import with_backfill
from salesflow.plans.orders.lines import explode_lines
from salesflow.plans.orders.load import (
    item_versions,
    order_versions,
    stored_item_versions,
)
from salesflow.plans.orders.records import (
    RECORD_ORDER,
    STATE_COLUMNS,
    parse_record_fields,
    read_valid_fields,
)
from salesflow.plans.orders.staging import stage_records
from salesflow.schemas import LINE_KEY, PARTY_COLUMNS
from salesflow.sources.folders import materialize, scratch
from salesflow.sources.ledger import ORDERS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_for_parsing, read_table

SNAPSHOTS = replace(ORDERS, table="order_snapshots")


def classify_record_changes(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct records, each with its ``effect`` on the order and an ``is_stale`` flag."""
    state = F.struct(*STATE_COLUMNS).alias("state")
    # Rejects and empty pages are kept for counting, but partitioned separately from the order timelines.
    exclusion_key = F.when(
        F.isnotnull("reason") | F.isnull("pos"), F.col("page_id")
    ).alias("aside")
    versions = union_all(
        records.select(
            "run_id", *RECORD_ORDER, "order_id", state, exclusion_key
        ).distinct(),
        orders.select("order_id", state),
    )
    effect = (
        F.when(F.isnull("pos"), None)
        .when(F.isnotnull("aside"), "rejected")
        .when(F.isnull("previous"), "inserted")
        .when(F.equal_null("state", "previous"), "unchanged")
        .otherwise("changed")
    )
    is_out_of_order = F.col("state.last_updated") < F.col("previous.last_updated")
    return (
        Timeline(["order_id", "aside"], RECORD_ORDER, time_bucket("fetched_at"))
        .with_neighbours(versions, "state")
        .where("run_id IS NOT NULL")
        .withColumn("effect", effect)
        .withColumn("is_stale", (F.col("effect") == "changed") & is_out_of_order)
    )


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, changed, unchanged and stale records of each run."""
    records = parse_record_fields(
        read_for_parsing(spark, data_dir, "order_pages"), keep_empty=True
    )
    effects = ("rejected", "inserted", "changed", "unchanged")
    return (
        classify_record_changes(read_table(spark, data_dir, "stored_orders"), records)
        .groupBy("run_id")
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("responses"),
            F.count("pos").alias("records"),
            *(F.count_if(F.col("effect") == name).alias(name) for name in effects),
            F.count_if("is_stale").alias("stale"),
        )
    )


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, with one row per validity interval."""
    stored_orders = read_table(spark, data_dir, "stored_orders").select(
        "order_id", "status", "synced_at"
    )
    records = read_valid_fields(spark, data_dir).select(
        "order_id", "status", *RECORD_ORDER
    )
    seen_at = F.coalesce("fetched_at", "synced_at")
    observations = union_all(records.distinct(), stored_orders).withColumn(
        "seen_at", seen_at
    )
    history = (
        Timeline(["order_id"], RECORD_ORDER, time_bucket("fetched_at"))
        .spells(observations, "status", "seen_at")
        .select(
            "order_id",
            F.col("spell_no").cast("int").alias("version"),
            "status",
            F.col("first_at").alias("valid_from"),
            F.col("following_at").alias("valid_to"),
            F.col("row_count").alias("sightings"),
        )
    )
    return (
        Store(spark, out_dir)
        .publish({"status_history": history})
        .read("status_history")
    )


def diff_orders(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return orders that are new or whose state changed, ignoring the sync time and raw payload."""
    state = F.struct(*STATE_COLUMNS)
    changed_columns = (
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in STATE_COLUMNS
    )
    return (
        new_orders.select("order_id", state.alias("new"))
        .join(old_orders.select("order_id", state.alias("old")), "order_id", "left")
        .where(~F.equal_null("old", "new"))
        .select(
            "order_id",
            F.when(F.isnull("old"), "insert").otherwise("update").alias("change"),
            F.when(F.isnotnull("old"), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.col("old.status").alias("old_status"),
            F.col("new.status").alias("new_status"),
            F.col("old.paid_amount").alias("old_paid_amount"),
            F.col("new.paid_amount").alias("new_paid_amount"),
        )
    )


def orders_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 12, 6),
) -> DataFrame:
    """Publish snapshots of the orders table as of the cutoff and as of now, and return their diff."""
    store = Store(spark, out_dir)
    is_before_cutoff = F.col("fetched_at") < time_literal(cutoff)
    with scratch(spark) as checkpoint:
        records = stage_records(
            read_for_parsing(spark, data_dir, "order_pages"), checkpoint, items=False
        )
        stored_orders = read_table(spark, data_dir, "stored_orders")
        store.publish(
            SNAPSHOTS.rebuild(
                store, stored_orders, order_versions(records.where(is_before_cutoff))
            )
        )
        old_store = Store(spark, store.root.path, store.version)
        store.publish(
            SNAPSHOTS.add(store, order_versions(records.where(~is_before_cutoff)))
        )
    return diff_orders(
        SNAPSHOTS.read_differing(old_store, store),
        SNAPSHOTS.read_differing(store, old_store),
    )


def insert_only_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose insert-only seller, cart, buyer or shipment id differs from the latest payload."""
    parties = F.struct(*PARTY_COLUMNS).alias("parties")
    versions = union_all(
        read_valid_fields(spark, data_dir).select("order_id", parties, *RECORD_ORDER),
        read_table(spark, data_dir, "stored_orders").select("order_id", parties),
    )
    version = F.struct(*RECORD_ORDER, "parties")
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"first.parties.{name}").alias("kept_value"),
            F.col(f"last.parties.{name}").alias("latest_value"),
        )
        for name in PARTY_COLUMNS
    )
    conflict_type = (
        F.when(F.isnull("kept_value"), "never_filled")
        .when(F.isnull("latest_value"), "withdrawn")
        .otherwise("different")
    )
    return (
        versions.groupBy("order_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .select("order_id", F.inline(F.array(*comparisons)))
        .where(~F.equal_null("kept_value", "latest_value"))
        .withColumn("conflict", conflict_type)
    )


def dropped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that remain in the items table but are missing from the order's latest payload.

    A line qualifies if and only if another line of its order was last written by a later record.
    """
    columns = (*LINE_KEY, "quantity", "unit_price", "synced_at")
    stored_items = stored_item_versions(read_table(spark, data_dir, "stored_items"))
    pages = read_for_parsing(spark, data_dir, "order_pages")
    with scratch(spark) as checkpoint:
        records = stage_records(pages, checkpoint, orders=False)
        lines = explode_lines(
            with_backfill(records, read_table(spark, data_dir, "order_details"))
        )
        versions = union_all(stored_items, item_versions(lines)).select(
            *columns, "last_stamp"
        )
        record_version = F.col("last_stamp").dropFields("line_pos").alias("set_by")
        latest_lines = last_per_key(versions, LINE_KEY, ["last_stamp"])
        items = materialize(latest_lines.select(*columns, record_version))
    return (
        with_group_values(
            items, ["order_id"], F.struct(*LINE_KEY), newest=F.max("set_by")
        )
        .where("newest.is_change AND set_by < newest")
        .select(*columns, F.col("newest.serial").alias("newest_page_id"))
    )
