"""Strict bulk load: each run is one transaction, and any validation error rolls it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.payload import is_empty
from salesflow.operators.groups import union_all
from salesflow.plans.orders.lines import LINE, LINE_COLUMNS, explode_lines
from salesflow.plans.orders.load import (
    REJECTED_RECORDS,
    item_versions,
    order_versions,
    read_start_items,
)
from salesflow.plans.orders.records import RECORD_ORDER, rejected, valid
from salesflow.plans.orders.staging import stage_records
from salesflow.sources.folders import scratch
from salesflow.sources.ledger import ITEMS, ORDERS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_deduplicated_log, read_seed_table

_LINEAGE_COLUMNS = ("run_id", *RECORD_ORDER)


def validate_lines(records: DataFrame) -> DataFrame:
    """Return the item elements embedded in valid records, with any validation error in ``fault``."""
    return explode_lines(valid(records)).select(
        *_LINEAGE_COLUMNS,
        "line_pos",
        *LINE_COLUMNS,
        "raw_json",
        "reason",
        _line_error_reason().alias("fault"),
    )


def _line_error_reason() -> Column:
    reason = F.col("reason")
    has_no_item = F.isnotnull("line") & F.isnull("line.item")
    has_malformed_item = null_as_false(
        F.when(has_no_item, ~is_empty(LINE.look_up("item")))
    )
    return (
        F.when(reason == "not_list", "bad_items")
        .when((reason == "not_object") | has_malformed_item, "bad_element")
        .when(reason == "bad_variation", "bad_variation")
    )


def run_transactions(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each run's outcome: its first ``fault`` in record order, or its applied order and line counts."""
    record_checks = records.where("pos IS NOT NULL").select(
        *_LINEAGE_COLUMNS,
        F.when(F.isnotnull("reason"), "bad_order").alias("fault"),
        F.lit(True).alias("is_order"),
    )
    line_checks = lines.select(
        *_LINEAGE_COLUMNS, "line_pos", "fault", F.isnull("reason").alias("is_line")
    )
    first_error = F.min(
        F.when(F.isnotnull("fault"), F.struct(*RECORD_ORDER, "line_pos", "fault"))
    )
    is_committed = F.isnull(first_error)
    return (
        union_all(record_checks, line_checks)
        .groupBy("run_id")
        .agg(
            F.when(is_committed, "committed").otherwise("rolled_back").alias("outcome"),
            *(first_error[name].alias(name) for name in ("fault", "page_id", "pos")),
            F.when(is_committed, F.count_if("is_order"))
            .otherwise(0)
            .alias("orders_applied"),
            F.when(is_committed, F.count_if("is_line"))
            .otherwise(0)
            .alias("lines_applied"),
        )
    )


def orders_strict_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the runs with no validation errors, without backfill, and return each run's outcome."""
    store = Store(spark, out_dir)
    with scratch(spark) as checkpoint:
        records = stage_records(
            read_deduplicated_log(spark, data_dir, "order_pages"), checkpoint
        )
        lines = checkpoint(validate_lines(records))
        outcomes = checkpoint(run_transactions(records, lines))
        committed_runs = outcomes.where("outcome = 'committed'")
        rejected_records = rejected(records)
        records, lines = (
            df.join(committed_runs, "run_id", "semi") for df in (records, lines)
        )
        store.publish(
            {
                **ORDERS.add(
                    store,
                    order_versions(records),
                    read_seed_table(store, data_dir, ORDERS),
                ),
                **ITEMS.add(
                    store, item_versions(lines), read_start_items(store, data_dir)
                ),
                **REJECTED_RECORDS.set(store, rejected_records),
                "run_transactions": outcomes,
            }
        )
    return store.read("run_transactions")
