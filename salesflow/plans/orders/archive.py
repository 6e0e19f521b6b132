"""Raw payload retention: the raw records table and the compact archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.payload import parse_oversized_value
from salesflow.operators.groups import last_per_key
from salesflow.operators.json_text import JsonObject
from salesflow.plans.orders.pages import page_total, with_parsed_response
from salesflow.plans.orders.records import (
    RECORD_ORDER,
    explode_records,
    read_records,
    valid,
)
from salesflow.sources.landing import land_json, read_landed_json
from salesflow.sources.store import Store
from salesflow.sources.tables import read_for_parsing

_RECORD_ID = JsonObject(source="raw_json", name="record", numbers=("id",))


def raw_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, valid or not, with its JSON and position in the full search result."""
    pages_with_total = with_parsed_response(pages).withColumn(
        "total", F.coalesce(page_total(), F.lit(0))
    )
    return _RECORD_ID.parse(explode_records(pages_with_total)).select(
        "page_id",
        "pos",
        "run_id",
        "seller_id",
        "fetched_at",
        F.try_add("page_offset", "pos").alias("seq"),
        "total",
        _RECORD_ID.integer("id").alias("order_id"),
        F.col("raw_json").alias("record_json"),
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct pages without a usable ``results`` array, with the rejection reason."""
    reason = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") != 200, "error_status")
        .when(F.isnull(parse_oversized_value("body")), "unparsable")
        .otherwise("no_results_list")
    )
    invalid_pages = (
        with_parsed_response(pages)
        .where("answer.results IS NULL")
        .select(*pages.columns)
    )
    return invalid_pages.distinct().withColumn("reason", reason)


def order_page_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read landed JSON page files into a raw table with one row per order record.

    If ``landing_dir`` is not given, the page log is first written to the store as JSON files.
    """
    store = Store(spark, out_dir)
    if landing_dir is None:
        landing_dir = store.root.fresh("landed-pages").path
        land_json(read_for_parsing(spark, data_dir, "order_pages"), landing_dir)
    pages = read_landed_json(spark, landing_dir, "order_pages")
    store.publish(
        {
            "raw_records": raw_records(pages.dropDuplicates(["page_id"])),
            "rejected_pages": rejected_pages(pages),
        }
    )
    return store.read("raw_records")


def raw_json_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest payload as compact JSON, preserving key order and Unicode."""
    payloads = valid(read_records(spark, data_dir)).select(
        "order_id", *RECORD_ORDER, "raw_json"
    )
    return last_per_key(payloads, ["order_id"], RECORD_ORDER).drop("fetched_at")
