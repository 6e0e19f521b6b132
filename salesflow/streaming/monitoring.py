"""Streaming monitoring of order API calls.

Rows are counted no matter how late they arrive, so state can never be evicted. It is therefore kept in
tables rather than the streaming state store. The tables are range-partitioned by run or hour, and each
micro-batch reads only the ranges it affects.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesflow.functions.responses import is_blocked
from salesflow.functions.times import truncate_to_hour, seconds_between, time_bucket
from salesflow.operators.groups import union_all
from salesflow.plans.orders.details import CALL_KEY
from salesflow.plans.orders.lines import valid_line_count
from salesflow.plans.orders.records import parse_record_fields, valid
from salesflow.sources.ledger import UpsertTable
from salesflow.sources.store import Store
from salesflow.streaming.logs import stream_logs
from salesflow.streaming.sinks import build_decision_writer

MATCH_WINDOW = timedelta(seconds=600)
DETAIL_CALLS = UpsertTable("detail_calls", (*CALL_KEY, "page_id", "pos", "detail_id"))
DETAIL_MATCHES = UpsertTable("detail_matches", DETAIL_CALLS.key)

RESPONSE_KINDS = ("succeeded", "throttled", "blocked", "denied", "not_found", "failed")
SEEN_RESPONSES = UpsertTable("seen_responses", ("hour_start", "endpoint", "id"))
HOURLY_RESPONSES = UpsertTable("hourly_responses", ("hour_start", "endpoint"))

_LOGS = ["order_pages", "order_details"]


def follow_detail_matches(
    store: Store, pages: DataFrame, details: DataFrame
) -> DataStreamWriter:
    """Join records missing items to detail responses within ``MATCH_WINDOW``, upserting into ``DETAIL_MATCHES``."""
    incomplete = (
        valid(parse_record_fields(pages))
        .where("lacks_items")
        .select("page_id", "pos", *CALL_KEY, "fetched_at")
    )
    responses = details.where("http_status = 200").withColumn(
        "line_count", valid_line_count("body")
    )
    calls = union_all(incomplete, responses.drop("http_status", "body"))
    return build_decision_writer(
        store, calls, DETAIL_CALLS, DETAIL_MATCHES, _join_within_window, len(CALL_KEY)
    )


def _join_within_window(calls: DataFrame) -> DataFrame:
    """Join records to responses, with a time bucket in the join key to reduce skew from hot orders."""
    bucket = time_bucket("fetched_at", MATCH_WINDOW)
    incomplete = calls.where("detail_id IS NULL").select(
        *CALL_KEY,
        "page_id",
        "pos",
        F.col("fetched_at").alias("asked_at"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    responses = (
        calls.where("detail_id IS NOT NULL")
        .drop("page_id", "pos")
        .withColumn("slot", bucket)
    )
    wait_seconds = seconds_between("asked_at", "fetched_at")
    return (
        incomplete.join(responses, [*CALL_KEY, "slot"])
        .where(wait_seconds.between(0, int(MATCH_WINDOW.total_seconds())))
        .select(
            *DETAIL_MATCHES.key,
            F.floor(wait_seconds).cast("bigint").alias("waited_seconds"),
            "line_count",
        )
    )


def follow_response_counts(
    store: Store, pages: DataFrame, details: DataFrame
) -> DataStreamWriter:
    """Build a writer that updates ``HOURLY_RESPONSES``, recomputing only the hours in each micro-batch."""
    common_columns = (
        truncate_to_hour("fetched_at").alias("hour_start"),
        _classify_response().alias("kind"),
    )
    searches = pages.select(
        F.lit("search").alias("endpoint"), F.col("page_id").alias("id"), *common_columns
    )
    responses = searches.union(
        details.select(F.lit("detail"), "detail_id", *common_columns)
    )
    return build_decision_writer(
        store, responses, SEEN_RESPONSES, HOURLY_RESPONSES, _count_hourly_responses
    )


def _count_hourly_responses(responses: DataFrame) -> DataFrame:
    kind_counts = (
        F.count_if(F.col("kind") == kind).alias(kind) for kind in RESPONSE_KINDS
    )
    return (
        responses.distinct()
        .groupBy("endpoint", "hour_start")
        .agg(F.count("*").alias("responses"), *kind_counts)
    )


def _classify_response() -> Column:
    status = F.col("http_status")
    return (
        F.when(status == 200, "succeeded")
        .when(status == 429, "throttled")
        .when(is_blocked(status, "body"), "blocked")
        .when(status.isin(401, 403), "denied")
        .when(status == 404, "not_found")
        .otherwise("failed")
    )


def stream_detail_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Match records that are missing items to their detail responses as both stream in."""
    store = Store(spark, out_dir)
    build_writer = partial(follow_detail_matches, store)
    stream_logs(
        store.root / "inboxes/detail_matches", data_dir, _LOGS, build_writer, in_place
    )
    columns = (
        "page_id",
        "pos",
        "detail_id",
        "order_id",
        "waited_seconds",
        "line_count",
    )
    return DETAIL_MATCHES.read(store, *columns)


def stream_response_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Count successful, throttled, denied and failed order API calls per hour."""
    store = Store(spark, out_dir)
    build_writer = partial(follow_response_counts, store)
    stream_logs(
        store.root / "inboxes/response_counts", data_dir, _LOGS, build_writer, in_place
    )
    return HOURLY_RESPONSES.read(store)
