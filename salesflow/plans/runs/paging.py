"""Pagination analysis per run: stop offsets, missing pages and committed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import time_bucket
from salesflow.operators.groups import with_group_values
from salesflow.operators.nested import explode_range
from salesflow.operators.timelines import Timeline
from salesflow.plans.orders.database import ORDERS_PER_COMMIT
from salesflow.plans.orders.pages import (
    PAGE_ORDER,
    PAGE_SIZE,
    read_page_metadata,
    with_parsed_response,
)
from salesflow.plans.orders.records import parse_record_fields
from salesflow.sources.folders import materialize
from salesflow.sources.tables import read_for_parsing


def summarise_pagination(page_metadata: DataFrame) -> DataFrame:
    """Return each run's stop offset, stop reason and the pages and records read up to that point.

    No iteration is needed: a run stops at the lowest offset that has a stop reason.
    """
    offset = F.col("page_offset")
    stop_reason = F.col("ending")
    first_stop = F.min(
        F.when(stop_reason.isNotNull(), F.struct("page_offset", "ending"))
    )
    was_read = (offset <= F.col("stop.page_offset")) & (
        stop_reason.isNull() | (stop_reason == "complete")
    )
    return (
        _get_offset_stop_reasons(page_metadata)
        .transform(with_group_values, ["run_id"], offset, stop=first_stop)
        .groupBy(
            "run_id", "stop.ending", F.col("stop.page_offset").alias("stop_offset")
        )
        .agg(
            F.count_if(was_read).alias("pages_read"),
            F.sum(F.when(was_read, F.col("page.records")).otherwise(0)).alias(
                "records_read"
            ),
        )
    )


def _get_offset_stop_reasons(page_metadata: DataFrame) -> DataFrame:
    """Return the latest ``page`` and any stop reason (``ending``) per run and candidate offset.

    The candidates are 0, each fetched page's offset and the offset of the page after it.
    """
    offset = F.col("page_offset")
    next_offset = F.try_add("page_offset", F.lit(PAGE_SIZE))
    page = F.struct(*PAGE_ORDER, "is_good", "is_blocked", "records", "total")
    stop_reason = (
        F.when(F.isnull("page"), "missing")
        .when(F.col("page.is_blocked"), "blocked")
        .when(~F.col("page.is_good"), "failed")
        .when(F.col("page.records") == 0, "empty")
        .when(next_offset >= F.coalesce("page.total", F.lit(0)), "complete")
    )
    candidate_offset = F.col("reached")
    return (
        page_metadata.withColumn(
            "reached", F.explode(F.array(offset, next_offset, F.lit(0)))
        )
        .where((candidate_offset >= 0) & (F.pmod(candidate_offset, PAGE_SIZE) == 0))
        .groupBy("run_id", "reached")
        .agg(F.max(F.when(candidate_offset == offset, page)).alias("page"))
        .withColumnRenamed("reached", "page_offset")
        .withColumn("ending", stop_reason)
    )


def plan_offsets(totals: DataFrame) -> DataFrame:
    """Explode each row into one row per ``page_offset`` below its ``total``, always including 0."""
    last_order_index = F.greatest("total", F.lit(1)) - 1
    page_count = F.call_function("div", last_order_index, F.lit(PAGE_SIZE)) + 1
    return (
        explode_range(totals, "page_no", page_count)
        .withColumn("page_offset", F.col("page_no") * PAGE_SIZE)
        .drop("page_no")
    )


def run_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each run's pagination stopped and the offset to resume from."""
    return summarise_pagination(read_page_metadata(spark, data_dir))


def missing_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page offsets each run still needs to fetch, based on its highest reported total."""
    offset_stats = materialize(
        read_page_metadata(spark, data_dir)
        .groupBy("run_id", "page_offset")
        .agg(
            F.max("total").alias("told"),
            F.bool_or("is_good").alias("is_done"),
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct(*PAGE_ORDER)).alias("last_status"),
        )
    )
    totals = offset_stats.groupBy("run_id").agg(
        F.coalesce(F.max("told"), F.lit(0)).alias("total")
    )
    return (
        plan_offsets(totals)
        .join(offset_stats, ["run_id", "page_offset"], "left")
        .where("is_done IS NOT TRUE")
        .select("run_id", "page_offset", "total", "attempts", "last_status")
        .fillna(0, ["attempts"])
    )


def commit_batches(
    spark: SparkSession, data_dir: str, batch_size: int = ORDERS_PER_COMMIT
) -> DataFrame:
    """Split each run's valid records into commit batches and flag those lost to a run failure.

    Full batches are always committed. A final partial batch is committed only if the run's last
    page succeeded.
    """
    if batch_size < 1:
        raise ValueError("a batch needs at least one record")
    record_count = F.count("order_id")
    order_position = F.when(F.isnotnull("order_id"), F.col("number"))
    last_page_succeeded = F.max_by("is_good", F.struct(*PAGE_ORDER))
    return (
        _with_order_positions(read_for_parsing(spark, data_dir, "order_pages"))
        .groupBy("run_id", F.floor(F.col("number") / batch_size).alias("batch_no"))
        .agg(
            record_count.alias("records"),
            F.min_by("order_id", order_position).alias("first_order_id"),
            F.max_by("order_id", order_position).alias("last_order_id"),
            ((record_count == batch_size) | last_page_succeeded).alias("committed"),
        )
        .where("records > 0")
    )


def _with_order_positions(pages: DataFrame) -> DataFrame:
    """Return each valid record with its zero-based position (``number``) within its run.

    Each page's records are followed by a sentinel row with a null order ID and the next unused
    position, which associates the page with the batch that is open after it.
    """
    parsed_pages = with_parsed_response(pages).withColumn(
        "is_good", F.isnotnull("answer")
    )
    valid_order = F.when(
        F.isnotnull("pos") & F.isnull("reason"), F.struct("pos", "order_id")
    )
    orders_per_page = (
        parse_record_fields(parsed_pages, keep_empty=True)
        .groupBy("run_id", *PAGE_ORDER, "is_good")
        .agg(F.sort_array(F.collect_set(valid_order))["order_id"].alias("orders"))
    )
    orders_with_sentinel = F.array_append("orders", F.lit(None).cast("bigint"))
    return (
        Timeline(["run_id"], PAGE_ORDER, time_bucket("fetched_at"))
        .with_running_total(orders_per_page, F.size("orders"))
        .withColumn("earlier", F.col("running_total") - F.size("orders"))
        .select("*", F.posexplode(orders_with_sentinel).alias("place", "order_id"))
        .withColumn("number", F.col("earlier") + F.col("place"))
    )
