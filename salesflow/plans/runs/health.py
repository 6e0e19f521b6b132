"""Health checks for each seller's order sync: policy blocks, coverage gaps and failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.responses import is_blocked
from salesflow.functions.text import prefix
from salesflow.functions.times import truncate_to_day, seconds_between, time_literal
from salesflow.operators.groups import union_all, with_group_values
from salesflow.plans.orders.pages import PAGE_ORDER, read_page_metadata
from salesflow.plans.runs.paging import summarise_pagination
from salesflow.plans.runs.starts import read_runs
from salesflow.sources.tables import read_table

# Prefix lengths of a blocked response's body and access token to include in a support request.
BODY_EXCERPT_LENGTH = 500
TOKEN_MASK_LENGTH = 12


def find_policy_blocks(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per run with a blocked response.

    ``needs_fallback`` is true if the run's last page was blocked.
    """
    is_policy_block = is_blocked("http_status", "body")
    error_excerpt = F.when(is_policy_block, prefix("body", BODY_EXCERPT_LENGTH)).alias(
        "refusal"
    )
    blocked_details = details.where((F.col("http_status") == 403) & is_policy_block)
    responses = union_all(
        pages.select("run_id", "fetched_at", "page_id", error_excerpt),
        blocked_details.select(
            "run_id", "fetched_at", "detail_id", F.lit("").alias("refusal")
        ),
    )
    was_blocked = F.isnotnull("refusal")
    last_page_error = F.max_by(
        "refusal", F.when(F.isnotnull("page_id"), F.struct(*PAGE_ORDER))
    )
    return (
        responses.distinct()
        .groupBy("run_id")
        .agg(
            F.count_if(was_blocked & F.isnotnull("page_id")).alias("blocked_pages"),
            F.count("detail_id").alias("blocked_details"),
            F.min(F.when(was_blocked, F.col("fetched_at"))).alias("first_blocked_at"),
            last_page_error.isNotNull().alias("needs_fallback"),
            last_page_error.alias("body_prefix"),
        )
        .where("first_blocked_at IS NOT NULL")
    )


def policy_blocked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs blocked by marketplace policy.

    A run whose last page is blocked cannot get its orders from the search endpoint and must fall
    back to the billing report. Such runs are flagged with ``needs_fallback``.
    """
    blocked_runs = find_policy_blocks(
        read_table(spark, data_dir, "order_pages"),
        read_table(spark, data_dir, "order_details"),
    )
    token_prefix = F.coalesce(prefix("access_token", TOKEN_MASK_LENGTH), F.lit(""))
    return blocked_runs.join(read_runs(spark, data_dir), "run_id", "left").select(
        "run_id",
        "seller_id",
        *blocked_runs.columns[1:],
        token_prefix.alias("token_prefix"),
    )


def find_coverage_gaps(
    sellers: DataFrame, sync_windows: DataFrame, span_from: datetime, span_to: datetime
) -> DataFrame:
    """Find gaps in each seller's sync windows within a time range.

    Assumes that every window is at least one day long.
    """
    start = time_literal(span_from)
    end = time_literal(span_to)
    # Windows that start on the same day overlap, so merge them into one row per seller and day.
    merged_windows = (
        sync_windows.where((F.col("window_to") > start) & (F.col("window_from") < end))
        .groupBy("seller_id", truncate_to_day("window_from").alias("day"))
        .agg(
            F.min("window_from").alias("window_from"),
            F.max("window_to").alias("window_to"),
        )
    )
    # A sentinel window at the end of the range closes each seller's trailing gap.
    sentinel_windows = sellers.distinct().withColumn("window_from", end)
    window_spec = Window.partitionBy("seller_id").orderBy("window_from")
    covered_until = F.max("window_to").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(merged_windows, sentinel_windows)
        .select("seller_id", F.greatest(covered_until, start), "window_from")
        .toDF("seller_id", "gap_from", "gap_to")
        .where("gap_from < gap_to")
        .withColumn("gap_seconds", seconds_between("gap_from", "gap_to").cast("bigint"))
    )


def sync_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    span_from: datetime = datetime(2025, 12, 1),
    span_to: datetime = datetime(2025, 12, 15),
) -> DataFrame:
    """Find intervals in a time range that no completed run covered, where orders may be missing."""
    runs = read_runs(spark, data_dir).where("seller_id IS NOT NULL")
    completed_runs = summarise_pagination(read_page_metadata(spark, data_dir)).where(
        "ending IN ('complete', 'empty')"
    )
    stored_sellers = read_table(spark, data_dir, "stored_sellers")
    sellers = runs.select("seller_id").union(stored_sellers.select("seller_id"))
    return find_coverage_gaps(
        sellers, runs.join(completed_runs, "run_id", "semi"), span_from, span_to
    )


def seller_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's stored data, its freshness and page failures since the last success."""
    sort_key = F.struct(*PAGE_ORDER)
    is_present = F.lit(True)
    page_metadata = read_page_metadata(spark, data_dir)
    last_success = F.max(F.when(F.col("is_good"), sort_key))
    pages = with_group_values(
        page_metadata, ["seller_id"], "page_id", last_good=last_success
    )
    # Union the tables and aggregate once to avoid a chain of outer joins.
    health_signals = union_all(
        read_table(spark, data_dir, "stored_sellers").select(
            "seller_id", is_present.alias("profile")
        ),
        read_table(spark, data_dir, "stored_tokens").select(
            "seller_id", is_present.alias("token")
        ),
        read_table(spark, data_dir, "stored_orders").select("seller_id", "synced_at"),
        pages.select(
            "seller_id",
            F.col("last_good.fetched_at").alias("good_at"),
            (~null_as_false(sort_key <= F.col("last_good"))).alias("failed_since"),
        ),
    )
    return health_signals.groupBy("seller_id").agg(
        (F.count("profile") > 0).alias("has_profile"),
        (F.count("token") > 0).alias("has_token"),
        F.count("synced_at").alias("stored_order_count"),
        F.max("synced_at").alias("last_synced_at"),
        F.max("good_at").alias("last_good_at"),
        F.count_if("failed_since").alias("failures_since"),
    )
