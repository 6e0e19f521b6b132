"""Fetch each run's orders from the marketplace API and write the responses to the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import format_url_path
from salesflow.operators.groups import union_all
from salesflow.plans.orders.details import CALL_KEY
from salesflow.plans.orders.pages import PAGE_SIZE, extract_page_metadata
from salesflow.plans.orders.records import parse_record_fields, valid
from salesflow.plans.runs.paging import plan_offsets, summarise_pagination
from salesflow.plans.runs.starts import check_runs, prepare_searches
from salesflow.sources.folders import (
    Folder,
    Materializer,
    materialize,
    resolve_output_folder,
    scratch,
)
from salesflow.sources.landing import append_to_log
from salesflow.sources.marketplace import Marketplace
from salesflow.sources.tables import read_table

# Marketplace order API endpoints.
SEARCH_PATH = (
    "/orders/search?seller=%s&order.date_created.from=%s&order.date_created.to=%s"
    "&limit=%s&offset=%s"
)
DETAIL_PATH = "/orders/%s"

# A run's page offset limit grows by this factor with each batch of requests.
WAVE_GROWTH_FACTOR = 32


def search_path() -> Column:
    """Build the request path for the page at ``page_offset`` of a prepared search."""
    date_range_cols = ("date_from", "date_to")
    return format_url_path(
        SEARCH_PATH, "seller_id", *date_range_cols, F.lit(PAGE_SIZE), "page_offset"
    )


def detail_path() -> Column:
    """Build the request path for a single order."""
    return format_url_path(DETAIL_PATH, "order_id")


def searches_of(runs: DataFrame) -> DataFrame:
    """Return the search parameters for each valid run. ``token`` is null if it needs a refresh."""
    token = F.when(~F.col("renew_first"), F.col("access_token"))
    return prepare_searches(check_runs(runs).where("outcome = 'ok'")).select(
        "run_id", "seller_id", "date_from", "date_to", token.alias("token")
    )


def fetch_pages(
    searches: DataFrame, marketplace: Marketplace, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Fetch all search pages and return the responses and a pagination summary per run.

    Pages are fetched concurrently, so a large seller is spread over all connections. Batches grow
    exponentially so that an overstated total cannot trigger requests far past the first empty page.
    """
    responses = []
    metadata_batches = []
    next_offset = PAGE_SIZE
    pending_pages = searches.withColumn("page_offset", F.lit(0).cast("bigint"))
    request_cols = (
        "run_id",
        "seller_id",
        "page_offset",
        "token",
        search_path().alias("path"),
    )
    while True:
        fetched = marketplace.fetch(pending_pages.select(*request_cols))
        responses.append(
            materializer(fetched.withColumn("page_id", F.monotonically_increasing_id()))
        )
        metadata_batches.append(materializer(extract_page_metadata(responses[-1])))
        pagination_summary = materializer(
            summarise_pagination(union_all(*metadata_batches))
        )
        unfinished_runs = pagination_summary.where("ending = 'missing'")
        if unfinished_runs.isEmpty():
            return union_all(*responses), pagination_summary
        capped_total = F.least(F.max("total"), F.lit(next_offset * WAVE_GROWTH_FACTOR))
        totals = metadata_batches[-1].groupBy("run_id").agg(capped_total.alias("total"))
        pending_searches = searches.join(unfinished_runs, "run_id", "semi").join(
            totals, "run_id"
        )
        pending_pages = plan_offsets(pending_searches).where(
            F.col("page_offset") >= next_offset
        )
        next_offset *= WAVE_GROWTH_FACTOR


def fetch_details(
    pages: DataFrame, searches: DataFrame, marketplace: Marketplace
) -> DataFrame:
    """Fetch details for orders returned without their items, once per run and order."""
    incomplete_orders = (
        valid(parse_record_fields(pages))
        .where("lacks_items")
        .select(*CALL_KEY)
        .distinct()
    )
    requests = incomplete_orders.join(searches, "run_id").withColumn(
        "path", detail_path()
    )
    return marketplace.fetch(requests.select(*CALL_KEY, "seller_id", "token", "path"))


def fetch_and_land_orders(
    runs: DataFrame, marketplace: Marketplace, folder: Folder
) -> DataFrame:
    """Fetch ``order_pages`` and ``order_details`` into ``folder`` and return a summary per run."""
    searches = searches_of(runs)
    with scratch(folder.spark) as materializer:
        pages, pagination_summary = fetch_pages(searches, marketplace, materializer)
        details = materializer(fetch_details(pages, searches, marketplace))
        # Write details first, so that any load that reads a page also finds its details.
        append_to_log(details, folder, "order_details")
        append_to_log(pages, folder, "order_pages")
        detail_counts = details.groupBy("run_id").agg(
            F.count_if("is_last_attempt").alias("details_asked"),
            F.count_if(F.col("http_status") == 200).alias("details_found"),
        )
        count_cols = ["pages_read", "records_read", "details_asked", "details_found"]
        return materialize(
            check_runs(runs)
            .join(pagination_summary, "run_id", "left")
            .join(detail_counts, "run_id", "left")
            .select(
                "run_id",
                "seller_id",
                F.coalesce("ending", "outcome").alias("ending"),
                *count_cols,
            )
            .fillna(0, count_cols)
        )


def orders_live_fetch(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    out_dir: str | None = None,
    token_urls: str = "",
    connections: int = 8,
) -> DataFrame:
    """Fetch each run's last seven days of orders and any missing details into the landing zone.

    ``token_urls`` is a comma-separated list of token endpoints in priority order. Their key is read
    from the environment variable ``SALESFLOW_TOKEN_KEY``.
    """
    marketplace = Marketplace.at(api_url, token_urls, connections)
    runs = read_table(spark, data_dir, "sync_runs")
    return fetch_and_land_orders(
        runs, marketplace, resolve_output_folder(spark, out_dir, "landing")
    )
