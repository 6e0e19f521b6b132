"""Request billing reports from the marketplace, poll until they are ready and download them.

Each step is one batch of requests across all runs. Waiting happens between batches, so no
task or connection is held while a report is being generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.responses import fails
from salesflow.functions.text import is_non_empty, is_http_url, strip, format_url_path
from salesflow.operators.groups import union_all
from salesflow.plans.billing.answers import (
    FILE_ID_MEMBERS,
    LINK_MEMBERS,
    is_json,
    with_first_member,
)
from salesflow.plans.billing.periods import with_latest_period
from salesflow.plans.billing.polls import is_poll_timed_out, with_poll_status
from salesflow.plans.billing.reports import (
    DEFAULT_SETTINGS,
    publish_reports,
    with_default_settings,
)
from salesflow.sources.folders import Materializer, scratch
from salesflow.sources.landing import append_to_log
from salesflow.sources.marketplace import Marketplace
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

# Marketplace billing API endpoints.
PERIODS_PATH = "/billing/integration/periods?group=%s&document_type=%s"
CREATE_PATH = "/billing/integration/periods/key/%s/reports"
STATUS_PATH = "/billing/integration/reports/%s/status?document_type=%s"
DOWNLOAD_PATH = "/billing/integration/reports/%s?document_type=%s"

# Exponential backoff: the delay starts at this value and doubles after each batch of polls.
INITIAL_POLL_DELAY_SECONDS = 3

# Run state is passed through with each request, so no step needs a join.
_PASSTHROUGH_COLUMNS = (
    "report_id",
    "seller_id",
    *DEFAULT_SETTINGS,
    "file_id",
    "first_poll_at",
    "payload",
)


class ReportFetcher:
    """Executes the API steps for report runs and records every response."""

    def __init__(self, marketplace: Marketplace, materialize: Materializer):
        self._marketplace = marketplace
        self._keep = materialize
        self._waves: list[DataFrame] = []

    def responses_to(self, runs: DataFrame) -> DataFrame:
        """Fetch the responses for all runs. A run that fails a step stops while the others continue."""
        self._download(
            self._await(self._order(with_default_settings(runs).where("set_up")))
        )
        return union_all(*self._waves)

    def _order(self, runs: DataFrame) -> DataFrame:
        periods_path = format_url_path(PERIODS_PATH, "billing_group", "document_type")
        period_responses = self._ask("periods", runs, periods_path)
        settings = F.struct(
            F.col("billing_group").alias("group"), "document_type", "report_format"
        )
        create_requests = (
            with_latest_period(period_responses, "body")
            .where("period_key IS NOT NULL")
            .withColumn("payload", F.to_json(settings))
        )
        create_responses = self._ask(
            "create", create_requests, format_url_path(CREATE_PATH, strip("period_key"))
        )
        requested_reports = with_first_member(
            create_responses, "file_id", "body", FILE_ID_MEMBERS
        )
        return requested_reports.where(is_non_empty("file_id"))

    def _await(self, requested_reports: DataFrame) -> DataFrame:
        path = format_url_path(STATUS_PATH, "file_id", "document_type")
        pending_reports = requested_reports.withColumn(
            "first_poll_at", F.lit(None).cast("timestamp_ntz")
        )
        ready_batches = []
        delay_seconds = INITIAL_POLL_DELAY_SECONDS
        while True:
            polls = with_poll_status(self._ask("status", pending_reports, path))
            ready_batches.append(polls.where("says = 'ready'"))
            pending_reports = (
                polls.where("says = 'pending'")
                .withColumn("first_poll_at", F.coalesce("first_poll_at", "received_at"))
                .where(~is_poll_timed_out())
            )
            if pending_reports.isEmpty():
                return union_all(*ready_batches)
            self._marketplace.sleep(delay_seconds)
            delay_seconds *= 2

    def _download(self, ready_reports: DataFrame) -> None:
        path = format_url_path(DOWNLOAD_PATH, "file_id", "document_type")
        json_responses = self._ask("download", ready_reports, path, files=True).where(
            is_json("content_type")
        )
        links = with_first_member(json_responses, "url", "body", LINK_MEMBERS).where(
            is_http_url("url")
        )
        self._ask("link", links, F.col("url"), files=True)

    def _ask(
        self, step: str, runs: DataFrame, path: Column, files: bool = False
    ) -> DataFrame:
        """Send one request per run, record all responses and return the successful ones."""
        passthrough_columns = [
            name for name in _PASSTHROUGH_COLUMNS if name in runs.columns
        ]
        requests = runs.select(
            *passthrough_columns, F.lit(step).alias("step"), path.alias("path")
        )
        responses = self._marketplace.fetch(requests, files)
        self._waves.append(
            self._keep(responses.withColumnRenamed("fetched_at", "received_at"))
        )
        return self._waves[-1].where(F.col("is_last_attempt") & ~fails("http_status"))


def fetch_and_save_reports(
    runs: DataFrame, marketplace: Marketplace, store: Store
) -> DataFrame:
    """Fetch reports, append to the store's ``report_responses`` log, save the files and return the outcomes."""
    with scratch(store.spark) as materialize:
        responses = ReportFetcher(marketplace, materialize).responses_to(runs)
        logged_responses = append_to_log(responses, store.root, "report_responses")
    return publish_reports(store, runs, logged_responses).read("report_outcomes")


def billing_live_fetch(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    out_dir: str | None = None,
    token_urls: str = "",
    connections: int = 8,
) -> DataFrame:
    """Request each run's report for the latest period, poll until it is ready, then download and save it.

    ``token_urls`` is a comma-separated list of token sources in order of preference. Their key is read
    from the environment variable ``SALESFLOW_TOKEN_KEY``.
    """
    if not token_urls:
        raise ValueError(
            "report runs bring no token, so at least one token source is needed"
        )
    marketplace = Marketplace.at(api_url, token_urls, connections)
    runs = read_table(spark, data_dir, "report_runs")
    return fetch_and_save_reports(runs, marketplace, Store(spark, out_dir))
