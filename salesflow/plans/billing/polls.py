"""Determine the status of requested reports from the polling log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.responses import fails
from salesflow.functions.times import interval
from salesflow.operators.groups import with_group_values
from salesflow.plans.billing.answers import RESPONSE_ORDER, with_first_member
from salesflow.sources.tables import read_table

# JSON fields that may hold the report status, and the terminal statuses that stop polling.
STATUS_MEMBERS = ("status", "state", "report_status")
READY_STATUS = "READY"
FAILURE_STATUSES = ("ERROR", "FAILED", "CANCELLED")
POLL_TIMEOUT = timedelta(seconds=600)


def with_poll_status(polls: DataFrame) -> DataFrame:
    """Add each poll's normalized status as ``says``: status_failed, ready, report_failed or pending."""
    status = (
        F.when(fails("http_status"), "status_failed")
        .when(F.upper("word") == READY_STATUS, "ready")
        .when(F.upper("word").isin(*FAILURE_STATUSES), "report_failed")
        .otherwise("pending")
    )
    parsed_polls = with_first_member(polls, "word", "body", STATUS_MEMBERS)
    return parsed_polls.withColumn("says", status).drop("word")


def is_poll_timed_out() -> Column:
    """Check whether a poll was received at least ``POLL_TIMEOUT`` after its report's ``first_poll_at``."""
    return F.col("received_at") >= F.col("first_poll_at") + interval(POLL_TIMEOUT)


def parse_polls(responses: DataFrame) -> DataFrame:
    """Filter responses to polls and extract their status. Also supports streaming DataFrames."""
    polls = with_poll_status(responses.where("step = 'status'"))
    return polls.select("report_id", *RESPONSE_ORDER, "says")


def decide_reports(polls: DataFrame) -> DataFrame:
    """Return each report's first terminal status, or its latest status if none is terminal.

    A pending poll past the deadline is a terminal timeout, but a late READY still counts as ready.
    """
    status = F.col("says")
    poll = F.struct(*RESPONSE_ORDER, "says")
    first_terminal_poll = F.min(
        F.when(status.isin("ready", "report_failed", "timeout"), poll)
    )
    first_poll_at = F.min("received_at")
    return (
        polls.distinct()
        .transform(
            with_group_values, ["report_id"], "response_id", first_poll_at=first_poll_at
        )
        .withColumn(
            "says",
            F.when((status == "pending") & is_poll_timed_out(), "timeout").otherwise(
                status
            ),
        )
        .transform(
            with_group_values,
            ["report_id"],
            "response_id",
            decision=first_terminal_poll,
        )
        .where(F.isnull("decision") | (poll <= F.col("decision")))
        .groupBy("report_id")
        .agg(
            F.max(poll)["says"].alias("outcome"),
            F.min("received_at").alias("first_poll_at"),
            F.max("decision.received_at").alias("decided_at"),
            F.count("*").alias("polls"),
        )
    )


def report_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each polled report became ready, failed, timed out or is still pending."""
    polls = parse_polls(read_table(spark, data_dir, "report_responses"))
    return decide_reports(polls).drop("first_poll_at")
