"""Report run responses. A step may be retried, so only its latest response is used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.responses import fails
from salesflow.functions.text import is_non_empty, is_http_url
from salesflow.operators.json_text import JsonObject
from salesflow.sources.tables import read_table

RESPONSE_ORDER = ("received_at", "response_id")
# JSON fields that may hold the requested file's ID or download URL, in order of preference.
FILE_ID_MEMBERS = ("fileId", "file_id", "id", "file")
LINK_MEMBERS = ("url", "download_url", "link")


def pivot_step_responses(responses: DataFrame, *steps: str) -> DataFrame:
    """Pivot to one row per report, with a struct column per step holding its latest response or null."""
    response = F.struct(*RESPONSE_ORDER, "http_status", "content_type", "body")
    latest_per_step = (
        F.max(F.when(F.col("step") == step, response)).alias(step) for step in steps
    )
    return (
        responses.where(F.col("step").isin(*steps))
        .groupBy("report_id")
        .agg(*latest_per_step)
    )


def with_first_member(
    rows: DataFrame, name: str, body: str, members: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the text of the first non-empty field among ``members`` in the JSON ``body``."""
    json_object = JsonObject(source=body, name=name, texts=tuple(members))
    return json_object.parse(rows).withColumn(name, json_object.text(*members))


def is_json(content_type: str) -> Column:
    """Check whether a download's content type is JSON, which indicates an API message rather than the file."""
    return null_as_false(F.lower(content_type).contains("application/json"))


def with_download(answers: DataFrame) -> DataFrame:
    """Add ``download_outcome``, the download link's ``url`` and ``file``, the response containing the file."""
    outcome = (
        F.when(fails("download.http_status"), "download_failed")
        .when(~is_json("download.content_type"), "direct")
        .when(~is_non_empty("url"), "no_link")
        .when(fails("link.http_status"), "link_failed")
        .otherwise("linked")
    )
    outcome_col = F.col("download_outcome")
    file_response = F.when(outcome_col == "direct", F.col("download")).when(
        outcome_col == "linked", F.col("link")
    )
    url = F.when(outcome_col.isin("link_failed", "linked"), F.col("url"))
    return (
        with_first_member(answers, "url", "download.body", LINK_MEMBERS)
        .withColumn("download_outcome", outcome)
        .withColumns({"url": url, "file": file_response})
    )


def report_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the response that contains each report's file, following the download link if there is one."""
    step_responses = pivot_step_responses(
        read_table(spark, data_dir, "report_responses"), "download", "link"
    )
    return with_download(step_responses.where("download IS NOT NULL")).select(
        "report_id",
        F.col("download_outcome").alias("outcome"),
        "url",
        is_http_url("url").alias("is_http"),
        F.col("file.response_id").alias("file_response_id"),
    )
