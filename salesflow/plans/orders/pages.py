"""Extract search page metadata without parsing the records.

A page is *good* if its HTTP status is 200 and its body is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions import payload
from salesflow.functions.columns import cached_expression
from salesflow.functions.responses import is_blocked
from salesflow.operators.nested import with_computed_once
from salesflow.sources.folders import materialize
from salesflow.sources.tables import read_for_parsing

PAGE_SIZE = 50
PAGE_ORDER = ("fetched_at", "page_id")

# Records are only counted, so the parser can skip their fields.
_RESPONSE_SCHEMA = "struct<results: array<struct<>>, paging: struct<total: variant>>"


@cached_expression
def answered_body() -> Column:
    """Return the response body if the HTTP status is 200, otherwise null."""
    return F.when(F.col("http_status") == 200, F.col("body"))


def with_parsed_response(pages: DataFrame) -> DataFrame:
    """Add ``answer``, the body parsed with a minimal schema. It is null unless the page is good."""
    response = F.when(
        F.col("http_status") == 200, payload.parse("body", _RESPONSE_SCHEMA)
    )
    return with_computed_once(pages, answer=response)


def page_total() -> Column:
    """Return the search's total order count, as reported in a page's ``answer``."""
    return payload.as_integer("answer.paging.total")


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Replace each page's body with the metadata extracted from it, and deduplicate the pages."""
    metadata_columns = {
        "is_good": F.isnotnull("answer"),
        "is_blocked": is_blocked("http_status", "body"),
        "records": F.coalesce(F.array_size("answer.results"), F.lit(0)),
        "total": page_total(),
    }
    return (
        with_parsed_response(pages)
        .withColumns(metadata_columns)
        .drop("answer", "body")
        .distinct()
    )


def read_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``extract_page_metadata`` on the page log and materialize the result to avoid reparsing."""
    return materialize(
        extract_page_metadata(read_for_parsing(spark, data_dir, "order_pages"))
    )
