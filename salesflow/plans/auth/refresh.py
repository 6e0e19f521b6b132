"""Serve token requests, refreshing only tokens that are missing or about to expire.

Each response depends on earlier refreshes, but requests are not replayed sequentially. Expiry is
checked at one-second granularity, and a grant that is immediately due for refresh does not affect
later requests. Requests are therefore aggregated per seller and second to the first grant that
is not already due. These one-second buckets are scanned day by day, and each request is then
resolved against the token held at the start of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.responses import is_success_status
from salesflow.functions.secrets import digest
from salesflow.functions.text import extract_digits, is_non_empty, parse_seller_number
from salesflow.functions.times import EARLIEST, epoch_seconds, time_literal
from salesflow.operators.groups import union_all
from salesflow.operators.leases import with_held_lease
from salesflow.operators.upsert import update_existing
from salesflow.plans.auth.grants import mask_tokens, build_token_versions, with_grant
from salesflow.plans.runs.starts import EXPIRY_MARGIN_SECONDS
from salesflow.sources.folders import Materializer, scratch
from salesflow.sources.ledger import TOKENS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_current, read_deduplicated_log

REQUEST_ORDER = ("requested_at", "request_id")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's seller ID, epoch second (``tick``) and potential ``refresh`` outcome."""
    refresh_outcome = (
        F.when((F.col("refresh_status") == 400) & F.col("is_spent"), "reauth_required")
        .when(~is_success_status("refresh_status"), "refresh_failed")
        .when(F.isnull("access_token") | F.isnull("refresh_token"), "payload_invalid")
        .otherwise("refreshed")
    )
    columns = {
        "names_seller": is_non_empty(extract_digits("seller_ref")),
        "seller_id": parse_seller_number("seller_ref"),
        "tick": epoch_seconds("requested_at"),
        "refresh": refresh_outcome,
    }
    parsed_requests = with_grant(requests, "refresh_body", "requested_at")
    return parsed_requests.withColumns(columns).drop(
        "seller_ref", "refresh_status", "is_spent"
    )


def resolve_token_requests(
    requests: DataFrame, tokens: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add each parsed request's ``outcome`` and the returned token (``handed_out``), if any."""
    candidates = requests.withColumn(
        "offer", _build_lease(F.col("expires_at"), can_refresh=F.lit(True))
    )
    is_refresh_due = F.col("held.can_refresh") & (F.col("tick") >= F.col("held.due"))
    is_already_refreshed = is_refresh_due & (
        F.col("offered_by") < F.struct(*REQUEST_ORDER)
    )
    outcome = (
        F.when(~F.col("names_seller"), "missing_seller")
        .when(F.col("tick") < F.col("token.due"), "served")
        .when(~null_as_false(F.col("token.can_refresh")), "not_connected")
        .otherwise(F.col("refresh"))
    )
    refreshed_token = F.when(F.col("outcome") == "refreshed", F.col("offer"))
    returned_token = F.when(F.col("outcome") == "served", F.col("token")).otherwise(
        refreshed_token
    )
    # Force a sort-merge join: with roughly one row per request, this is too large to broadcast.
    tokens_by_second = _resolve_tokens_by_second(candidates, tokens, materializer).hint(
        "merge"
    )
    return (
        candidates.join(tokens_by_second, ["seller_id", "tick"], "left")
        .withColumn(
            "token",
            F.when(is_already_refreshed, F.col("lease")).otherwise(F.col("held")),
        )
        .withColumn("outcome", outcome)
        .select(*requests.columns, "outcome", returned_token.alias("handed_out"))
    )


def _build_lease(valid_until: Column, can_refresh: Column) -> Column:
    """Build the token lease seen by later requests; ``due`` is the first second it cannot be served."""
    return F.struct(
        digest("access_token").alias("access_digest"),
        "expires_at",
        (epoch_seconds(valid_until) - EXPIRY_MARGIN_SECONDS).alias("due"),
        can_refresh.alias("can_refresh"),
    )


def _resolve_tokens_by_second(
    candidates: DataFrame, tokens: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the initial token (``held``) and first usable candidate per seller and request second."""
    is_usable = (F.col("refresh") == "refreshed") & (F.col("offer.due") > F.col("tick"))
    candidate = F.struct(
        F.struct(*REQUEST_ORDER).alias("offered_by"), F.col("offer").alias("lease")
    )
    first_candidates = (
        candidates.where("seller_id IS NOT NULL")
        .groupBy("seller_id", "tick")
        .agg(F.min(F.when(is_usable, candidate)).alias("first"))
        .select("seller_id", "tick", "first.*")
    )
    expiry = F.when(is_non_empty("access_token"), F.col("expires_at"))
    stored_lease = _build_lease(
        F.coalesce(expiry, time_literal(EARLIEST)), is_non_empty("refresh_token")
    )
    return (
        union_all(
            first_candidates, tokens.select("seller_id", stored_lease.alias("lease"))
        )
        .withColumn(
            "renew_from", F.when(F.col("lease.can_refresh"), F.col("lease.due"))
        )
        .withColumnRenamed("seller_id", "key")
        .transform(materializer)
        .transform(with_held_lease)
        .withColumnRenamed("key", "seller_id")
    )


def _process_token_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    store = Store(spark, out_dir)
    tokens = read_current(store, data_dir, TOKENS)
    output_columns = ("outcome", "handed_out.access_digest", "handed_out.expires_at")
    with scratch(spark) as materializer:
        requests = materializer(
            parse_requests(read_deduplicated_log(spark, data_dir, "token_requests"))
        )
        responses = materializer(resolve_token_requests(requests, tokens, materializer))
        token_updates = build_token_versions(
            responses.where("outcome = 'refreshed'"), *REQUEST_ORDER
        )
        return store.publish(
            {
                "tokens": update_existing(tokens, token_updates, TOKENS.key),
                "token_answers": responses.select(
                    "request_id", "seller_id", *output_columns
                ),
            }
        )


def token_serve_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve token requests in order, refreshing a seller's token only when a refresh is due."""
    return _process_token_requests(spark, data_dir, out_dir).read("token_answers")


def tokens_refresh_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply successful refreshes to stored tokens without inserting new sellers."""
    store = _process_token_requests(spark, data_dir, out_dir)
    refresh_counts = (
        store.read("token_answers")
        .where("outcome = 'refreshed'")
        .groupBy("seller_id")
        .agg(F.count("*").alias("refreshes"))
    )
    tokens = mask_tokens(store.read("tokens"))
    return tokens.join(refresh_counts, "seller_id", "left").fillna(0, ["refreshes"])
