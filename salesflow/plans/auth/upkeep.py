"""Maintenance jobs that import, classify, purge and audit stored tokens and OAuth states."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions import secrets
from salesflow.functions.columns import null_as_false
from salesflow.functions.payload import is_empty
from salesflow.functions.text import is_blank, is_non_empty, parse_seller_number
from salesflow.functions.times import (
    MIN_TIMESTAMP,
    epoch_seconds,
    add_seconds,
    time_literal,
)
from salesflow.plans.auth.grants import (
    DEFAULT_LIFETIME_SECONDS,
    mask_tokens,
    token_columns,
    build_token_versions,
    upsert_tokens,
)
from salesflow.plans.auth.states import MAX_REQUESTER_LENGTH
from salesflow.plans.runs.starts import BUNDLE, EXPIRY_MARGIN_SECONDS
from salesflow.sources.ledger import STATES, TOKENS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_current, read_table

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30


def parse_bundles(runs: DataFrame) -> DataFrame:
    """Parse each run's token bundle into a seller grant, with a rejection ``reason`` if invalid.

    Expiry comes from the bundle's ``expires_at``, or ``expires_in`` if that is missing or invalid.
    """
    is_lifetime_missing = is_empty(BUNDLE.value("expires_in"))
    lifetime = F.when(is_lifetime_missing, DEFAULT_LIFETIME_SECONDS).otherwise(
        BUNDLE.integer("expires_in")
    )
    derived_expiry = F.try_add(epoch_seconds("started_at"), lifetime)
    columns = {
        **token_columns(BUNDLE),
        "seller_id": parse_seller_number(BUNDLE.text("seller_id")),
        "expiry": F.coalesce(BUNDLE.integer("expires_at"), derived_expiry),
    }
    rejection_reason = (
        F.when(F.isnull("seller_id"), "bad_seller")
        .when(F.isnull("access_token"), "no_access_token")
        .when(F.isnull("refresh_token"), "no_refresh_token")
        .when(F.isnull("expiry"), "no_expiry")
    )
    return (
        BUNDLE.parse(runs)
        .withColumns(columns)
        .withColumns(
            {
                "expires_at": add_seconds(time_literal(MIN_TIMESTAMP), "expiry"),
                "reason": rejection_reason,
            }
        )
    )


def token_bundle_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and upsert the token broker's bundles, clearing revocations for imported sellers."""
    store = Store(spark, out_dir)
    bundles = parse_bundles(read_table(spark, data_dir, "sync_runs"))
    versions = build_token_versions(
        bundles.where("reason IS NULL"), "started_at", "run_id"
    )
    unrevoked_versions = versions.withColumn("revoked_at", F.lit(None))
    store.publish(
        {
            "tokens": upsert_tokens(
                read_current(store, data_dir, TOKENS), unrevoked_versions
            ),
            "rejected_bundles": bundles.where("reason IS NOT NULL").select(
                "run_id", "reason"
            ),
        }
    )
    return mask_tokens(store.read("tokens"))


def token_expiry_classes(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 12, 1),
    margin_seconds: int = EXPIRY_MARGIN_SECONDS,
) -> DataFrame:
    """Classify each seller's token as valid, refreshable or requiring a new sign-in."""
    sellers = read_table(spark, data_dir, "stored_sellers").select("seller_id")
    seconds_left = epoch_seconds("expires_at") - epoch_seconds(time_literal(now))
    token_class = (
        F.when(is_non_empty("access_token") & (seconds_left > margin_seconds), "valid")
        .when(is_non_empty("refresh_token"), "refreshable")
        .otherwise("not_connected")
    )
    return sellers.join(
        read_table(spark, data_dir, "stored_tokens"), "seller_id", "full"
    ).select(
        "seller_id",
        token_class.alias("token_class"),
        seconds_left.alias("seconds_left"),
        F.isnotnull("revoked_at").alias("revoked"),
    )


def state_retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = datetime(2025, 12, 1),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete states that were used, or expired unused, before the retention cutoff.

    The retention period is at least one day. The deleted row count is recorded in the commit
    metadata as ``states_deleted``.
    """
    store = Store(spark, out_dir)
    if STATES.table not in store.tables:
        store.publish({"states": read_current(store, data_dir, STATES)})
    states = store.read("states")
    cutoff = time_literal(now - timedelta(days=max(retention_days, 1)))
    is_past_retention = null_as_false(F.coalesce("used_at", "expires_at") < cutoff)
    deleted_count = states.where(is_past_retention).count()
    store.publish(
        {"states": states.where(~is_past_retention)} if deleted_count else {},
        states_deleted=deleted_count,
    )
    logger.info("deleted %d sign-in states", deleted_count)
    return store.read("states").drop("code_verifier")


def stored_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored OAuth states against the table's constraints, returning one row per violation."""
    length_bounds = (secrets.VERIFIER_MIN_LENGTH, secrets.VERIFIER_MAX_LENGTH)
    verifier_violation = (
        F.when(is_blank("code_verifier"), "verifier_empty")
        .when(~F.length("code_verifier").between(*length_bounds), "verifier_length")
        .when(~secrets.is_good_verifier("code_verifier"), "verifier_charset")
    )
    violations = F.array(
        F.when(F.length("state_hash") != secrets.DIGEST_LENGTH, "hash_length"),
        F.when(F.isnull("expires_at"), "no_expiry"),
        F.when(F.col("used_at") >= F.col("expires_at"), "used_after_expiry"),
        F.when(F.length("requester") > MAX_REQUESTER_LENGTH, "requester_length"),
        verifier_violation,
    )
    return (
        read_table(spark, data_dir, "stored_states")
        .select("state_hash", F.explode(violations).alias("fault"))
        .where("fault IS NOT NULL")
    )
