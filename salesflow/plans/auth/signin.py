"""Complete OAuth sign-ins by processing callbacks and connecting sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.compact import compact
from salesflow.functions.responses import is_success_status
from salesflow.functions.times import truncate_to_day, seconds_between
from salesflow.operators.json_text import JsonObject
from salesflow.operators.upsert import with_version_stamps
from salesflow.plans.auth.grants import (
    mask_tokens,
    build_token_versions,
    upsert_tokens,
    with_grant,
)
from salesflow.plans.auth.states import (
    EVENT_ORDER,
    digest_events,
    build_states_table,
    read_state_history,
    resolve_auth_events,
    build_state_history,
)
from salesflow.plans.orders.sellers import upsert_sellers
from salesflow.sources.folders import scratch
from salesflow.sources.ledger import TOKENS
from salesflow.sources.store import Changes, Store
from salesflow.sources.tables import read_current, read_table

_PROFILE = JsonObject(source="profile_body", name="profile", numbers=("id",))


def parse_exchanges(events: DataFrame) -> DataFrame:
    """Parse each callback's seller, grant and ``exchange`` outcome, assuming it is accepted."""
    has_profile = is_success_status("profile_status") & F.isnotnull("seller_id")
    exchange_outcome = (
        F.when(~is_success_status("token_status"), "exchange_failed")
        .when(F.isnull("access_token") | ~has_profile, "profile_failed")
        .when(F.isnull("refresh_token"), "token_invalid")
        .otherwise("connected")
    )
    return (
        events.where("kind = 'callback'")
        .select(
            *EVENT_ORDER, "token_status", "token_body", "profile_status", "profile_body"
        )
        .dropDuplicates(["event_id"])
        .transform(with_grant, "token_body", "event_at")
        .transform(_PROFILE.parse)
        .withColumn("seller_id", _PROFILE.integer("id"))
        .withColumn("exchange", exchange_outcome)
        .drop("token_status", "profile_status", _PROFILE.name)
    )


def finalize_callbacks(resolved_events: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each callback's final ``outcome``. A state stays redeemed even if a later check fails."""
    state_outcomes = resolved_events.where("kind = 'callback'").select(
        "event_id", "outcome", "origin.verifier_is_good"
    )
    outcome = F.col("outcome")
    final_outcome = (
        F.when(outcome != "accepted", outcome)
        .when(F.col("verifier_is_good"), F.col("exchange"))
        .otherwise("bad_verifier")
    )
    return (
        parse_exchanges(events)
        .join(state_outcomes, "event_id")
        .withColumn("outcome", final_outcome)
        .withColumns(
            {
                "seller_id": F.when(
                    outcome.isin("token_invalid", "connected"), F.col("seller_id")
                ),
                "expires_at": F.when(outcome == "connected", F.col("expires_at")),
            }
        )
    )


def upsert_callback_tokens(tokens: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Upsert tokens from finalized callbacks that connected successfully."""
    connected_callbacks = callbacks.where("outcome = 'connected'")
    return upsert_tokens(
        tokens, build_token_versions(connected_callbacks, *EVENT_ORDER)
    )


def upsert_callback_sellers(
    store: Store, data_dir: str, callbacks: DataFrame
) -> Changes:
    """Upsert sellers from finalized callbacks that retrieved a profile."""
    seller_versions = with_version_stamps(
        callbacks.where("seller_id IS NOT NULL"), *EVENT_ORDER
    )
    return upsert_sellers(
        store, data_dir, seller_versions.withColumn("raw_json", compact("profile_body"))
    )


def auth_callback_connect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Redeem each callback's state, validate its grant and profile, and store the seller and tokens.

    States, sellers and tokens are published in one commit. Returns the outcome of each callback.
    """
    store = Store(spark, out_dir)
    with scratch(spark) as materializer:
        resolved_events = materializer(
            resolve_auth_events(materializer(read_state_history(store, data_dir)))
        )
        callbacks = materializer(
            finalize_callbacks(
                resolved_events, read_table(spark, data_dir, "auth_events")
            )
        )
        store.publish(
            {
                "states": build_states_table(resolved_events),
                **upsert_callback_sellers(store, data_dir, callbacks),
                "tokens": upsert_callback_tokens(
                    read_current(store, data_dir, TOKENS), callbacks
                ),
                "sign_ins": callbacks.select(
                    "event_id", "outcome", "seller_id", "expires_at"
                ),
            }
        )
    return store.read("sign_ins")


def tokens_connect_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert tokens for sellers who completed sign-in, preserving their first connection time."""
    store = Store(spark, out_dir)
    resolved_events = resolve_auth_events(
        read_state_history(store, data_dir).drop("requester")
    )
    callbacks = finalize_callbacks(
        resolved_events, read_table(spark, data_dir, "auth_events")
    )
    store.publish(
        {
            "tokens": upsert_callback_tokens(
                read_current(store, data_dir, TOKENS), callbacks
            )
        }
    )
    return mask_tokens(store.read("tokens"))


def auth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sign-in funnel from start to connection, showing where sellers drop off."""
    events = read_table(spark, data_dir, "auth_events")
    history = build_state_history(
        read_table(spark, data_dir, "stored_states"), digest_events(events)
    )
    is_start = F.col("kind") == "start"
    is_accepted = F.col("outcome") == "accepted"
    started_at = F.when(is_start, F.col("event_at")).otherwise(
        F.col("origin.place.event_at")
    )
    replayed_state = F.when(F.col("outcome") == "already_used", F.col("state_hash"))
    elapsed_seconds = seconds_between("began_at", "event_at").cast("double")
    return (
        resolve_auth_events(history.drop("requester"))
        .withColumn("began_at", started_at)
        .where("began_at IS NOT NULL")
        .join(
            parse_exchanges(events).select("event_id", "exchange"), "event_id", "left"
        )
        .groupBy(truncate_to_day("began_at").alias("day"))
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(F.col("outcome") == "registered").alias("registered"),
            F.count_if(is_accepted).alias("redeemed"),
            F.count_if(is_accepted & (F.col("exchange") == "connected")).alias(
                "connected"
            ),
            F.count_distinct(replayed_state).alias("replayed"),
            F.avg(F.when(is_accepted, elapsed_seconds)).alias("mean_seconds"),
        )
    )
