"""Single-use OAuth states, registered by a start event and redeemed by at most one callback.

A database would resolve races with a unique key and a row lock. Here they are resolved by log
order: the first valid start event registers a state, and the first callback to arrive while it is
unused and unexpired redeems it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.secrets import (
    code_challenge,
    digest,
    is_good_state,
    is_good_verifier,
)
from salesflow.functions.text import is_non_empty, prefix, strip
from salesflow.functions.times import interval
from salesflow.operators.groups import union_all, with_group_values
from salesflow.sources.folders import scratch
from salesflow.sources.ledger import STATES
from salesflow.sources.store import Store
from salesflow.sources.tables import read_current, read_table

STATE_LIFETIME = timedelta(minutes=10)
MAX_REQUESTER_LENGTH = 255
STATE_COLUMNS = ("state_hash", "code_verifier", "expires_at", "requester", "used_at")
EVENT_ORDER = ("event_at", "event_id")


def digest_events(events: DataFrame) -> DataFrame:
    """Select start and callback events, hashing the state and dropping auth codes and tokens.

    ``state_hash`` is null if the state is malformed or a callback has no auth code. Start events
    include the columns of the state to register. Also supports streaming DataFrames.
    """
    is_start = F.col("kind") == "start"
    is_well_formed = is_good_state("state_text") & (
        is_start | is_non_empty("auth_code")
    )
    requester = strip(F.concat_ws(" ", "client_host", "user_agent"))
    return events.where("kind IN ('start', 'callback')").select(
        "event_id",
        "kind",
        "event_at",
        F.when(is_well_formed, digest("state_text")).alias("state_hash"),
        F.when(is_start, F.col("code_verifier")).alias("code_verifier"),
        F.when(is_start, F.col("event_at") + interval(STATE_LIFETIME)).alias(
            "expires_at"
        ),
        F.when(is_start, prefix(requester, MAX_REQUESTER_LENGTH)).alias("requester"),
        F.lit(None).cast("timestamp_ntz").alias("used_at"),
    )


def build_state_history(states: DataFrame, hashed_events: DataFrame) -> DataFrame:
    """Union events with existing states (kind ``stored``), which have no event time and sort first."""
    return union_all(hashed_events, states.withColumn("kind", F.lit("stored")))


def resolve_start_events(history: DataFrame) -> DataFrame:
    """Add ``origin``, the row that first registered the state, and each start event's ``outcome``."""
    kind = F.col("kind")
    can_register = (
        (kind == "start") & F.isnotnull("state_hash") & F.col("verifier_is_good")
    )
    state = F.struct("place", "expires_at", "used_at", "verifier_is_good")
    origin = F.min(F.when((kind == "stored") | can_register, state))
    outcome = (
        F.when(kind == "stored", "stored")
        .when(kind == "callback", None)
        .when(F.isnull("state_hash"), "bad_state")
        .when(~F.col("verifier_is_good"), "bad_verifier")
        .when(F.col("place") > F.col("origin.place"), "duplicate")
        .otherwise("registered")
    )
    return (
        history.withColumn("verifier_is_good", is_good_verifier("code_verifier"))
        .distinct()
        .withColumn("place", F.struct(*EVENT_ORDER))
        .transform(with_group_values, ["state_hash"], "event_id", origin=origin)
        .withColumn("outcome", outcome)
    )


def resolve_auth_events(history: DataFrame) -> DataFrame:
    """Resolve all event outcomes and add ``accepted``, the redeeming callback's log position, if any."""
    position = F.col("place")
    accepted_position = F.col("accepted")
    is_registered = null_as_false(position > F.col("origin.place"))
    is_redeemable = F.isnull("origin.used_at") & (
        F.col("event_at") < F.col("origin.expires_at")
    )
    first_valid_position = F.min(
        F.when((F.col("kind") == "callback") & is_registered & is_redeemable, position)
    )
    outcome = (
        F.when(F.isnotnull("outcome"), F.col("outcome"))
        .when(F.isnull("state_hash"), "malformed")
        .when(~is_registered, "unknown")
        .when(
            F.isnotnull("origin.used_at") | (position > accepted_position),
            "already_used",
        )
        .when(position == accepted_position, "accepted")
        .otherwise("expired")
    )
    used_at = F.coalesce("accepted.event_at", "origin.used_at")
    return (
        resolve_start_events(history)
        .transform(
            with_group_values, ["state_hash"], "event_id", accepted=first_valid_position
        )
        .withColumns({"outcome": outcome, "used_at": used_at})
    )


def build_states_table(resolved_events: DataFrame) -> DataFrame:
    """Build the updated states table from the resolved events."""
    return resolved_events.where("outcome IN ('stored', 'registered')").select(
        *STATE_COLUMNS
    )


def summarise_states(resolved_events: DataFrame) -> DataFrame:
    """Return each known state's accepted callback and its replayed and expired callback counts."""
    return (
        resolved_events.where("origin IS NOT NULL")
        .groupBy("state_hash")
        .agg(
            F.max("origin.expires_at").alias("expires_at"),
            F.max("used_at").alias("used_at"),
            F.max("accepted.event_id").alias("accepted_event_id"),
            F.count_if(F.col("outcome") == "already_used").alias("replays"),
            F.count_if(F.col("outcome") == "expired").alias("too_late"),
        )
    )


def read_state_history(store: Store, data_dir: str) -> DataFrame:
    """Read the current states and union them with the sign-in event log."""
    events = read_table(store.spark, data_dir, "auth_events")
    return build_state_history(
        read_current(store, data_dir, STATES), digest_events(events)
    )


def auth_start_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate new states, reject duplicates, store digests and derive PKCE code challenges."""
    store = Store(spark, out_dir)
    challenge = code_challenge("code_verifier").alias("code_challenge")
    state = F.struct("state_hash", "expires_at", challenge, "requester")
    with scratch(spark) as materializer:
        resolved_events = materializer(
            resolve_start_events(
                read_state_history(store, data_dir).where("kind != 'callback'")
            )
        )
        start_outcomes = (
            resolved_events.where("kind = 'start'")
            .withColumn("registered", F.when(F.col("outcome") == "registered", state))
            .select("event_id", "outcome", "registered.*")
        )
        store.publish(
            {
                "states": build_states_table(resolved_events),
                "start_outcomes": start_outcomes,
            }
        )
    return store.read("start_outcomes")


def state_redemption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Redeem each state at most once and record a rejection reason for all other callbacks."""
    store = Store(spark, out_dir)
    with scratch(spark) as materializer:
        resolved_events = resolve_auth_events(
            materializer(read_state_history(store, data_dir))
        )
        resolved_events = materializer(
            resolved_events.select(*STATE_COLUMNS, *EVENT_ORDER, "kind", "outcome")
        )
        callbacks = resolved_events.where("kind = 'callback'")
        store.publish(
            {
                "states": build_states_table(resolved_events),
                "redemptions": callbacks.select(
                    "event_id", "event_at", "state_hash", "outcome"
                ),
            }
        )
    return store.read("redemptions")
