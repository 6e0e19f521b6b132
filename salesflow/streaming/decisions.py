"""Streaming outcomes that late data can change: sign-in state redemption and report polling status.

The few columns that determine an outcome are stored in an upsert table. Each micro-batch recomputes
the outcomes for only the affected keys, using the same logic as the batch job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesflow.plans.auth.states import (
    digest_events,
    resolve_auth_events,
    build_state_history,
    summarise_states,
)
from salesflow.plans.billing.polls import decide_reports, parse_polls
from salesflow.sources.ledger import STATES, UpsertTable
from salesflow.sources.store import Store
from salesflow.sources.tables import read_current
from salesflow.streaming.logs import stream_logs
from salesflow.streaming.sinks import build_decision_writer, create_empty_df

SIGN_IN_HISTORY = UpsertTable("sign_in_history", ("state_hash", "event_id"))
STATE_OUTCOMES = UpsertTable("state_outcomes", ("state_hash",))
POLLS = UpsertTable("report_polls", ("report_id", "response_id"))
REPORT_STATUS = UpsertTable("report_status", ("report_id",))


def follow_states(
    store: Store, states: DataFrame, digested_events: DataFrame
) -> DataStreamWriter:
    """Build a writer that updates ``STATE_OUTCOMES`` from a stream produced by ``digest_events``."""
    initial_outcomes = states.selectExpr(
        "state_hash",
        "expires_at",
        "used_at",
        "CAST(NULL AS BIGINT) AS accepted_event_id",
        "0L AS replays",
        "0L AS too_late",
    )
    initial_history = build_state_history(states, create_empty_df(digested_events))
    store.publish(
        {
            **SIGN_IN_HISTORY.seed(store, initial_history),
            **STATE_OUTCOMES.seed(store, initial_outcomes),
        }
    )
    return build_decision_writer(
        store,
        digested_events.where("state_hash IS NOT NULL"),
        SIGN_IN_HISTORY,
        STATE_OUTCOMES,
        lambda history: summarise_states(
            resolve_auth_events(history.drop("requester"))
        ),
    )


def follow_report_status(store: Store, polls: DataFrame) -> DataStreamWriter:
    """Build a writer that updates ``REPORT_STATUS`` from a stream produced by ``parse_polls``."""
    return build_decision_writer(store, polls, POLLS, REPORT_STATUS, decide_reports)


def stream_state_redemption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Track single-use sign-in states from start and callback events, accepting at most one redemption each."""
    store = Store(spark, out_dir)
    build_writer = partial(follow_states, store, read_current(store, data_dir, STATES))
    replay_folder = store.root / "inboxes/states"
    stream_logs(
        replay_folder, data_dir, ["auth_events"], build_writer, in_place, digest_events
    )
    return STATE_OUTCOMES.read(store)


def stream_report_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Track the status of requested reports from a stream of poll responses."""
    store = Store(spark, out_dir)
    build_writer = partial(follow_report_status, store)
    replay_folder = store.root / "inboxes/reports"
    stream_logs(
        replay_folder,
        data_dir,
        ["report_responses"],
        build_writer,
        in_place,
        parse_polls,
    )
    return REPORT_STATUS.read(store)
