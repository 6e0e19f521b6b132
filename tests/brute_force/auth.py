"""Reference implementations of the OAuth sign-in and token jobs, processing events sequentially."""

import base64
import re
from collections import Counter
from statistics import fmean

from tests.brute_force.tables import (
    expects,
    get_first_matching_label,
    group_by_key,
    index_by_key,
)
from tests.brute_force.values import (
    EPOCH,
    SECOND,
    digest,
    get,
    integer,
    load,
    seconds,
    parse_seller_id,
    text,
)

SUCCESS_STATUSES = range(200, 300)


def is_valid_state(value):
    return re.fullmatch("[0-9a-fA-F]{32,}", value or "")


def is_valid_verifier(value):
    return re.fullmatch("[A-Za-z0-9._~-]{43,128}", value or "")


def has_required_tokens(grant):
    return get(grant, "access_token") and get(grant, "refresh_token")


def expiry(grant, granted_at):
    ttl_seconds = max(integer(get(grant, "expires_in")) or 0, 0)
    return granted_at + (ttl_seconds or 3600) * SECOND


def start(event, states):
    state_hash = digest(event["state_text"])
    outcome = get_first_matching_label(
        "registered",
        bad_state=not is_valid_state(event["state_text"]),
        bad_verifier=not is_valid_verifier(event["code_verifier"]),
        duplicate=state_hash in states,
    )
    challenge = base64.urlsafe_b64encode(
        bytes.fromhex(digest(event["code_verifier"] or ""))
    )
    state = {
        "state_hash": state_hash,
        "expires_at": event["event_at"] + 600 * SECOND,
        "code_challenge": challenge.decode().rstrip("="),
        "requester": " ".join(
            [event["client_host"] or "", event["user_agent"] or ""]
        ).strip()[:255],
        "used_at": None,
    }
    if outcome == "registered":
        states[state_hash] = event | state
    return (
        event
        | (state if outcome == "registered" else dict.fromkeys(state))
        | {"outcome": outcome}
    )


def callback(event, states):
    is_well_formed = event["auth_code"] and is_valid_state(event["state_text"])
    state_hash = digest(event["state_text"]) if is_well_formed else None
    state = states.get(state_hash)
    outcome = get_first_matching_label(
        malformed=not is_well_formed, unknown=not state
    ) or get_first_matching_label(
        "accepted",
        already_used=state["used_at"],
        expired=(state["expires_at"] or EPOCH) <= event["event_at"],
    )
    if outcome == "accepted":
        state.update(used_at=event["event_at"], accepted_event_id=event["event_id"])
    return event | {"state_hash": state_hash, "outcome": outcome, "state": state}


def replay_auth_events(tables):
    """Replay auth events and return the final states and the events with outcomes, grouped by kind."""
    states = index_by_key(tables.stored_states, "state_hash")
    handlers = {"start": start, "callback": callback}
    events = [event for event in tables.auth_events if event["kind"] in handlers]
    return states, group_by_key(
        [handlers[event["kind"]](event, states) for event in events], "kind"
    )


@expects
def auth_start_register(tables):
    return replay_auth_events(tables)[1]["start"]


@expects
def state_redemption(tables):
    return replay_auth_events(tables)[1]["callback"]


@expects
def stream_state_redemption(tables):
    states, events = replay_auth_events(tables)
    counts = Counter(
        (event["state_hash"], event["outcome"]) for event in events["callback"]
    )
    for state_hash, state in states.items():
        rejection_counts = {
            "replays": counts[state_hash, "already_used"],
            "too_late": counts[state_hash, "expired"],
        }
        yield {"accepted_event_id": None} | state | rejection_counts


@expects
def auth_callback_connect(tables):
    for event in state_redemption(tables):
        grant = load(event["token_body"])
        profile = load(event["profile_body"])
        seller_id = integer(get(profile, "id"))
        outcome = event["outcome"]
        has_profile = (
            event["profile_status"] in SUCCESS_STATUSES and seller_id is not None
        )
        if outcome == "accepted":
            outcome = get_first_matching_label(
                "connected",
                bad_verifier=not is_valid_verifier(event["state"]["code_verifier"]),
                exchange_failed=event["token_status"] not in SUCCESS_STATUSES,
                profile_failed=not (get(grant, "access_token") and has_profile),
                token_invalid=not has_required_tokens(grant),
            )
        yield event | {
            "outcome": outcome,
            "grant": grant,
            "profile": profile,
            "seller_id": (
                seller_id if outcome in ("token_invalid", "connected") else None
            ),
            "expires_at": (
                expiry(grant, event["event_at"]) if outcome == "connected" else None
            ),
        }


@expects
def auth_funnel(tables):
    callbacks_by_state = group_by_key(auth_callback_connect(tables), "state_hash")
    starts = [
        event | {"day": event["event_at"].date()}
        for event in auth_start_register(tables)
    ]
    for day, events in group_by_key(starts, "day").items():
        counts = Counter(day=day, starts=len(events))
        latencies = []
        for event in (event for event in events if event["outcome"] == "registered"):
            callbacks = callbacks_by_state[event["state_hash"]]
            outcomes = {callback_event["outcome"] for callback_event in callbacks}
            counts.update(
                registered=1,
                connected="connected" in outcomes,
                replayed="already_used" in outcomes,
            )
            redemption_times = {
                get(callback_event, "state.used_at") for callback_event in callbacks
            } - {None}
            latencies += [
                (used_at - event["event_at"]) / SECOND for used_at in redemption_times
            ]
        counts["redeemed"], counts["mean_seconds"] = len(latencies), (
            fmean(latencies) if latencies else None
        )
        yield counts


def store_grant(tokens, seller_id, grant, granted_at, expires_at, **extra_fields):
    row = tokens.setdefault(
        seller_id,
        {"seller_id": seller_id, "obtained_at": granted_at, "revoked_at": None},
    )
    for name in ("access_token", "refresh_token", "token_type", "scope"):
        row[name] = text(get(grant, name))
    row.update(expires_at=expires_at, last_refresh_at=granted_at, **extra_fields)


def add_token_digests(tokens):
    for row in tokens.values():
        yield row | {
            f"{kind}_digest": digest(row[f"{kind}_token"])
            for kind in ("access", "refresh")
        }


@expects
def tokens_connect_upsert(tables):
    tokens = index_by_key(tables.stored_tokens, "seller_id")
    for event in auth_callback_connect(tables):
        if event["outcome"] == "connected":
            store_grant(
                tokens,
                *(
                    event[name]
                    for name in ("seller_id", "grant", "event_at", "expires_at")
                ),
            )
    return add_token_digests(tokens)


@expects
def token_bundle_import(tables):
    tokens = index_by_key(tables.stored_tokens, "seller_id")
    for run in tables.sync_runs:
        bundle = load(run["bundle_json"])
        started_at = run["started_at"]
        seller_id = parse_seller_id(get(bundle, "seller_id"))
        expiry_epoch = integer(get(bundle, "expires_at"))
        ttl_seconds = integer(get(bundle, "expires_in") or 3600)
        if expiry_epoch is None and ttl_seconds is not None:
            expiry_epoch = seconds(started_at) + ttl_seconds
        if seller_id and has_required_tokens(bundle) and expiry_epoch is not None:
            store_grant(
                tokens,
                seller_id,
                bundle,
                started_at,
                EPOCH + expiry_epoch * SECOND,
                revoked_at=None,
            )
    return add_token_digests(tokens)


def resolve_token_request(request, tokens):
    seller_id = parse_seller_id(request["seller_ref"])
    requested_at = request["requested_at"]
    status = request["refresh_status"]
    grant = load(request["refresh_body"])
    token = tokens.get(seller_id, {})
    outcome = get_first_matching_label(
        "refreshed",
        missing_seller=not re.search("[0-9]", request["seller_ref"] or ""),
        served=token.get("access_token")
        and seconds(token["expires_at"] or EPOCH) - seconds(requested_at) > 60,
        not_connected=not token.get("refresh_token"),
        reauth_required=status == 400
        and "invalid_grant" in (get(grant, "error"), get(grant, "message")),
        refresh_failed=status not in SUCCESS_STATUSES,
        payload_invalid=not has_required_tokens(grant),
    )
    if outcome == "refreshed":
        store_grant(tokens, seller_id, grant, requested_at, expiry(grant, requested_at))
    served_token = token if outcome in ("served", "refreshed") else {}
    return request | {
        "seller_id": seller_id,
        "outcome": outcome,
        "access_digest": digest(served_token.get("access_token")),
        "expires_at": served_token.get("expires_at"),
    }


@expects
def token_serve_refresh(tables):
    tokens = index_by_key(tables.stored_tokens, "seller_id")
    return [resolve_token_request(request, tokens) for request in tables.token_requests]


@expects
def tokens_refresh_update(tables):
    tokens = index_by_key(tables.stored_tokens, "seller_id")
    results = group_by_key(
        [resolve_token_request(request, tokens) for request in tables.token_requests],
        "seller_id",
        "outcome",
    )
    return [
        row | {"refreshes": len(results[row["seller_id"], "refreshed"])}
        for row in add_token_digests(tokens)
    ]
