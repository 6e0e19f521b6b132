"""Test the tables written by the auth jobs. All states and tokens are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesflow.plans.auth.grants import mask_tokens
from salesflow.plans.auth.signin import auth_callback_connect
from salesflow.plans.auth.states import auth_start_register
from salesflow.plans.auth.upkeep import state_retention_purge, token_bundle_import
from salesflow.sources.store import Store
from salesflow.streaming.decisions import stream_state_redemption
from tests.brute_force import EXPECTED, Tables, auth, runs
from tests.support import START, assert_same_rows, at, values


def test_sign_in_commits_states_sellers_and_tokens_in_one_version(
    spark, odd_dir, out_dir
):
    auth_callback_connect(spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    tables = Tables(odd_dir)
    seller_rows = [
        row
        for row in auth.auth_callback_connect(tables)
        if row["seller_id"] is not None
    ]
    assert store.version == 1
    assert_same_rows(store.read("states"), auth.replay_auth_events(tables)[0].values())
    assert_same_rows(
        store.read("sellers"),
        runs.upsert_sellers(tables, seller_rows, runs.BASIC_SELLER_COLUMNS),
    )
    assert_same_rows(
        mask_tokens(store.read("tokens")), EXPECTED["tokens_connect_upsert"](tables)
    )


def test_state_registration_is_idempotent(spark, odd_dir, out_dir):
    assert "registered" in values(
        auth_start_register(spark, odd_dir, out_dir), "outcome"
    )
    assert "registered" not in values(
        auth_start_register(spark, odd_dir, out_dir), "outcome"
    )
    hashes = values(Store(spark, out_dir).read("states"), "state_hash")
    assert hashes == sorted(auth.replay_auth_events(Tables(odd_dir))[0])


@pytest.mark.parametrize("job", [auth_callback_connect, stream_state_redemption])
def test_states_and_auth_codes_are_not_stored_in_plaintext(spark, given, out_dir, job):
    event = {
        "state_text": "c0ffee" * 6,
        "code_verifier": "v" * 43,
        "auth_code": "c0ffee-code",
    }
    kinds = enumerate(["start", "callback"])
    events = [
        event | {"event_id": n, "kind": kind, "event_at": at(n)} for n, kind in kinds
    ]
    job(spark, given(auth_events=events), out_dir)
    written = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(out_dir).rglob("*.parquet")
    ]
    assert any(written) and "c0ffee" not in str(written)


def test_purge_counts_deletions_and_enforces_one_day_minimum_retention(
    spark, given, out_dir
):
    cutoff = START - timedelta(days=1)
    before_cutoff = cutoff - timedelta(microseconds=1)
    states = [
        {"state_hash": "at the cutoff", "used_at": cutoff, "expires_at": before_cutoff},
        {"state_hash": "no times"},
        {"state_hash": "used", "used_at": before_cutoff, "expires_at": START},
        {"state_hash": "expired", "expires_at": before_cutoff},
    ]
    data_dir = given(stored_states=states)
    for expected_deleted in (2, 0):
        retained_df = state_retention_purge(spark, data_dir, out_dir, retention_days=0)
        assert values(retained_df, "state_hash") == ["at the cutoff", "no times"]
        assert Store(spark, out_dir).notes["states_deleted"] == expected_deleted


def test_invalid_token_bundles_are_quarantined(spark, given, out_dir):
    bundles = {
        "bad_seller": '{"access_token":"a","refresh_token":"r"}',
        "no_access_token": '{"seller_id":7,"refresh_token":"r"}',
        "no_refresh_token": '{"seller_id":7,"access_token":"a"}',
        "no_expiry": '{"seller_id":7,"access_token":"a","refresh_token":"r","expires_in":"long"}',
    }
    rows = [
        {"run_id": n, "seller_ref": "7", "started_at": START, "bundle_json": bundle}
        for n, bundle in enumerate(bundles.values())
    ]
    assert token_bundle_import(spark, given(sync_runs=rows), out_dir).isEmpty()
    rejects = Store(spark, out_dir).read("rejected_bundles")
    assert values(rejects, "run_id", "reason") == list(enumerate(bundles))
