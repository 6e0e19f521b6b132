"""Tests for fetching reports and access tokens from a fake marketplace API."""

import json
from pathlib import Path

from salesflow.plans.billing.fetch import fetch_and_save_reports
from salesflow.session import register_module_by_value
from salesflow.sources.marketplace import Marketplace, HttpResponse
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table
from tests.support import at, values

register_module_by_value(__name__)

DIRECT, LINKED, ENDLESS, BROKEN, NO_PERIODS, LOCAL_LINK, UNSET = range(1, 8)
DOWNLOAD_URLS = {LINKED: "https://files.example/a", LOCAL_LINK: "file:///made/up"}


def message(body):
    return HttpResponse(200, json.dumps(body).encode(), content_type="application/json")


class FakeBillingApi:
    """Simulate one scenario per seller. Reports take five seconds on a fake clock advanced only by sleep()."""

    seconds = 0

    def sleep(self, seconds):
        self.seconds += seconds

    def clock(self):
        return self.seconds

    def send(self, url, headers, payload):
        if url.startswith("/token"):
            return message({"access_token": url[-1]})
        if not url.startswith("/billing/integration/"):
            assert (url, headers) == (DOWNLOAD_URLS[LINKED], {})
            return HttpResponse(
                200, b"\xff\0", content_type="application/x-spreadsheet"
            )
        seller_id = int(headers["Authorization"][-1])
        path = url.removeprefix("/billing/integration/")
        if path == "periods?group=ML&document_type=BILL":
            periods = [
                {"key": "new/2", "to": "2025-11"},
                {"key": "old", "to": "2025-10"},
            ]
            return (
                HttpResponse(422, b"{}")
                if seller_id == NO_PERIODS
                else message({"results": periods})
            )
        if path == "periods/key/new%2F2/reports":
            assert (
                payload == '{"group":"ML","document_type":"BILL","report_format":"CSV"}'
            )
            return message({"fileId": "f"})
        if path == "reports/f/status?document_type=BILL":
            final_status = {ENDLESS: "working", BROKEN: "error"}.get(seller_id, "ready")
            return message({"status": final_status if self.seconds >= 5 else "working"})
        assert path == "reports/f?document_type=BILL"
        return (
            message({"url": DOWNLOAD_URLS[seller_id]})
            if seller_id in DOWNLOAD_URLS
            else HttpResponse(200, b"a,b\n")
        )


def test_fetch_records_run_outcomes_and_saves_downloaded_reports(spark, given, out_dir):
    runs = [
        {"report_id": n, "seller_id": n, "started_at": at(0)}
        for n in range(DIRECT, UNSET + 1)
    ]
    runs[-1]["billing_group"] = " "
    fake_api = FakeBillingApi()
    store = Store(spark, out_dir)
    marketplace = Marketplace(
        "", ["/token"], send=fake_api.send, sleep=fake_api.sleep, clock=fake_api.clock
    )

    outcomes_df = fetch_and_save_reports(
        read_table(spark, given(report_runs=runs), "report_runs"), marketplace, store
    )
    assert dict(values(outcomes_df, "report_id", "outcome")) == {
        DIRECT: "saved",
        LINKED: "saved",
        ENDLESS: "timeout",
        BROKEN: "report_failed",
        NO_PERIODS: "periods_failed",
        LOCAL_LINK: "link_failed",
        UNSET: "bad_settings",
    }
    saved_files = values(store.read("report_manifest"), "extension", "path")
    contents = {
        extension: Path(out_dir, "report_files", path).read_bytes()
        for extension, path in saved_files
    }
    assert contents == {"csv": b"a,b\n", "xlsx": b"\xff\0"}
    steps = values(
        read_table(spark, out_dir, "report_responses").where(f"report_id = {DIRECT}"),
        "step",
    )
    assert steps == ["create", "download", "periods", "status", "status", "status"]
