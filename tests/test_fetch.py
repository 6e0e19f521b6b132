"""Test fetching from a mock marketplace API with fake tokens. No network port is opened."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlparse

import pytest
from salesflow.plans.runs import fetch
from salesflow.session import register_module_by_value
from salesflow.sources.marketplace import (
    TOKEN_KEY_VARIABLE,
    Marketplace,
    HttpResponse,
    http_send,
)
from salesflow.sources.tables import read_table
from tests.support import at, values, write_table

register_module_by_value(__name__)

ORDER_COUNTS = {1: 420, 2: 60, 3: 0}


def fake_marketplace_send(url, headers, payload):
    """Simulate the API: seller 2 overstates its total, seller 4 is blocked, and the first two orders lack items."""
    parsed_url = urlparse(url)
    params = dict(parse_qsl(parsed_url.query))
    if parsed_url.path == "/token":
        return HttpResponse(200, b'{"access_token":"new"}')
    if headers["Authorization"] != "Bearer new":
        return HttpResponse(401, b"{}")
    if parsed_url.path != "/orders/search":
        return (
            HttpResponse(200, b'{"order_items":[{"item_id":"late"}]}')
            if url[-1] == "0"
            else HttpResponse(404)
        )
    assert params["order.date_created.from"] == "2025-11-24T00:00:00.000-00:00"
    seller = int(params["seller"])
    offset = int(params["offset"])
    if seller == 4:
        return HttpResponse(403, b'{"blocked_by":"PolicyAgent","code":"PA_HELD"}')
    results = [
        {"id": seller * 1000 + n, "order_items": [{"item_id": "A"}] if n > 1 else None}
        for n in range(ORDER_COUNTS[seller])[offset : offset + int(params["limit"])]
    ]
    total = 10**15 if seller == 2 else ORDER_COUNTS[seller]
    return HttpResponse(
        200, json.dumps({"results": results, "paging": {"total": total}}).encode()
    )


def build_mock_marketplace(*responses, **settings):
    response_iter = iter(responses)
    calls = []
    delays = []

    def send(url, headers, payload):
        calls.append((url, headers.get("Authorization")))
        return next(response_iter)

    return Marketplace("", send=send, sleep=delays.append, **settings), calls, delays


def test_transient_failures_are_retried_with_exponential_backoff():
    marketplace, _, delays = build_mock_marketplace(
        HttpResponse(None),
        HttpResponse(429, b"", 7),
        HttpResponse(503),
        HttpResponse(500),
        retries=3,
    )
    assert [
        response.status for response in marketplace.attempts("/a", 1, {1: "t"})
    ] == [None, 429, 503, 500]
    assert delays == [0.8, 7, 3.2]


def test_rejected_token_is_refreshed_once_from_first_available_source():
    responses = [
        HttpResponse(401),
        HttpResponse(409, b"{}"),
        HttpResponse(200, b'{"access_token":"new"}'),
        HttpResponse(403),
    ]
    marketplace, calls, _ = build_mock_marketplace(
        *responses, token_urls=["/service", "/broker"]
    )
    assert [
        response.status for response in marketplace.attempts("/a", 1, {1: "old"})
    ] == [401, 403]
    assert calls == [
        ("/a", "Bearer old"),
        ("/service?seller_id=1", None),
        ("/broker?seller_id=1", None),
        ("/a", "Bearer new"),
    ]


def test_missing_token_skips_request_and_yields_empty_response():
    marketplace, calls, _ = build_mock_marketplace()
    assert (list(marketplace.attempts("/a", 1, {})), calls) == (
        [HttpResponse(None)],
        [],
    )


def test_http_and_network_errors_are_converted_to_responses(monkeypatch):
    def urlopen(request, timeout):
        assert "Authorization" in request.unredirected_hdrs
        if request.full_url.endswith("down"):
            raise urllib.error.URLError("no route")
        raise urllib.error.HTTPError(
            "", 429, "", {"Retry-After": "3"}, io.BytesIO("é".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_send(
        "https://api.example/busy", {"Authorization": "t"}
    ) == HttpResponse(429, "é".encode(), 3)
    assert http_send(
        "https://api.example/down", {"Authorization": "t"}
    ) == HttpResponse(None)


def test_payload_is_posted_as_json(monkeypatch):
    def urlopen(request, timeout):
        assert (request.get_method(), request.get_header("Content-type")) == (
            "POST",
            "application/json",
        )
        raise urllib.error.HTTPError(
            "", 422, "", {"Content-Type": "text/csv"}, io.BytesIO(request.data)
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_send("https://api.example/new", {}, "{}") == HttpResponse(
        422, b"{}", 0, "text/csv"
    )


def test_urls_and_token_key_are_validated_before_any_request(monkeypatch):
    monkeypatch.delenv(TOKEN_KEY_VARIABLE, raising=False)
    for api_url, token_urls in [
        ("file:///etc", ""),
        ("https://api.example", "https://tokens.example"),
    ]:
        with pytest.raises(ValueError):
            Marketplace.at(api_url, token_urls, connections=1)
    monkeypatch.setenv(TOKEN_KEY_VARIABLE, "made-up-key")
    assert "made-up-key" not in repr(
        Marketplace.at("https://api.example", "https://tokens.example", 1)
    )


def test_long_retry_after_is_respected():
    marketplace, _, delays = build_mock_marketplace(
        HttpResponse(429, retry_after=900), HttpResponse(200)
    )
    assert [
        response.status for response in marketplace.attempts("/a", 1, {1: "old"})
    ] == [429, 200]
    assert delays == [900]
