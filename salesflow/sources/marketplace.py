"""Marketplace API client that runs on the executors, turning a DataFrame of requests into a response log."""

from __future__ import annotations

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.session import register_module_by_value

register_module_by_value(__name__)

# Statuses that trigger a retry (None means no response) or a token refresh.
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
AUTH_ERROR_STATUSES = (401, 403)
# The header that carries the token endpoints' API key, and the environment variable it is read from.
TOKEN_KEY_HEADER = "X-Internal-Key"
TOKEN_KEY_VARIABLE = "SALESFLOW_TOKEN_KEY"

TIMEOUT_SECONDS = 60

_RESPONSE_SCHEMA = """
    fetched_at TIMESTAMP_NTZ, http_status INT, content_type STRING, body STRING,
    file_bytes BINARY, is_last_attempt BOOLEAN"""
_RESPONSES_PER_BATCH = 50


class HttpResponse(NamedTuple):
    """The result of a single request attempt."""

    status: int | None
    content: bytes | None = None
    retry_after: int = 0
    content_type: str | None = None

    @property
    def text(self) -> str | None:
        """The response body decoded as text."""
        return None if self.content is None else self.content.decode(errors="replace")


def http_send(
    url: str, headers: Mapping[str, str], payload: str | None = None
) -> HttpResponse:
    """Send a GET, or POST a JSON payload. ``headers`` hold secrets, so they aren't forwarded on redirects."""
    try:
        request = urllib.request.Request(
            url, headers={"Accept": "application/json, */*"}
        )
        if payload is not None:
            request.data = payload.encode()
            request.add_header("Content-Type", "application/json")
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            retry_after = response.headers.get("Retry-After", "").strip()
            retry_seconds = int(retry_after) if retry_after.isdecimal() else 0
            content_type = response.headers.get("Content-Type")
            return HttpResponse(
                response.status, response.read(), retry_seconds, content_type
            )
    except (OSError, ValueError, http.client.HTTPException):
        return HttpResponse(None)


@dataclass(frozen=True)
class Marketplace:
    """Marketplace API client with its endpoints, concurrency limit and retry policy.

    Each of ``token_urls`` is queried in order, with ``?seller_id=``, until one returns a token.
    """

    api_url: str
    token_urls: Sequence[str] = ()
    token_headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    retries: int = 5
    backoff_seconds: float = 0.8
    send: Callable[[str, Mapping[str, str], str | None], HttpResponse] = http_send
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time

    @classmethod
    def at(cls, api_url: str, token_urls: str, connections: int) -> Marketplace:
        """Build a client from job options. ``token_urls`` is comma-separated; the key comes from the environment."""
        token_endpoints = [url for url in token_urls.split(",") if url]
        for url in (api_url, *token_endpoints):
            if not _is_absolute_url(url):
                raise ValueError(f"not an http or https address: {url!r}")
        if token_endpoints and not os.environ.get(TOKEN_KEY_VARIABLE):
            raise ValueError(
                f"set {TOKEN_KEY_VARIABLE} to the key of the token sources"
            )
        headers = (
            {TOKEN_KEY_HEADER: os.environ[TOKEN_KEY_VARIABLE]}
            if token_endpoints
            else {}
        )
        return cls(api_url.rstrip("/"), token_endpoints, headers, connections)

    def fetch(self, requests: DataFrame, include_files: bool = False) -> DataFrame:
        """Request each row's ``path`` as its ``seller_id``, with an optional ``token`` and JSON ``payload``.

        Returns one row per attempt, with the remaining request columns and the response columns.
        ``include_files`` also keeps the raw response bytes. Requests are resent whenever the result
        is recomputed or a task is retried, so write the result out immediately.
        """
        passthrough_schema = requests.drop("path", "token", "payload").schema
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        partitioned_df = requests.repartition(self.connections, "seller_id", "path")
        fetch_partition = partial(
            self._fetch_batches, to_arrow_schema(schema), include_files
        )
        return partitioned_df.sortWithinPartitions("seller_id").mapInArrow(
            fetch_partition, schema
        )

    def attempts(
        self,
        path: str,
        seller_id: int,
        token_cache: dict[int, str | None],
        payload: str | None = None,
    ) -> Iterator[HttpResponse]:
        """Yield the response to each attempt of a request, storing refreshed tokens in ``token_cache``.

        A ``path`` that is an absolute URL is treated as external and requested without a token.
        """
        if _is_absolute_url(path):
            yield from self._until_answered(path, {})
            return
        can_refresh = bool(token_cache.get(seller_id))
        token_cache[seller_id] = token_cache.get(seller_id) or self._new_token(
            seller_id
        )
        if not token_cache[seller_id]:
            yield HttpResponse(None)
        while token_cache[seller_id]:
            headers = {"Authorization": f"Bearer {token_cache[seller_id]}"}
            for response in self._until_answered(self.api_url + path, headers, payload):
                yield response
            if response.status not in AUTH_ERROR_STATUSES or not can_refresh:
                return
            token_cache[seller_id], can_refresh = self._new_token(seller_id), False

    def _until_answered(
        self, url: str, headers: Mapping[str, str], payload: str | None = None
    ) -> Iterator[HttpResponse]:
        for attempt in range(self.retries + 1):
            response = self.send(url, headers, payload)
            yield response
            if response.status not in RETRYABLE_STATUSES or attempt == self.retries:
                return
            self.sleep(max(response.retry_after, self.backoff_seconds * 2**attempt))

    def _new_token(self, seller_id: int) -> str | None:
        for url in self.token_urls:
            *_, response = self._until_answered(
                f"{url}?seller_id={seller_id}", self.token_headers
            )
            if token := _parse_access_token(response):
                return token
        return None

    def _fetch_batches(
        self, schema: pa.Schema, include_files: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for rows in batched(
            self._responses(requests, include_files), _RESPONSES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _responses(
        self, requests: Iterator[dict], include_files: bool
    ) -> Iterator[dict]:
        token_cache = {}
        for request in requests:
            seller_id = request["seller_id"]
            token_cache = {
                seller_id: token_cache.get(seller_id) or request.get("token")
            }
            responses = self.attempts(
                request["path"], seller_id, token_cache, request.get("payload")
            )
            rows = [
                request | self._logged(response, include_files)
                for response in responses
            ]
            rows[-1]["is_last_attempt"] = True
            yield from rows

    def _logged(self, response: HttpResponse, include_files: bool) -> dict:
        is_file = (
            include_files and response.status is not None and response.status < 400
        )
        has_text_body = not is_file or "json" in (response.content_type or "").lower()
        return {
            "fetched_at": datetime.fromtimestamp(self.clock(), UTC).replace(
                tzinfo=None
            ),
            "http_status": response.status,
            "content_type": response.content_type,
            "body": response.text if has_text_body else None,
            "file_bytes": response.content if is_file else None,
            "is_last_attempt": False,
        }


def _is_absolute_url(url: str) -> bool:
    return url.startswith(("http://", "https://"))


def _parse_access_token(response: HttpResponse) -> str | None:
    try:
        return (
            json.loads(response.text)["access_token"]
            if response.status == 200
            else None
        )
    except (ValueError, TypeError, KeyError):
        return None
