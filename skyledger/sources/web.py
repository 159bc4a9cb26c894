"""Fetch HTTP responses for a DataFrame of requests in parallel, with retries, pagination and rate limiting."""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes a URL and the originating request row, and returns the status code and response body.
Transport = Callable[[str, Mapping[str, Any]], tuple[int, str | None]]

# Status code recorded when no response is received.
NO_REPLY = 0

_ATTEMPT_COLUMNS = """
    hop INT, attempt INT, is_good BOOLEAN, fetched_at TIMESTAMP, http_status INT, body STRING,
    next_url STRING, link_refused BOOLEAN
"""
_RESPONSES_PER_BATCH = 256
_TIMEOUT_SECONDS = 60
# Busy-wait below this threshold, because time.sleep would take many times the requested duration.
_SHORTEST_SLEEP_SECONDS = 1e-4


def http_get(url: str, request: Mapping[str, Any]) -> tuple[int, str | None]:
    """Send a plain HTTP GET request. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class WebService:
    """An HTTP client for a single service.

    The ``requests_per_hour`` rate limit is split evenly across ``connections`` tasks. A request is attempted up to
    ``max_attempts`` times, with exponential backoff starting at ``retry_seconds``. Every failure is retried except
    404 and 410 responses.
    """

    transport: Transport = http_get
    connections: int = 8
    requests_per_hour: float | None = None
    max_attempts: int = 6
    retry_seconds: float = 5.0

    def fetch(
        self, requests: DataFrame, top_level: type, follow_next: bool = False
    ) -> DataFrame:
        """Fetch each row's ``url`` and return one row per attempt, including the request's other columns.

        An attempt ``is_good`` if its status is 200 and its body is a JSON value of type ``top_level``. With
        ``follow_next``, the ``next`` link of each successful response is also fetched, as ``hop`` 1, 2 and so on. The
        link is either resolved to ``next_url`` or flagged as ``link_refused``. Responses are materialized before they
        are returned, so downstream actions never resend a request.
        """
        schema = StructType([*requests.schema, *StructType.fromDDL(_ATTEMPT_COLUMNS)])
        arrow_schema = to_arrow_schema(schema)
        response_columns = ["url", *schema.names[len(requests.columns) :]]
        min_interval = (
            3600 * self.connections / self.requests_per_hour
            if self.requests_per_hour
            else 0.0
        )
        connection = RateLimitedConnection(
            self.transport,
            top_level,
            min_interval,
            self.max_attempts,
            self.retry_seconds,
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = enumerate(_iter_rows(batch))
                attempts = (
                    (i, attempt)
                    for i, request in rows
                    for attempt in connection.crawl(request, follow_next)
                )
                while chunk := list(islice(attempts, _RESPONSES_PER_BATCH)):
                    row_indices, responses = zip(*chunk)
                    # Copy the request columns within Arrow, so only the response columns need conversion from Python.
                    request_data = dict(
                        zip(
                            batch.schema.names,
                            batch.take(pa.array(row_indices, pa.int64())).columns,
                        )
                    )
                    response_data = {
                        name: [response[name] for response in responses]
                        for name in response_columns
                    }
                    yield pa.RecordBatch.from_pydict(
                        request_data | response_data, arrow_schema
                    )

        partitioned_requests = requests.repartition(
            self.connections
        ).sortWithinPartitions(*requests.columns)
        responses = partitioned_requests.mapInArrow(fetch_partition, schema)
        response_id = f"xxhash64({', '.join(requests.columns)}, attempt) AS response_id"
        # A URL may contain an API key, so persist it only when it is needed to identify the page.
        return materialize(
            responses.selectExpr(response_id, "*" if follow_next else "* EXCEPT (url)"),
            "responses",
        )


@dataclass
class RateLimitedConnection:
    """A per-task client that starts requests at least ``pause_seconds`` apart."""

    transport: Transport
    top_level: type
    pause_seconds: float
    max_attempts: int
    retry_seconds: float
    _ready_at: float = 0.0

    def crawl(
        self, request: Mapping[str, Any], follow_next: bool
    ) -> Iterator[dict[str, Any]]:
        """Yield every attempt for ``request``. Pagination stops when links end, fail, loop or point to another host."""
        url, visited = request["url"], set()
        while url is not None and url not in visited:
            next_url = None
            for attempt in range(self.max_attempts):
                status, body = self._get(
                    url,
                    request,
                    self.retry_seconds * 2 ** (attempt - 1) if attempt else 0.0,
                )
                document = self._parse(body) if status == HTTPStatus.OK else None
                link = (
                    document.get("next")
                    if follow_next and document is not None
                    else None
                )
                next_url = _resolve_same_host_link(url, link)
                yield {
                    **request,
                    "url": url,
                    "hop": len(visited),
                    "attempt": attempt,
                    "is_good": document is not None,
                    "fetched_at": datetime.now(timezone.utc),
                    "http_status": status,
                    "body": body,
                    "next_url": next_url,
                    "link_refused": link not in (None, "") and next_url is None,
                }
                if document is not None or status in (
                    HTTPStatus.NOT_FOUND,
                    HTTPStatus.GONE,
                ):
                    break
            visited.add(url)
            url = next_url

    def _get(
        self, url: str, request: Mapping[str, Any], backoff_seconds: float
    ) -> tuple[int, str | None]:
        wait_seconds = max(backoff_seconds, self._ready_at - time.monotonic())
        if backoff_seconds or wait_seconds > _SHORTEST_SLEEP_SECONDS:
            time.sleep(wait_seconds)
        else:
            while time.monotonic() < self._ready_at:
                pass
        self._ready_at = time.monotonic() + self.pause_seconds
        try:
            return self.transport(url, request)
        except (OSError, HTTPException):
            return NO_REPLY, None

    def _parse(self, body: str | None) -> Any:
        try:
            document = json.loads(
                body or "", parse_int=float, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError):
            return None
        return document if isinstance(document, self.top_level) else None


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    names = batch.schema.names
    return (
        dict(zip(names, row)) for row in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    Timestamps are slow to convert and often repeat across requests, so each distinct value is converted only once.
    """
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    encoded = column.dictionary_encode(null_encoding="encode")
    timestamps = encoded.dictionary.to_pylist()
    return [timestamps[i] for i in encoded.indices.to_numpy()]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _resolve_same_host_link(url: str, link: object) -> str | None:
    """Resolve ``link`` against ``url``. Responses are untrusted, so return None unless it is same-host HTTP(S)."""
    if not link or not isinstance(link, str):
        return None
    try:
        resolved_url = link if urlsplit(link).scheme else urljoin(url, link)
        target = urlsplit(resolved_url)
    except ValueError:
        return None
    return (
        resolved_url
        if target.scheme in ("http", "https") and target.netloc == urlsplit(url).netloc
        else None
    )
