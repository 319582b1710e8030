"""Receiver API clients. They run on the executors, where they need only the standard library."""

import json
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from http.client import HTTPException, HTTPSConnection
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY_VARIABLE = "LEDGERFLOW_API_KEY"
TIMEOUT_SECONDS = 30

# Receiver API routes and headers.
PING_ROUTE = "/ping"
SYNC_ROUTE = "/sync/{entity}"
JSON_HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}
API_KEY_HEADER = "X-API-Key"


class Response(NamedTuple):
    status: int
    body: str


class Receiver(Protocol):
    """Interface for delivery targets. Delivery is at-least-once, so a receiver must upsert rows by key."""

    def probe(self) -> None:
        """Raise `ReceiverUnavailableError` unless the receiver is ready."""

    def post(self, route: str, body: str) -> Response:
        """Send one JSON array. Raise if no response is received."""


class ReceiverUnavailableError(RuntimeError):
    """The receiver failed its readiness check."""


def api_key_from_environment() -> str:
    """Read the API key at the point of use to keep it out of query plans, event logs and serialised tasks."""
    key = os.environ.get(API_KEY_VARIABLE, "").strip()
    if not (key and key.isascii() and key.isprintable()):
        raise ReceiverUnavailableError(f"{API_KEY_VARIABLE} does not hold a usable key")
    return key


@dataclass(frozen=True)
class HttpsReceiver:
    """HTTPS client for the receiver. Redirects are not followed, so the API key cannot leak to another host."""

    base_url: str
    timeout_seconds: float = TIMEOUT_SECONDS
    api_key: Callable[[], str] = api_key_from_environment
    connect: Callable[..., HTTPSConnection] = HTTPSConnection

    def __post_init__(self):
        url = urlsplit(self.base_url)
        if url.scheme != "https" or not url.hostname:
            raise ValueError(
                "The receiver's address must start with https://, since requests carry a secret key"
            )

    def __getstate__(self) -> dict:
        """Exclude the cached connection from pickling so that each task opens its own."""
        return {
            name: value for name, value in vars(self).items() if name != "_connection"
        }

    def probe(self) -> None:
        try:
            response = self._request("GET", PING_ROUTE)
            self._connection.close()
            is_ready = (
                200 <= response.status < 300
                and json.loads(response.body)["success"] is True
            )
        except (OSError, HTTPException, ValueError, KeyError, TypeError) as error:
            raise ReceiverUnavailableError(
                f"{self.base_url} gave no usable answer: {error!r}"
            ) from error
        if not is_ready:
            raise ReceiverUnavailableError(
                f"{self.base_url} is not ready (status {response.status})"
            )

    def post(self, route: str, body: str) -> Response:
        return self._request("POST", route, body.encode())

    @cached_property
    def _connection(self) -> HTTPSConnection:
        """Persistent connection that is reused across requests and reconnects automatically after being closed."""
        url = urlsplit(self.base_url)
        return self.connect(url.hostname, url.port, timeout=self.timeout_seconds)

    def _request(self, method: str, route: str, body: bytes | None = None) -> Response:
        headers = {**JSON_HEADERS, API_KEY_HEADER: self.api_key()}
        try:
            self._connection.request(
                method, urlsplit(self.base_url).path.rstrip("/") + route, body, headers
            )
            response = self._connection.getresponse()
            return Response(
                response.status, response.read().decode("utf-8-sig", errors="replace")
            )
        except Exception:
            # Close the connection so that a late response is not matched to the next request.
            self._connection.close()
            raise


class MockReceiver:
    """In-process receiver that makes no network calls, for delivery dry runs on a temporary store.

    To cover each outcome, a key's last character determines its status: 0 is rejected, 1 is partially
    updated, 2 is omitted from the response, and anything else is created.
    """

    STATUS_BY_ENDING = {"0": "error", "1": "partially_updated", "2": None}

    def probe(self) -> None:
        """The mock is always ready."""

    def post(self, route: str, body: str) -> Response:
        keys = [row["sage_id"] for row in json.loads(body)]
        statuses = [self.STATUS_BY_ENDING.get(key[-1:], "created") for key in keys]
        processed = [
            {"sage_id": key, "status": status}
            for key, status in zip(keys, statuses, strict=True)
            if status
        ]
        data = {
            "imported": statuses.count("created"),
            "updated": 0,
            "processed": processed,
        }
        return Response(200, json.dumps({"success": True, "data": data}))
