"""Wire-level tests for the HTTPS client, using a fake socket and a dummy host and API key."""

import io
from http.client import HTTPSConnection

import pytest
from pyspark import cloudpickle

from ledgerflow.delivery.receivers import (
    API_KEY_VARIABLE,
    Response,
    HttpsReceiver,
    ReceiverUnavailableError,
)


class FakeSocket:
    """Socket test double that records written bytes and returns a canned response."""

    def __init__(self, status: int = 200, body: str = '{"success":true}'):
        headers = f"Location: https://elsewhere.example\r\nContent-Length: {len(body.encode())}"
        self.reply = f"HTTP/1.1 {status} Status\r\n{headers}\r\n\r\n{body}".encode()
        self.written = b""
        self.opened = []
        self.closed = False

    def connect(self, host: str, port: int | None, timeout: float) -> HTTPSConnection:
        self.opened.append((host, port, timeout))
        connection = HTTPSConnection(host, port)
        connection.sock = self
        return connection

    def sendall(self, data: bytes) -> None:
        self.written += data

    def makefile(self, _mode: str) -> io.BytesIO:
        return io.BytesIO(self.reply)

    def close(self) -> None:
        self.closed = True


@pytest.fixture(autouse=True)
def api_key(monkeypatch):
    monkeypatch.setenv(API_KEY_VARIABLE, "made-up-key")


def test_post_sets_json_headers_api_key_and_timeout():
    sock = FakeSocket(201, '{"success":true,"note":"reçu"}')
    response = HttpsReceiver(
        "https://receiver.example:8443/api/", connect=sock.connect
    ).post("/sync/customers", '["é"]')

    head, body = sock.written.split(b"\r\n\r\n")
    request_line, *headers = head.decode().split("\r\n")
    assert (request_line, body) == (
        "POST /api/sync/customers HTTP/1.1",
        '["é"]'.encode(),
    )
    assert {
        "Content-Type: application/json",
        "Accept: application/json",
        "X-API-Key: made-up-key",
    } <= set(headers)
    assert sock.opened == [("receiver.example", 8443, 30)]
    assert response == Response(201, '{"success":true,"note":"reçu"}')


@pytest.mark.parametrize("status", [302, 500])
def test_redirect_or_error_response_is_returned_unchanged(status):
    sock = FakeSocket(status, "<html>")
    receiver = HttpsReceiver("https://receiver.example", connect=sock.connect)
    assert receiver.post("/sync/invoices", "[]") == (status, "<html>")
    assert len(sock.opened) == 1


def test_connection_is_reused_across_requests_and_closed_on_timeout(monkeypatch):
    sock = FakeSocket()
    receiver = HttpsReceiver("https://receiver.example", connect=sock.connect)
    assert [receiver.post("/sync/customers", "[]").status for _ in range(3)] == [
        200
    ] * 3
    assert (len(sock.opened), sock.closed) == (1, False)

    def raise_timeout(_data: bytes):
        raise TimeoutError

    monkeypatch.setattr(sock, "sendall", raise_timeout)
    with pytest.raises(TimeoutError):
        receiver.post("/sync/customers", "[]")
    assert sock.closed


def test_probe_calls_ping_endpoint():
    sock = FakeSocket()
    HttpsReceiver("https://receiver.example/api", connect=sock.connect).probe()
    assert sock.written.startswith(b"GET /api/ping ")


@pytest.mark.parametrize(
    ("status", "body"),
    [
        (200, '{"success":false}'),
        (200, "<html>"),
        (200, "{}"),
        (503, '{"success":true}'),
    ],
)
def test_probe_raises_on_unsuccessful_response(status, body):
    with pytest.raises(ReceiverUnavailableError):
        HttpsReceiver(
            "https://receiver.example", connect=FakeSocket(status, body).connect
        ).probe()


def test_missing_api_key_raises_before_connecting(monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE)
    sock = FakeSocket()
    with pytest.raises(ReceiverUnavailableError, match=API_KEY_VARIABLE):
        HttpsReceiver("https://receiver.example", connect=sock.connect).probe()
    assert sock.opened == []


def test_api_key_is_not_serialized_with_tasks():
    assert b"made-up-key" not in cloudpickle.dumps(
        HttpsReceiver("https://receiver.example")
    )


def test_plain_http_is_rejected():
    with pytest.raises(ValueError, match="https://"):
        HttpsReceiver("http://receiver.example")
