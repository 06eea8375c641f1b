"""Tests for the API client using scripted responses. All credentials and tokens are fake."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pytest

from duebook.sources import client
from duebook.sources.client import (
    Client,
    Credentials,
    HttpSender,
    LoginError,
    Request,
    Response,
)
from tests.builders import page

BASE_URL = "https://tasks.example"
CREDENTIALS = Credentials("ada@team.example", "made-up-password")


class ScriptedTransport:
    """Fake transport that issues a new token per login and returns the given responses in order for other requests."""

    def __init__(self, *responses: tuple):
        self.answers = iter(responses)
        self.requests: list[Request] = []

    def __call__(self, request: Request) -> Response:
        self.requests.append(request)
        if request.method == "POST":
            return Response(
                200,
                json.dumps(
                    {"access": f"token-{len(self.requests)}", "refresh": "unused"}
                ),
            )
        return Response(*next(self.answers))


def fetch(send, pages: int = 10) -> list[tuple]:
    request_batch = pa.RecordBatch.from_pylist(
        [{"listing_id": 1, "url": "a", "sequence": 1, "pages": pages}]
    )
    batches = Client(
        send, BASE_URL, CREDENTIALS, attempts=3, backoff_seconds=0
    ).fetch_batches(iter([request_batch]))
    return [
        (row["url"], row["attempts"], row["http_status"])
        for batch in batches
        for row in batch.to_pylist()
    ]


def test_logs_in_once_and_paginates_with_bearer_token():
    transport = ScriptedTransport((200, page(next_url="b")), (200, page(next_url="")))
    assert fetch(transport) == [("a", 1, 200), ("b", 1, 200)]
    login_request, *page_requests = transport.requests
    assert (login_request.url, json.loads(login_request.body)) == (
        f"{BASE_URL}/api/auth/login/",
        vars(CREDENTIALS),
    )
    assert [request.headers["Authorization"] for request in page_requests] == [
        "Bearer token-1"
    ] * 2
    assert {request.timeout for request in transport.requests} == {10}
    assert not any(
        secret in repr([CREDENTIALS, transport.requests])
        for secret in (CREDENTIALS.email, CREDENTIALS.password, "token-1")
    )


@pytest.mark.parametrize(
    "failure", [(None, None), (429, ""), (503, ""), (200, '{"results": ['), (200, "{}")]
)
def test_transient_failure_is_retried_up_to_max_attempts(failure):
    assert fetch(ScriptedTransport(failure, (200, page()))) == [("a", 2, 200)]
    assert fetch(ScriptedTransport(*[failure] * 3)) == [("a", 3, failure[0])]


def test_permanent_failure_is_not_retried():
    assert fetch(ScriptedTransport((404, ""))) == [("a", 1, 404)]


def test_expired_token_is_renewed():
    transport = ScriptedTransport((401, ""), (200, page()))
    assert fetch(transport) == [("a", 2, 200)]
    assert transport.requests[-1].headers["Authorization"] == "Bearer token-3"


def test_pagination_stops_at_cycle_or_page_limit():
    cyclic_responses = [(200, page(next_url="b")), (200, page(next_url="a"))]
    assert [url for url, *_ in fetch(ScriptedTransport(*cyclic_responses))] == [
        "a",
        "b",
    ]
    assert [
        url for url, *_ in fetch(ScriptedTransport(*cyclic_responses), pages=1)
    ] == ["a"]


def test_rejected_login_raises_without_leaking_credentials():
    with pytest.raises(LoginError, match="status 401") as exc_info:
        fetch(lambda request: Response(401, request.body))
    assert CREDENTIALS.password not in str(exc_info.value)


@pytest.fixture
def connections(monkeypatch) -> list:
    """Patch HTTPS connections with an offline fake that responds by request path, and return the list of opened ones."""
    opened_connections = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host = host
            self.timeout = timeout
            self.calls = []
            self.is_stale = False
            opened_connections.append(self)

        def request(self, method, target, body, headers):
            if self.is_stale:
                raise ConnectionResetError
            self.calls.append((target, headers["Authorization"]))

        def getresponse(self):
            target, _ = self.calls[-1]
            if target == "/slow":
                raise TimeoutError
            responses_by_path = {
                "/busy": (503, None),
                "/moved": (301, "/fine"),
                "/away": (302, "https://elsewhere.example/"),
            }
            status, location = responses_by_path.get(target, (200, None))
            return SimpleNamespace(
                status=status, getheader=lambda _: location, read="é".encode
            )

        def close(self):
            self.is_stale = True

    monkeypatch.setattr(client, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(client, "getproxies", dict)
    return opened_connections


def get(send: HttpSender, url: str) -> Response:
    return send(Request("GET", url, {"Authorization": "Bearer t"}))


def test_http_sender_reuses_connection_sets_timeout_and_enforces_same_origin(
    connections,
):
    send = HttpSender(BASE_URL)
    paths = ["/fine?page=2", "/busy", "/moved", "/away", "/slow"]
    urls = [
        *(BASE_URL + path for path in paths),
        "https://elsewhere.example/",
        "http://tasks.example/",
    ]
    responses = [get(send, url) for url in urls]
    assert responses == [
        (200, "é"),
        (503, None),
        (200, "é"),
        (421, None),
        (None, None),
        (421, None),
        (421, None),
    ]
    [connection] = connections
    assert (connection.host, connection.timeout) == ("tasks.example", 10)
    assert connection.calls == [
        (path, "Bearer t") for path in [*paths[:3], "/fine", *paths[3:]]
    ]


def test_reconnects_after_server_closes_connection(connections):
    send = HttpSender(BASE_URL)
    get(send, f"{BASE_URL}/fine")
    connections[0].is_stale = True
    assert (get(send, f"{BASE_URL}/fine"), len(connections)) == ((200, "é"), 2)
