"""Executor-side API client that handles authentication, pagination and retries."""

import json
import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from itertools import islice
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit, urlunsplit
from urllib.request import getproxies, proxy_bypass

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The service's login endpoint, and the per-request timeout in seconds.
LOGIN_PATH = "/api/auth/login/"
REQUEST_TIMEOUT = 10

FETCHED_SCHEMA = pa.schema(
    {
        "listing_id": pa.int64(),
        "url": pa.string(),
        "sequence": pa.int64(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

_PAGES_PER_BATCH = 256
_MAX_REDIRECTS = 5
_REPLAY_TOKEN = "replayed-session"


@dataclass(frozen=True)
class Credentials:
    """API login credentials. They never appear in query plans, logs or stored rows."""

    email: str = field(repr=False)
    password: str = field(repr=False)

    @classmethod
    def from_environment(cls) -> "Credentials":
        """Read credentials from DUEBOOK_API_EMAIL and DUEBOOK_API_PASSWORD."""
        return cls(os.environ["DUEBOOK_API_EMAIL"], os.environ["DUEBOOK_API_PASSWORD"])


@dataclass(frozen=True)
class Request:
    """An HTTP request. During replay, `saved` and `attempt` determine the response."""

    method: str
    url: str
    headers: Mapping[str, str] = field(repr=False)
    body: str | None = field(default=None, repr=False)
    timeout: float = REQUEST_TIMEOUT
    saved: Sequence[Mapping] = field(default=(), repr=False)
    attempt: int = 1


class Response(NamedTuple):
    """An HTTP response. Both fields are None if no response arrived before the timeout."""

    http_status: int | None
    body: str | None


Send = Callable[[Request], Response]


class LoginError(RuntimeError):
    """Raised when the service does not return an access token."""


class HttpSender:
    """Sends a Spark task's requests to the live service over a single, lazily opened connection.

    Cross-origin links and redirects are rejected to avoid leaking the token.
    """

    def __init__(self, base_url: str):
        self._origin = urlsplit(base_url)
        self._connection: HTTPConnection | None = None

    def __call__(self, request: Request) -> Response:
        url = request.url
        for _ in range(_MAX_REDIRECTS + 1):
            if urlsplit(url)[:2] != self._origin[:2]:
                return Response(HTTPStatus.MISDIRECTED_REQUEST.value, None)
            try:
                status, location, body = self._exchange(request, url)
                if not (location and status // 100 == 3):
                    return Response(
                        status, body.decode() if status // 100 == 2 else None
                    )
            except (OSError, HTTPException, UnicodeError):
                self._disconnect()
                return Response(None, None)
            url = urljoin(url, location)
        return Response(status, None)

    def _exchange(self, request: Request, url: str) -> tuple[int, str | None, bytes]:
        is_reused_connection = self._connection is not None
        self._connection = self._connection or self._connect(request.timeout)
        target = urlunsplit(urlsplit(url)._replace(scheme="", netloc="", fragment=""))
        try:
            self._connection.request(
                request.method, target, request.body, dict(request.headers)
            )
            response = self._connection.getresponse()
        except ConnectionError:
            if not is_reused_connection:
                raise
            # The service may have closed an idle connection, so reconnect without counting a failed attempt.
            self._disconnect()
            return self._exchange(request, url)
        return response.status, response.getheader("Location"), response.read()

    def _connect(self, timeout: float) -> HTTPConnection:
        scheme, host = self._origin[:2]
        proxy = None if proxy_bypass(host) else getproxies().get(scheme)
        connection_class = HTTPSConnection if scheme == "https" else HTTPConnection
        connection = connection_class(
            urlsplit(proxy).netloc if proxy else host, timeout=timeout
        )
        if proxy:
            connection.set_tunnel(host)
        return connection

    def _disconnect(self) -> None:
        if self._connection:
            self._connection.close()
        self._connection = None


def send_to_replay(request: Request) -> Response:
    """Simulate the service from the request's saved responses, one per attempt. Further attempts repeat the last one."""
    if request.url.endswith(LOGIN_PATH) and request.method == "POST":
        payload = json.loads(request.body)
        if payload.get("email") and payload.get("password"):
            return Response(HTTPStatus.OK.value, json.dumps({"access": _REPLAY_TOKEN}))
    if request.headers.get("Authorization") != f"Bearer {_REPLAY_TOKEN}":
        return Response(HTTPStatus.UNAUTHORIZED.value, None)
    if not request.saved:
        return Response(HTTPStatus.NOT_FOUND.value, None)
    return Response(**request.saved[min(request.attempt, len(request.saved)) - 1])


@dataclass
class Client:
    """Fetches pages with a bearer token. Each Spark task logs in once, and again if the token expires."""

    send: Send
    base_url: str
    credentials: Credentials
    attempts: int
    backoff_seconds: float
    _token: str | None = field(default=None, repr=False)

    def fetch_batches(
        self, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a partition's requests and yield `FETCHED_SCHEMA` batches, buffering one batch of pages at a time."""
        fetched = (
            page
            for batch in requests
            for row in batch.to_pylist()
            for page in self._follow(**row)
        )
        while pages := list(islice(fetched, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(pages, FETCHED_SCHEMA)

    def _follow(
        self, listing_id: int, url: str, sequence: int, pages: int, saved=None
    ) -> Iterator[dict]:
        visited = set()
        while isinstance(url, str) and url not in visited and len(visited) < pages:
            response, page, attempts = self._get(url, saved or ())
            page_metadata = {
                "listing_id": listing_id,
                "url": url,
                "sequence": sequence + len(visited),
            }
            yield {**page_metadata, "attempts": attempts, **response._asdict()}
            visited.add(url)
            url = page.get("next") or None

    def _get(self, url: str, saved: Sequence[Mapping]) -> tuple[Response, dict, int]:
        for attempt in self._tries():
            self._token = self._token or self._log_in()
            headers = {"Authorization": f"Bearer {self._token}"}
            response = self.send(
                Request("GET", url, headers, saved=saved, attempt=attempt)
            )
            page = _parse_json_object(response)
            if isinstance(page.get("results"), list):
                return response, page, attempt
            if response.http_status == HTTPStatus.UNAUTHORIZED:
                self._token = None
            elif not _is_retryable(response):
                break
        return response, {}, attempt

    def _log_in(self) -> str:
        payload = json.dumps(
            {"email": self.credentials.email, "password": self.credentials.password}
        )
        for _ in self._tries():
            request = Request(
                "POST",
                self.base_url + LOGIN_PATH,
                {"Content-Type": "application/json"},
                payload,
            )
            response = self.send(request)
            if token := _parse_json_object(response).get("access"):
                return token
            if not _is_retryable(response):
                break
        raise LoginError(
            f"The login at {self.base_url} gave no access token (status {response.http_status})"
        )

    def _tries(self) -> Iterator[int]:
        yield 1
        for retry in range(self.attempts - 1):
            time.sleep(self.backoff_seconds * 2**retry)
            yield retry + 2


def _parse_json_object(response: Response) -> dict:
    if response.http_status != HTTPStatus.OK or response.body is None:
        return {}
    try:
        value = json.loads(response.body)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _is_retryable(failure: Response) -> bool:
    """Return whether a failure is retryable: a timeout, a truncated body, throttling or a server error."""
    status = failure.http_status
    return (
        status
        in (
            None,
            HTTPStatus.OK,
            HTTPStatus.REQUEST_TIMEOUT,
            HTTPStatus.TOO_MANY_REQUESTS,
        )
        or status >= 500
    )
