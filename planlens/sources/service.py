"""The HTTP client for a live plan search service."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote_plus

import requests

from planlens.sources.paging import ClientTransport, SendFn

# The search endpoint path and the query parameter used for the API key.
SEARCH_PATH = "/plans/search"
API_KEY_PARAMETER = "apikey"

TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class PlanSearchService:
    """Connection, concurrency and retry settings for the service. Durations are in seconds.

    Connection errors and transient statuses are retried with exponential backoff, or after the
    ``Retry-After`` delay. Use ``new_session`` to configure proxies or client certificates.
    """

    endpoint: str = field(repr=False)
    api_key: str = field(repr=False)
    concurrency: int = 4
    timeout: float = 30.0
    retries: int = 3
    first_pause: float = 1.0
    longest_pause: float = 60.0
    new_session: Callable[[], requests.Session] = requests.Session

    def __post_init__(self) -> None:
        if not self.endpoint.startswith(("https://", "http://")):
            raise ValueError("The endpoint must be an http or https URL")
        if not self.api_key:
            raise ValueError("The service needs a credential")
        if self.concurrency < 1 or self.retries < 0 or self.timeout <= 0:
            raise ValueError(
                "concurrency and timeout must be positive, retries at least 0"
            )

    def transport(self) -> ClientTransport:
        """Return a transport with at most ``concurrency`` requests in flight."""
        return ClientTransport(self.connect, self.concurrency)

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        """Yield a function that sends request bodies over a single keep-alive connection."""
        with self.new_session() as session:
            yield partial(self._send, session)

    def _send(
        self, session: requests.Session, payload: str
    ) -> tuple[int | None, str | None]:
        response = self._post(session, payload)
        for attempt in range(self.retries):
            if response is not None and response.status_code not in TRANSIENT_STATUSES:
                break
            time.sleep(self._pause(response, attempt))
            response = self._post(session, payload)
        if response is None:
            return None, None
        return response.status_code, self._redact(
            response.content.decode("utf-8", "replace")
        )

    def _post(
        self, session: requests.Session, payload: str
    ) -> requests.Response | None:
        try:
            return session.post(
                self.endpoint.rstrip("/") + SEARCH_PATH,
                params={API_KEY_PARAMETER: self.api_key},
                data=payload.encode(),
                headers={"Content-Type": "application/json"},
                timeout=self.timeout,
                allow_redirects=False,
            )
        except requests.RequestException:
            return None

    def _pause(self, response: requests.Response | None, attempt: int) -> float:
        retry_after = (
            "" if response is None else response.headers.get("Retry-After", "")
        )
        delay = (
            int(retry_after)
            if retry_after.isdecimal()
            else self.first_pause * 2**attempt
        )
        return min(delay, self.longest_pause)

    def _redact(self, body: str) -> str:
        """Redact the API key, since error pages often echo the URL and its query string."""
        for secret in (self.api_key, quote_plus(self.api_key)):
            body = body.replace(secret, "[redacted]")
        return body
