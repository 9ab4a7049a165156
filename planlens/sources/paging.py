"""Paginated API source that runs searches in parallel and fetches each one's pages in order.

A request's offset depends on the previous response, so each search is inherently sequential.
Spark distributes searches across tasks, and each task streams its responses instead of keeping
them all in memory.
"""

import json
import math
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planlens.codes import PAGE_SIZE
from planlens.schemas import INT, LONG, TABLE_SCHEMAS, TEXT, struct_of
from planlens.session import register_pickle_by_value

# Takes a request body and returns the HTTP status and body; both are None if there is no response.
SendFn = Callable[[str], tuple[int | None, str | None]]

# The raw_pages schema plus the state needed to resume a crawl and a progress message for
# monitoring.
LANDING_SCHEMA = StructType(
    [
        *TABLE_SCHEMAS["raw_pages"],
        *struct_of(attempt=INT, n_plans=LONG, stop_reason=TEXT, progress=TEXT),
    ]
)

# Initial cursor for a new search. ``attempt`` counts the requests for one offset across runs.
FIRST_REQUEST_DEFAULTS = {"page_no": 1, "page_offset": 0, "attempt": 1}

RESPONSES_PER_BATCH = 64


class Transport(Protocol):
    """Interface for sending requests. Handles the endpoint, credentials, timeouts and retries."""

    def distribute(self, requests: DataFrame) -> DataFrame:
        """Partition the requests across the tasks that will send them."""

    def serve(self, rows: Iterator[dict]) -> Iterator[tuple[dict, SendFn]]:
        """Pair each search's request with its send function. Runs on the executors."""

    def finish(self, responses: DataFrame) -> DataFrame:
        """Post-process the ``LANDING_SCHEMA`` rows produced by the tasks."""


@dataclass(frozen=True)
class ClientTransport:
    """Sends requests from ``concurrency`` tasks, opening one client per task.

    Each task has one request in flight at a time, so ``concurrency`` bounds the load on the
    service regardless of cluster size.
    """

    connect: Callable[[], AbstractContextManager[SendFn]]
    concurrency: int = 4

    def distribute(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.concurrency, "search_id")

    def serve(self, rows: Iterator[dict]) -> Iterator[tuple[dict, SendFn]]:
        with self.connect() as send:
            for row in rows:
                yield row, send

    def finish(self, responses: DataFrame) -> DataFrame:
        return responses


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    max_pages: int | None = None,
    max_seconds: float = math.inf,
) -> DataFrame:
    """Fetch the pages of each search and return one ``LANDING_SCHEMA`` row per request sent.

    ``requests`` requires ``search_id`` and ``request``, and may include the columns in
    ``FIRST_REQUEST_DEFAULTS`` to resume searches. The offset advances by the number of plans
    received, so short pages do not skip any. A search's last row has a ``stop_reason`` of ``error``
    (failed response), ``done`` (total reached) or ``empty`` (no plans returned). ``max_pages``
    pauses a search after that many requests. A task stops sending after ``max_seconds``, but
    always sends at least one request.

    Every action on the result resends the requests, so write it once and read it back.
    """
    register_pickle_by_value()
    default_cols = {
        name: F.lit(value)
        for name, value in FIRST_REQUEST_DEFAULTS.items()
        if name not in requests.columns
    }
    arrow_schema = to_arrow_schema(LANDING_SCHEMA)
    serve = transport.serve

    def send_requests(rows: Iterator[dict]) -> Iterator[dict]:
        deadline = time.monotonic() + max_seconds
        for search, send in serve(rows):
            for response in islice(paginate_search(search, send), max_pages):
                yield response
                if time.monotonic() >= deadline:
                    return

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        responses = send_requests(rows)
        while chunk := list(islice(responses, RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    distributed = transport.distribute(requests.withColumns(default_cols))
    return transport.finish(distributed.mapInArrow(fetch_partition, LANDING_SCHEMA))


def paginate_search(search: dict, send: SendFn) -> Iterator[dict]:
    """Yield the responses for one search, page by page, until a stop condition is met."""
    request = json.loads(search["request"])
    offset = search["page_offset"]
    attempt = search["attempt"]
    for page_no in count(search["page_no"]):
        try:
            status, body = send(
                json.dumps(request | {"offset": offset}, separators=(",", ":"))
            )
        except OSError:
            # Discard the error message: it may include the URL, which contains the credential.
            status = body = None
        n_plans, stop_reason, progress = _evaluate_response(status, body, offset)
        yield {
            "search_id": search["search_id"],
            "page_no": page_no,
            "page_offset": offset,
            "http_status": status,
            "body": body,
            "fetched_at": datetime.now(timezone.utc),
            "attempt": attempt,
            "n_plans": n_plans,
            "stop_reason": stop_reason,
            "progress": progress,
        }
        if stop_reason:
            return
        offset, attempt = offset + n_plans, 1


def _evaluate_response(
    status: int | None, body: str | None, offset: int
) -> tuple[int, str | None, str | None]:
    """Return a response's plan count, stop reason (if any) and progress message."""
    page = _parse_json_object(body) if status is not None and status < 400 else None
    if page is None or "error" in page:
        return 0, "error", None
    n_plans = len(page["plans"]) if type(page.get("plans")) is list else 0
    reported_total = page["total"] if type(page.get("total")) is int else 0
    n_collected = offset + n_plans
    progress = f"Page {offset // PAGE_SIZE + 1}: got {n_plans} ({n_collected}/{reported_total})"
    if n_collected >= reported_total:
        return n_plans, "done", progress
    return n_plans, None if n_plans else "empty", progress


def _parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None
