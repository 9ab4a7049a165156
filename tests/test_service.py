import json

import pytest
import requests

from planlens.sources import service as service_module
from planlens.sources.service import PlanSearchService
from tests.fake_service import API_KEY, ENDPOINT, make_fake_service, make_response


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(service_module.time, "sleep", sleep_durations.append)
    return sleep_durations


def send_scripted_request(*outcomes, **options) -> tuple[int | None, str | None]:
    """Send one request to a fake service that returns or raises each outcome in order."""
    outcome_iter = iter(outcomes)

    def handle_request(request, timeout):
        outcome = next(outcome_iter)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    with make_fake_service(handle_request, **options).connect() as send:
        return send("{}")


def test_sends_json_post_with_api_key_and_timeout():
    def echo(request, timeout):
        request_details = [
            request.method,
            request.url,
            request.headers["Content-Type"],
            timeout,
        ]
        return make_response(200, json.dumps([*request_details, request.body.decode()]))

    with make_fake_service(echo, timeout=7).connect() as send:
        status, text = send('{"state":"Ñ"}')
    url = f"{ENDPOINT}/plans/search?apikey=[redacted]"
    assert (status, json.loads(text)) == (
        200,
        ["POST", url, "application/json", 7, '{"state":"Ñ"}'],
    )


def test_transient_failures_are_retried_with_backoff_or_retry_after(pauses):
    outcomes = [
        requests.ConnectTimeout(),
        make_response(503, ""),
        make_response(429, "", Retry_After="9"),
        make_response(429, "", Retry_After="86400"),
        make_response(200, "{}"),
    ]
    assert send_scripted_request(*outcomes, retries=4) == (200, "{}")
    assert pauses == [1, 2, 9, 60]


def test_returns_last_failure_when_retries_are_exhausted(pauses):
    assert send_scripted_request(
        make_response(500, "a"), make_response(502, "b"), retries=1
    ) == (502, "b")
    assert send_scripted_request(requests.ConnectionError(API_KEY), retries=0) == (
        None,
        None,
    )


@pytest.mark.parametrize("status", [302, 400, 404])
def test_does_not_retry_permanent_failures_or_follow_redirects(status, pauses):
    assert send_scripted_request(
        make_response(status, "no", Location="https://elsewhere.invalid")
    ) == (status, "no")
    assert pauses == []


def test_api_key_is_redacted():
    assert API_KEY not in repr(PlanSearchService(ENDPOINT, API_KEY).transport())
    assert send_scripted_request(make_response(403, f"bad key {API_KEY}")) == (
        403,
        "bad key [redacted]",
    )


@pytest.mark.parametrize(
    "options",
    [
        {"endpoint": "plans.invalid"},
        {"api_key": ""},
        {"concurrency": 0},
        {"timeout": 0},
    ],
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        PlanSearchService(**{"endpoint": ENDPOINT, "api_key": API_KEY} | options)
