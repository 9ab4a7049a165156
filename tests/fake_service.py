"""In-process fake of the HTTP service that does not open a port."""

import io
import json
from collections.abc import Callable

import requests
from requests.adapters import BaseAdapter

from planlens.sources.service import PlanSearchService
from tests.builders import body, make_plan

# Dummy endpoint and API key, for tests only.
ENDPOINT = "https://plans.invalid/api"
API_KEY = "made/up+key"


def make_response(status: int, text: str, **headers: str) -> requests.Response:
    response = requests.Response()
    response.status_code, response.raw = status, io.BytesIO(text.encode())
    response.headers.update(
        {name.replace("_", "-"): value for name, value in headers.items()}
    )
    return response


def make_fake_service(
    handler: Callable[..., requests.Response], **options
) -> PlanSearchService:
    """Build a service that routes each request to ``handler(prepared_request, timeout=...)``."""

    class Adapter(BaseAdapter):
        def send(self, request, **send_options):
            response = handler(request, timeout=send_options["timeout"])
            response.request, response.url = request, request.url
            return response

        def close(self):
            pass

    def new_session() -> requests.Session:
        session = requests.Session()
        session.mount(ENDPOINT, Adapter())
        return session

    return PlanSearchService(ENDPOINT, API_KEY, new_session=new_session, **options)


def list_plans(request: requests.PreparedRequest, timeout: float) -> requests.Response:
    """Return a page of plans, using the ZIP code as the total. State XX returns a 404 echoing the URL."""
    payload = json.loads(request.body)
    if payload["place"]["state"] == "XX":
        return make_response(404, f"No such place: {request.url}")
    total = int(payload["place"]["zipcode"])
    positions = range(total)[payload["offset"] :][: payload["limit"]]
    return make_response(
        200,
        body([make_plan(f"{payload['year']}-{i}", 100 + i) for i in positions], total),
    )
