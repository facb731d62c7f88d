"""Tests for individual CRM client requests. All tokens, secrets and hosts are fake, and no sockets are opened."""

import json
import time
from base64 import b64decode
from types import SimpleNamespace
from urllib.parse import parse_qsl

import pytest
import requests

from dealflow.cli import main
from dealflow.crm.account import Account
from dealflow.crm.client import (
    Connection,
    CrmClient,
    CrmError,
    Request,
    Response,
    RetryPolicy,
)
from dealflow.crm.transport import HttpTransport

ACCOUNT = Account(
    "https://crm.example/",
    token_url="https://login.example/token",
    redirect_uri="https://shop.example/back",
    client_id="shop",
    client_secret="made-up-secret",
)


def make_scripted_connection(statuses, **options):
    """Return a connection stubbed to respond with `statuses` in order, and a list that records its requests."""
    received, status_iter = [], iter(statuses)

    def transport(request):
        received.append(request)
        return Response(next(status_iter), "")

    return (
        Connection(
            CrmClient(transport, lambda rejected: (rejected or "") + "t", **options)
        ),
        received,
    )


@pytest.fixture
def web(monkeypatch):
    """Mock HTTP requests. Queue responses or exceptions in `answers` and inspect recorded requests in `calls`."""
    http_mock = SimpleNamespace(answers=[], calls=[])

    def fake_request(session, method, url, **options):
        http_mock.calls.append(SimpleNamespace(method=method, url=url, **options))
        response = http_mock.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return SimpleNamespace(
            status_code=response[0],
            content=response[1].encode(),
            headers={"Retry-After": "7"},
        )

    monkeypatch.setattr(requests.Session, "request", fake_request)
    return http_mock


@pytest.mark.parametrize(
    ("statuses", "options", "last", "attempts"),
    [
        ([200], {}, 200, 1),
        ([401, 200], {}, 200, 2),
        ([401, 401, 200], {}, 401, 2),
        ([401, 200], {"renew_tokens": False}, 401, 1),
        ([429, 200], {}, 429, 1),
        ([500, 200], {"retry": RetryPolicy(3, first_wait=0)}, 500, 1),
        ([429, None, 401, 200], {"retry": RetryPolicy(3, first_wait=0)}, 200, 4),
        ([429, 429, 429, 200], {"retry": RetryPolicy(2, first_wait=0)}, 429, 3),
    ],
)
def test_retries_depend_on_status_and_client_options(statuses, options, last, attempts):
    connection, received = make_scripted_connection(statuses, **options)
    response, actual_attempts = connection.request("GET", "/deals")
    assert (response.status, actual_attempts, len(received)) == (
        last,
        attempts,
        attempts,
    )


def test_retry_changes_only_token_and_later_requests_reuse_it():
    connection, received = make_scripted_connection([401, 200, 200])
    connection.request("POST", "/deals", {"title": "a&b é"}, "{}", "key-1")
    connection.request("GET", "/deals")
    assert [request.headers["Authorization"] for request in received] == [
        "Bearer t",
        "Bearer tt",
        "Bearer tt",
    ]
    assert {(r.target, r.body, r.headers["Idempotency-Key"]) for r in received[:2]} == {
        ("/deals?title=a%26b+%C3%A9", "{}", "key-1")
    }


def test_redacts_token_in_error_response():
    client = CrmClient(
        lambda request: Response(403, request.headers["Authorization"]),
        lambda _: "made-up",
    )
    assert Connection(client).request("GET", "/deals")[0].body == "Bearer [token]"


def test_uses_capped_exponential_backoff_unless_retry_after_is_set():
    policy = RetryPolicy(9, first_wait=1, longest_wait=10)
    assert 2 <= policy.wait(2, Response(None)) <= 4
    assert 5 <= policy.wait(8, Response(None)) <= 10
    assert policy.wait(0, Response(429, retry_after=30)) == 30


def test_retries_count_toward_rate_limit():
    connection, _ = make_scripted_connection(
        [429] * 10 + [200], retry=RetryPolicy(10, first_wait=0), requests_per_second=100
    )
    start_time = time.monotonic()
    connection.request("GET", "/deals")
    assert time.monotonic() - start_time >= 0.1


def test_http_transport_handles_responses_and_timeouts(web):
    web.answers = [(429, "später"), requests.Timeout()]
    transport = HttpTransport("https://crm.example/", timeout=3)
    request = Request("POST", "/deals", {}, "é")
    assert [transport(request), transport(request)] == [
        Response(429, "später", 7.0),
        Response(None),
    ]
    call = web.calls[0]
    assert (call.url, call.data, call.timeout) == (
        "https://crm.example/deals",
        "é".encode(),
        3,
    )


def test_oauth_code_exchange_token_refresh_and_whoami(web, tmp_path, capsys):
    path = tmp_path / "account.json"
    ACCOUNT.save(str(path))
    web.answers = [
        (
            200,
            json.dumps(
                {"access_token": "made-up-1", "refresh_token": "made-up-refresh"}
            ),
        ),
        (200, json.dumps({"access_token": "made-up-2"})),
        (401, ""),
        (200, json.dumps({"access_token": "made-up-3"})),
        (200, "Ann Ash"),
    ]
    for command in (
        ["fetch-token", str(path), "made-up-code"],
        ["refresh-token", str(path)],
        ["whoami", str(path)],
    ):
        assert main(command) == 0

    exchange, refresh, expired, _, retry = web.calls
    assert (
        b64decode(exchange.headers["Authorization"].removeprefix("Basic "))
        == b"shop:made-up-secret"
    )
    assert dict(parse_qsl(exchange.data.decode())) == {
        "grant_type": "authorization_code",
        "code": "made-up-code",
        "redirect_uri": "https://shop.example/back",
    }
    assert refresh.data == b"grant_type=refresh_token&refresh_token=made-up-refresh"
    assert [call.headers["Authorization"] for call in (expired, retry)] == [
        "Bearer made-up-2",
        "Bearer made-up-3",
    ]
    assert capsys.readouterr().out == "Ann Ash\n"
    assert Account.load(str(path)).access_token == "made-up-3"
    assert path.stat().st_mode & 0o077 == 0


def test_secrets_are_excluded_from_reprs_and_errors(web):
    account = Account(
        "https://crm.example",
        client_secret="made-up",
        access_token="made-up",
        refresh_token="made-up",
    )
    web.answers = [(400, "made-up is not valid")]
    with pytest.raises(CrmError) as exc_info:
        account.with_new_tokens()
    request = Request("POST", "", {"Authorization": "made-up"}, "made-up")
    assert "made-up" not in repr(
        [account, account.client(), account.client().tokens, request, exc_info.value]
    )
