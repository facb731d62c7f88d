"""Test daily loads that authenticate using a token store. All tokens and names are synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from dealflow.crm.client import CrmError, Response
from dealflow.crm.sandbox import accepting
from dealflow.crm.token_store import TokenFile, TokenPair, load_token_provider
from dealflow.crm.tokens import OAuthApp
from dealflow.plans.loading import load_by_export_date
from dealflow.session import create_literal_df

INITIAL_TOKENS = TokenPair("access-0", "refresh-0")


@pytest.fixture
def store(tmp_path):
    token_file = TokenFile(str(tmp_path / "tokens.json"))
    token_file.save(INITIAL_TOKENS)
    return token_file


def make_export_lines(spark, days):
    rows = [(n, date(2025, 1, day), f"Ash Ann,won,{day}") for n, day in enumerate(days)]
    return create_literal_df(
        spark, rows, "line_id bigint, export_date date, line string"
    )


def expiring(request):
    """Reject the initial access token from day 2 onward, echoing it in the 401 response body."""
    if json.loads(request.body)["value"] > 1 and request.headers[
        "Authorization"
    ].endswith("-0"):
        return Response(401, request.headers["Authorization"])
    return accepting(request)


def make_client_factory(crm, store, token_endpoint):
    return lambda: replace(
        crm.client(expiring, wave_size=1),
        tokens=load_token_provider(OAuthApp(token_endpoint, "id", ""), store),
    )


def test_single_token_refresh_is_shared_by_workers_and_later_loads(
    spark, store, warehouse, crm
):
    refresh_requests = []

    def token_endpoint(request):
        refresh_requests.append(request.body)
        return Response(200, '{"access_token":"access-1","refresh_token":"refresh-1"}')

    days = [3, 2, 2, 2, 2, 1]
    outcomes = load_by_export_date(
        make_export_lines(spark, days),
        make_client_factory(crm, store, token_endpoint),
        warehouse,
    ).collect()
    assert [outcome.ok for outcome in outcomes] == [True] * len(days)
    assert {outcome.value for outcome in outcomes if outcome.attempts == 2} == {2}
    assert refresh_requests == ["grant_type=refresh_token&refresh_token=refresh-0"]
    assert crm.deals() == sorted(crm.deals())
    assert store.load() == TokenPair("access-1", "refresh-1", single_use=True)
    assert "access-" not in repr([outcomes, store.load()])
    assert Path(store.path).stat().st_mode & 0o777 == 0o600


def test_failed_refresh_preserves_stored_tokens_and_load_resumes_on_restart(
    spark, store, warehouse, crm
):
    with pytest.raises(CrmError):
        load_by_export_date(
            make_export_lines(spark, [1, 2, 3]),
            make_client_factory(crm, store, lambda request: Response(503)),
            warehouse,
        )
    assert store.load() == INITIAL_TOKENS
    lines_with_late_arrival = make_export_lines(spark, [1, 2, 3, 1])
    for _ in range(2):
        outcomes = load_by_export_date(lines_with_late_arrival, crm.client, warehouse)
        assert sorted(outcome.line_id for outcome in outcomes.collect()) == [0, 1, 2, 3]
        assert len(crm.requests()) == 5
    assert (
        len({request["headers"]["Idempotency-Key"] for request in crm.requests()}) == 4
    )
