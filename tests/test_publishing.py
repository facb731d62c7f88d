"""Test the requests the CRM receives when deals are published. Names and malformed lines are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.crm.client import Response, RetryPolicy
from dealflow.crm.delivery import Delivery
from dealflow.crm.sandbox import accepting, validating
from dealflow.plans.loading import load_files, load_fail_fast, resume_load
from dealflow.plans.reconciliation import flag_remote_matches
from dealflow.plans.syncing import publish_missing, publish_valid, upsert_deals
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows

DEAL_SCHEMA = "order_id bigint, title string, status string, value bigint"
REMOTE_SCHEMA = (
    "deal_id bigint, order_id bigint, title string, status string, value int"
)


def make_deals_with_values(spark, count):
    return spark.range(1, count + 1).selectExpr(
        "'Ash Ann' AS title", "'won' AS status", "id AS value"
    )


def test_file_load_sends_each_deal_once_across_multiple_actions(
    warehouse, crm, tmp_path
):
    file = tmp_path / "deals.csv"
    file.write_text(
        'title,status,value\nAsh Ann,won,31\n\n"open,won,1\nAsh Ann,won,31\n,open,\n"Cole, Cy",won,0\n'
    )
    outcomes = load_files(str(file), crm.client(), warehouse)
    outcomes.orderBy("value").collect()
    sent = [
        ("Ash Ann", "won", 31),
        ("Ash Ann", "won", 31),
        (None, "open", None),
        ("Cole, Cy", "won", 0),
    ]
    responses = [(200, True), (200, True), (400, False), (201, False)]
    assert_same_rows(
        outcomes.drop("file_name", "response"),
        [a + b for a, b in zip(sent, responses, strict=True)],
    )
    assert Counter(crm.deals()) == Counter(sent)
    quarantined = warehouse.table("load_quarantine").read().select("line")
    assert_same_rows(quarantined, [("title,status,value",), ('"open,won,1',)])

    load_files(str(file), crm.client(), warehouse)
    headers = [request["headers"] for request in crm.requests()]
    assert len({header["Idempotency-Key"] for header in headers}) == 8
    stored = str(
        [
            warehouse.table(name).read().collect()
            for name in ("load_outbox", "load_outcomes")
        ]
    )
    assert not any(
        header["Authorization"].removeprefix("Bearer ") in stored for header in headers
    )


def test_interrupted_delivery_replays_one_wave_with_same_idempotency_keys(
    spark, warehouse, crm
):
    def failing_handler(request):
        if json.loads(request.body)["value"] == 25:
            raise RuntimeError("power cut")
        return validating(request)

    def send(handler):
        client = crm.client(handler, workers=1, wave_size=10)
        return Delivery(warehouse, "test", client).send(
            make_deals_with_values(spark, 45).coalesce(1), label="monday"
        )

    with pytest.raises(Exception, match="power cut"):
        send(failing_handler)
    assert_same_rows(
        send(validating).select("value", "ok"), [(n, True) for n in range(1, 46)]
    )
    assert send(validating).count() == 45
    assert [value for *_, value in crm.deals()] == [*range(1, 26), *range(21, 46)]
    assert (
        len({(r["headers"]["Idempotency-Key"], r["body"]) for r in crm.requests()})
        == 45
    )


def test_resumed_load_does_not_duplicate_quarantined_lines(warehouse, crm, tmp_path):
    def failing_handler(request):
        raise RuntimeError("power cut")

    file = tmp_path / "deals.csv"
    file.write_text("Ash Ann,won,31\nonly,two\n")
    with pytest.raises(Exception, match="power cut"):
        load_files(str(file), crm.client(failing_handler), warehouse)
    assert load_files(str(file), crm.client(), warehouse).count() == 1
    assert_same_rows(
        warehouse.table("load_quarantine").read().select("line"), [("only,two",)]
    )


def test_invalid_input_fails_before_any_request_is_sent(spark, warehouse, crm):
    deals = make_deals_with_values(spark, 50).withColumn(
        "value", F.when(F.col("value") < 50, 1).otherwise(F.raise_error("bad row"))
    )
    with pytest.raises(Exception, match="bad row"):
        Delivery(warehouse, "test", crm.client()).send(deals)
    assert crm.requests() == []


def test_token_refresh_can_be_disabled(spark, warehouse, crm):
    def expired_token_handler(request):
        return (
            Response(401)
            if json.loads(request.body)["value"] == 7
            else validating(request)
        )

    outcomes = Delivery(
        warehouse, "test", crm.client(expired_token_handler, renew_tokens=False)
    ).send(make_deals_with_values(spark, 7))
    assert_same_rows(
        outcomes.filter("NOT ok").select("value", "http_status", "attempts"),
        [(7, 401, 1)],
    )
    assert len(crm.requests()) == 7


def test_workers_share_rate_limit_and_retry_transient_errors(spark, warehouse, crm):
    transient_errors = {
        29: Response(429, retry_after=0.001),
        129: Response(429),
        99: Response(None),
        199: Response(None),
    }

    def flaky_handler(request):
        return transient_errors.pop(
            json.loads(request.body)["value"], None
        ) or validating(request)

    client = crm.client(
        flaky_handler,
        workers=4,
        requests_per_second=100,
        retry=RetryPolicy(2, first_wait=0.001),
    )
    outcomes = Delivery(warehouse, "test", client).send(
        make_deals_with_values(spark, 200)
    )
    assert_same_rows(
        outcomes.groupBy("attempts", "ok").count(), [(1, True, 196), (2, True, 4)]
    )
    timestamps = [request["at"] for request in crm.requests()]
    assert (
        max(sum(start <= ts < start + 1 for ts in timestamps) for start in timestamps)
        <= 100 + 2 * client.workers
    )


def test_fail_fast_load_preserves_order_across_waves_and_stops_at_malformed_line(
    spark, warehouse, crm, as_if_large
):
    lines = [
        (n, "ab"[n % 2], "broken" if n == 21 else f"{'ab'[n % 2]},won,{n}")
        for n in range(60, 0, -1)
    ]
    lines_df = create_literal_df(
        spark, lines, "line_id bigint, file_name string, line string"
    )
    states = load_fail_fast(lines_df, crm.client(wave_size=12), warehouse)
    for name, expected in {"a": range(2, 61, 2), "b": range(1, 21, 2)}.items():
        assert [value for title, _, value in crm.deals() if title == name] == list(
            expected
        )
        sent = states.filter(F.col("file_name") == name).dropna()
        assert_same_rows(
            sent.select("send_no", "line_id"), list(enumerate(expected, start=1))
        )


def test_repeated_resume_sends_only_unloaded_lines(spark, warehouse, crm):
    lines = create_literal_df(
        spark,
        [(1, "a,won,1"), (2, "a,won,2"), (3, "a,won,-3")],
        "line_id bigint, line string",
    )
    log = create_literal_df(
        spark,
        [(1, 1, 200), (2, 1, 500), (3, 2, 201)],
        "request_id int, line_id long, http_status int",
    )
    for _ in range(2):
        resume_load(lines, log, crm.client(), warehouse)
    assert sorted(value for *_, value in crm.deals()) == [-3, -3, 2]


def test_invalid_deals_are_quarantined_and_not_sent(spark, warehouse, crm):
    rows = [
        (1, "a", "won", 5, 1, True),
        (2, None, "won", None, 9, False),
        *[(3, "b", "won", 5, 1, True)] * 2,
    ]
    deals = create_literal_df(
        spark, rows, f"{DEAL_SCHEMA}, customer_id bigint, known_customer boolean"
    )
    publish_valid(deals, crm.client(), warehouse)
    assert crm.deals() == [("a", "won", 5)]
    assert_same_rows(
        warehouse.table("deal_quarantine").read().select("order_id", "reasons"),
        [
            (2, "unknown_customer,no_title,no_value"),
            (3, "repeated_order_id"),
            (3, "repeated_order_id"),
        ],
    )


@pytest.mark.parametrize(
    "answer", [accepting, lambda request: Response(201, "an answer without an id")]
)
def test_missing_copies_are_created_once(spark, warehouse, crm, answer):
    deals = create_literal_df(
        spark,
        [(1, "a", "won", 5)] * 3 + [(2, None, None, None), (3, "b", "won", 1)],
        DEAL_SCHEMA,
    )
    remote_rows = [
        (1, None, "a", "won", 5),
        (2, None, "b", "won", 1),
        (3, None, "b", "won", 1),
    ]
    snapshot = create_literal_df(spark, remote_rows, REMOTE_SCHEMA)
    publish_missing(deals, snapshot, crm.client(answer), warehouse)
    assert publish_missing(deals, snapshot, crm.client(answer), warehouse).isEmpty()
    assert Counter(crm.deals()) == {("a", "won", 5): 2, (None, None, None): 1}
    assert {request["method"] for request in crm.requests()} == {"POST"}


def test_interrupted_publish_completes_before_next_is_planned(spark, warehouse, crm):
    def failing_handler(request):
        if len(crm.requests()) == 4:
            raise RuntimeError("power cut")
        return accepting(request)

    deals = create_literal_df(spark, [(1, "a", "won", 5)] * 6, DEAL_SCHEMA)
    snapshot = create_literal_df(spark, [], REMOTE_SCHEMA)
    with pytest.raises(Exception, match="power cut"):
        publish_missing(
            deals,
            snapshot,
            crm.client(failing_handler, workers=1, wave_size=2),
            warehouse,
        )
    assert publish_missing(deals, snapshot, crm.client(accepting), warehouse).isEmpty()
    assert (
        len({request["headers"]["Idempotency-Key"] for request in crm.requests()}) == 6
    )


def test_upsert_sends_changes_once_and_uses_newer_snapshot(spark, warehouse, crm):
    local_rows = [
        (1, "a", "won", 5),
        (2, "b", "won", 6),
        (3, "c", "open", 7),
        (4, None, "open", 8),
    ]
    remote_rows = [
        (11, 1, "a", "won", 5),
        (12, 2, "b", "open", None),
        (13, 2, "b", "won", 6),
    ]

    def run_upsert(snapshot_rows):
        deals = create_literal_df(spark, local_rows, DEAL_SCHEMA)
        snapshot = create_literal_df(spark, snapshot_rows, REMOTE_SCHEMA)
        plan = upsert_deals(deals, snapshot, crm.client(accepting), warehouse)
        return [deal.action for deal in plan.orderBy("order_id").collect()]

    assert run_upsert(remote_rows) == ["keep", "update", "create", "skip"]
    assert run_upsert(remote_rows) == ["keep", "keep", "keep", "skip"]
    assert sorted(
        (request["method"], request["target"], request["body"])
        for request in crm.requests()
    ) == [
        (
            "PATCH",
            "/api/v2/deals/12",
            '{"order_id":2,"title":"b","status":"won","value":6}',
        ),
        (
            "POST",
            "/api/v2/deals",
            '{"order_id":3,"title":"c","status":"open","value":7}',
        ),
    ]
    manually_edited_rows = [
        (11, 1, "a", "won", 5),
        (12, 2, "b", "won", 6),
        (14, 3, "c", "lost", 7),
    ]
    assert run_upsert(manually_edited_rows) == ["keep", "keep", "update", "skip"]


def test_remote_match_columns_are_configurable(spark):
    deals = create_literal_df(
        spark,
        [(1, "a", "won", 5), (2, None, "won", 5), (3, "A", "won", 5)],
        DEAL_SCHEMA,
    )
    remote_rows = [
        (1, 9, "a", "open", 1),
        (2, 9, "a", "won", 2),
        (3, 9, None, "won", 3),
    ]
    snapshot = create_literal_df(spark, remote_rows, REMOTE_SCHEMA)
    match_flags = flag_remote_matches(deals, snapshot, ["title"]).select(
        "order_id", "found"
    )
    assert_same_rows(match_flags, [(1, True), (2, True), (3, False)])
