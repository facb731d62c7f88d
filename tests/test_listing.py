"""Tests for reading deals from the CRM and writing them through the data source."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from dealflow.crm.client import PageFormat, Response
from dealflow.crm.datasource import read_deals, register_crm_source, write_deals
from dealflow.crm.listing import list_deals
from dealflow.crm.paging import SNAPSHOT_COLUMNS
from dealflow.crm.sandbox import accepting
from dealflow.plans.syncing import upsert_deals
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows

DEALS = [
    (n, [None, "Ёж 🌿", "a&b"][n % 3], ["won", "open", "Won"][n % 5 % 3], n * 10)
    for n in range(40)
]


def parameters(target):
    return dict(parse_qsl(urlsplit(target).query, keep_blank_values=True))


def make_page_response(deals, cursor=None):
    return Response(200, json.dumps({"data": deals, "next_cursor": cursor}))


class PagedDeals:
    """Serve even and odd IDs as listings 0 and 1, returning 401 (expired token) on every third request."""

    def __init__(self):
        self.requests = 0

    def __call__(self, request):
        self.requests += 1
        if self.requests % 3 == 0:
            return Response(401)
        query_params = parameters(request.target)
        offset, limit, listing_id = (
            int(query_params.pop(name, 0)) for name in ("cursor", "limit", "listing_id")
        )
        deals = [
            dict(zip(("id", "title", "status", "value"), deal, strict=True))
            for deal in DEALS[listing_id::2]
        ]
        deals = [
            deal
            for deal in deals
            if all(str(deal[name]) == value for name, value in query_params.items())
        ]
        return make_page_response(
            deals[offset : offset + limit],
            str(offset + limit) if offset + limit < len(deals) else None,
        )


def test_pushes_down_equality_filters_on_every_request_and_applies_residual_filters(
    spark, crm
):
    deals_df = read_deals(
        spark,
        crm.client(PagedDeals()),
        "status = 'won' AND value >= 100",
        [0, 1],
        page_size=2,
    )
    assert_same_rows(
        deals_df, [deal for deal in DEALS if deal[2] == "won" and deal[3] >= 100]
    )
    targets = [request["target"] for request in crm.requests()]
    assert {parameters(target)["status"] for target in targets} == {"won"}
    assert len(targets) > len(set(targets)) == 8


def test_filters_do_not_leak_between_queries(spark, crm):
    deals_df = read_deals(spark, crm.client(PagedDeals()), listings=[0, 1])
    assert_same_rows(
        deals_df.filter("title = 'a&b'"), [deal for deal in DEALS if deal[1] == "a&b"]
    )
    assert_same_rows(deals_df, DEALS)


def test_scan_raises_instead_of_returning_partial_results(spark, crm):
    def fail_on_second_page(request):
        return (
            Response(500)
            if "cursor" in request.target
            else make_page_response([{"id": 1}], "next")
        )

    with pytest.raises(Exception, match="status 500"):
        read_deals(spark, crm.client(fail_on_second_page)).collect()


def test_sink_attempts_all_rows_before_reporting_rejections(spark, warehouse, crm):
    deals = [("Ёж", "won", 1), ("Ёж", "won", 1), ("a", None, -1), ("b", "open", None)]
    deals_df = create_literal_df(
        spark, deals, "title string, status string, value int"
    ).coalesce(2)
    with pytest.raises(Exception, match="rejected 1 deals"):
        write_deals(deals_df, crm.client(), warehouse)
    assert sorted(crm.deals(), key=str) == sorted(deals, key=str)
    with pytest.raises(Exception, match="write_deals"):
        deals_df.write.format(register_crm_source(spark, crm.client())).mode(
            "append"
        ).save()


def test_sink_respects_rate_limit_across_many_partitions(spark, warehouse, crm):
    deals_df = spark.range(1, 81, numPartitions=16).selectExpr(
        "'a' AS title", "id AS value"
    )
    write_deals(deals_df, crm.client(workers=2, requests_per_second=40), warehouse)
    timestamps = [request["at"] for request in crm.requests()]
    assert len(timestamps) == 80
    assert (
        max(sum(start <= ts < start + 1 for ts in timestamps) for start in timestamps)
        <= 44
    )


def test_live_listing_with_custom_page_format_serves_as_upsert_snapshot(
    spark, warehouse, crm
):
    def handle_request(request):
        if request.method != "GET":
            return accepting(request)
        remote_deals = [
            {"id": 0, "order_id": 1, "title": "a", "status": "open", "value": 5}
        ]
        for logged_request in crm.requests():
            if logged_request["method"] == "POST":
                remote_deals.append(
                    {"id": len(remote_deals), **json.loads(logged_request["body"])}
                )
            elif logged_request["method"] == "PATCH":
                remote_deals[
                    int(logged_request["target"].rpartition("/")[2])
                ] |= json.loads(logged_request["body"])
        offset = int(parameters(request.target).get("cursor", 0))
        next_cursor = str(offset + 1) if offset + 1 < len(remote_deals) else None
        return Response(
            200,
            json.dumps(
                {
                    "result": {"deals": [remote_deals[offset]]},
                    "paging": {"next": next_cursor},
                }
            ),
        )

    client = crm.client(handle_request, pages=PageFormat("result.deals", "paging.next"))
    rows = [(1, "a", "won", 5), (2, "b", "open", 6)]
    deals_df = create_literal_df(
        spark, rows, "order_id bigint, title string, status string, value bigint"
    )
    for expected_actions in (["update", "create"], ["keep", "keep"]):
        plan_df = upsert_deals(
            deals_df,
            read_deals(spark, client, columns=SNAPSHOT_COLUMNS),
            client,
            warehouse,
        )
        assert_same_rows(
            plan_df.select("order_id", "action"),
            list(enumerate(expected_actions, start=1)),
        )
    assert sum(request["method"] != "GET" for request in crm.requests()) == 2


def test_failed_listings_are_marked_incomplete(spark, warehouse, crm):
    first_page = make_page_response([{"id": 1, "value": "5"}, "no deal"], "")
    second_pages = {
        1: [
            Response(401),
            Response(
                200,
                '{"data": [{"id": 9, "id": 1, "title": "a", "value": 5}], "next_cursor": 7}',
            ),
        ],
        2: [Response(401), Response(401)],
        3: [Response(200, '{"data": [')],
        4: [Response(200, '{"data": [NaN]}')],
        5: [first_page],
        6: [Response(None)],
    }

    def handle_request(request):
        query_params = parameters(request.target)
        if query_params["listing_id"] == "7":
            return make_page_response(None)
        return (
            second_pages[int(query_params["listing_id"])].pop(0)
            if "cursor" in query_params
            else first_page
        )

    listings_df = create_literal_df(
        spark, [(n,) for n in [1, *range(1, 8)]], "listing_id bigint"
    )
    result_df = list_deals(listings_df, crm.client(handle_request), warehouse)
    complete_rows = [(1, True, 1, 1, None, None, None), (1, True, 2, 1, "a", None, 5)]
    assert_same_rows(
        result_df,
        complete_rows + [(n, False, None, None, None, None, None) for n in range(2, 7)],
    )
    assert len(crm.requests()) == 15
