"""Tests for syncing from a live listing and publishing the latest export. All names are synthetic."""

import json
from datetime import datetime, timezone
from unittest.mock import patch
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.types import TimestampType

from dealflow.crm.client import PageFormat, Response
from dealflow.crm.listing import list_all_deals
from dealflow.crm.paging import IncompleteListingError
from dealflow.crm.sandbox import accepting, sandbox_client
from dealflow.functions.json_values import make_converter
from dealflow.operators import skew
from dealflow.plans import live_sync
from dealflow.plans.live_sync import sync_with_listing
from dealflow.plans.loading import export_and_load
from dealflow.plans.syncing import plan_upserts
from dealflow.session import create_literal_df, settings
from dealflow.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.tables import LARGE_DATA_CONF

DEAL_SCHEMA = "order_id bigint, title string, status string, value bigint"
ADDED_AT = datetime(2025, 1, 1, 0, 0, 0, 123456, timezone.utc)
EXISTING_DEALS = [
    {
        "id": 1,
        "order_id": 1,
        "title": "Ash Ann",
        "status": "open",
        "value": 2,
        "added_at": ADDED_AT.isoformat(),
    },
    {"id": 2, "order_id": 1, "title": "Ash Ann", "status": "open", "value": 2},
    {"id": 3, "title": " Ёж "},
]


def make_live_client(crm, failing_cursor=None):
    """Return a fake CRM client whose listings reflect its writes. Pages overlap to mimic deals moving mid-listing."""

    def handle_request(request):
        if request.method != "GET":
            return accepting(request)
        deals_by_id = {deal["id"]: dict(deal) for deal in EXISTING_DEALS}
        for write in get_write_requests(crm):
            deal_id = (
                len(deals_by_id) + 1
                if write["method"] == "POST"
                else int(write["target"][-1])
            )
            deals_by_id.setdefault(deal_id, {"id": deal_id}).update(
                json.loads(write["body"])
            )
        offset = int(dict(parse_qsl(urlsplit(request.target).query)).get("cursor", 0))
        next_cursor = str(offset + 1) if offset + 2 < len(deals_by_id) else None
        page = {
            "data": list(deals_by_id.values())[offset : offset + 2],
            "paging": {"next": next_cursor},
        }
        return Response(500 if offset == failing_cursor else 200, json.dumps(page))

    return crm.client(handle_request, pages=PageFormat(cursor_path="paging.next"))


def get_write_requests(crm):
    return [request for request in crm.requests() if request["method"] != "GET"]


@pytest.fixture
def sync(spark, warehouse):
    deals_df = create_literal_df(
        spark,
        [(1, "Ash Ann", "won", 2), (2, "Ash Bo", "open", 2**40), (3, None, "won", 1)],
        DEAL_SCHEMA,
    )
    return lambda client: sync_with_listing(
        deals_df, spark.range(1).toDF("listing_id"), client, warehouse
    )


def test_sync_is_reflected_in_next_listing_and_is_idempotent(sync, crm):
    expected = [
        (1, 1, "Ash Ann", "won", 2, ADDED_AT, "updated"),
        (2, 1, "Ash Ann", "open", 2, None, "unchanged"),
        (3, None, " Ёж ", None, None, None, "unchanged"),
        (4, 2, "Ash Bo", "open", 2**40, None, "created"),
    ]
    assert_same_rows(sync(make_live_client(crm)), expected)
    assert_same_rows(
        sync(make_live_client(crm)), [(*deal[:-1], "unchanged") for deal in expected]
    )
    writes = sorted(
        (write["method"], json.loads(write["body"])["order_id"])
        for write in get_write_requests(crm)
    )
    assert writes == [("PATCH", 1), ("POST", 2)]


def test_incomplete_listing_raises_before_any_write(sync, crm):
    with pytest.raises(IncompleteListingError, match="status 500"):
        sync(make_live_client(crm, failing_cursor=1))
    assert not get_write_requests(crm)


def test_changes_are_not_materialized_before_outbox_write(sync, crm):
    with patch.object(live_sync, "materialize", wraps=materialize) as materialize_spy:
        sync(make_live_client(crm))
    assert [call.args[0].columns for call in materialize_spy.call_args_list] == [
        ["order_id", "title", "status", "value"]
    ]


def test_successful_sync_runs_no_emptiness_checks(spark, sync, crm):
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "first", autospec=True, side_effect=df_class.first
        ) as first_spy,
        patch.object(
            df_class, "isEmpty", autospec=True, side_effect=df_class.isEmpty
        ) as is_empty_spy,
    ):
        sync(make_live_client(crm))
    assert first_spy.call_args_list + is_empty_spy.call_args_list == []


def test_list_all_deals_handles_empty_listings_and_duplicates_but_requires_ids(
    spark, warehouse
):
    def fetch_deals(listing_ids, deals):
        listings_df = create_literal_df(
            spark, [(listing_id,) for listing_id in listing_ids], "listing_id bigint"
        )
        client = sandbox_client(
            lambda request: Response(200, json.dumps({"data": deals}))
        )
        return list_all_deals(
            listings_df, client, warehouse, "deal_id bigint, title string"
        )

    deals = [{"id": 1, "title": None}, {"id": 2, "title": ""}] * 2
    assert fetch_deals([], deals).isEmpty()
    assert fetch_deals([1], []).isEmpty()
    assert_same_rows(fetch_deals([1, 1, None], deals), [(1, None), (2, "")])
    with pytest.raises(IncompleteListingError, match="listing 7: a deal has no id"):
        fetch_deals([7], [*deals, {"title": "Ash Ann"}])


def test_interrupted_sync_resumes_from_outbox(sync, crm, warehouse):
    def fail_on_write(request):
        if request.method != "GET":
            raise RuntimeError("power cut")
        return Response(200, json.dumps({"data": EXISTING_DEALS}))

    with pytest.raises(Exception, match="power cut"):
        sync(sandbox_client(fail_on_write))
    sync(make_live_client(crm))
    assert len(get_write_requests(crm)) == 2
    assert len(warehouse.table("live_sync_outbox").versions()) == 1


@pytest.mark.parametrize("frequent_ids", [[], [9], [None]])
def test_deals_are_sampled_for_skew_only_if_an_order_id_is_frequent(
    spark, frequent_ids
):
    expected = [
        (1, "Ash Ann", "won", 2, "keep", 1),
        (2, "", "open", 0, "update", 3),
        (3, " Ёж ", "won", -1, "create", None),
        (4, None, "won", 1, "skip", None),
        *[
            (order_id, "Ash Bo", "won", 1, "skip", None)
            for order_id in [5, None] * 2 + frequent_ids * 100
        ],
    ]
    remote_deals = [
        (1, 1, "Ash Ann", "won", 2),
        (2, 1, "", "won", 2),
        (3, 2, None, "open", 0),
        (4, None, "Ash Bo", "won", 1),
    ]
    remote_df = create_literal_df(spark, remote_deals, f"deal_id bigint, {DEAL_SCHEMA}")
    deals_df = materialize(
        create_literal_df(spark, [row[:4] for row in expected], DEAL_SCHEMA)
    )
    with settings(spark, {**LARGE_DATA_CONF, skew.ROWS_PER_TASK_CONF: 80}):
        with patch.object(skew, "hot_keys", wraps=skew.hot_keys) as hot_keys_spy:
            plan_df = plan_upserts(deals_df, remote_df)
        assert_same_rows(plan_df, expected)
        assert plan_upserts(deals_df.limit(0), remote_df).isEmpty()
    assert (
        "_left_salt" in plan_df._jdf.queryExecution().optimizedPlan().toString()
    ) == bool(frequent_ids)
    sampled_files = {
        file
        for call in hot_keys_spy.call_args_list
        for file in call.args[0].inputFiles()
    }
    assert bool(sampled_files & set(deals_df.inputFiles())) == bool(frequent_ids)


def test_timestamp_converter_handles_utc_offsets_and_invalid_values():
    timestamps = [
        "2025-01-01T00:00:00.123456Z",
        "2025-01-01 00:00:00.123456",
        "2025-01-01T10:30:00.123456+10:30",
    ]
    assert (
        list(map(make_converter(TimestampType()), [*timestamps, "soon", 5, None]))
        == [ADDED_AT] * 3 + [None] * 3
    )


def test_export_and_load_sends_only_latest_export(spark, warehouse, crm):
    export_and_load(
        create_literal_df(spark, [(1, "Old", "won", 1)], DEAL_SCHEMA),
        crm.client(),
        warehouse,
    )
    deals = [
        ("\ufeffAsh", "won", 1),
        (' a,"b"\r\nc ', "open", 0),
        (None, None, None),
        (None, None, None),
    ]
    outcomes_df = export_and_load(
        create_literal_df(spark, [(1, *deal) for deal in deals], DEAL_SCHEMA),
        crm.client(),
        warehouse,
    )
    assert_same_rows(outcomes_df.select("title", "status", "value"), deals)
    assert_same_rows(outcomes_df.select("title", "status", "value"), crm.deals()[1:])


def test_interrupted_export_and_load_resumes_with_same_idempotency_keys(
    spark, warehouse, crm
):
    def fail_mid_load(request):
        if len(crm.requests()) == 3:
            raise RuntimeError("power cut")
        return accepting(request)

    deals_df = create_literal_df(
        spark, [(n, "Ash Ann", "won", n) for n in range(4)], DEAL_SCHEMA
    )
    with pytest.raises(Exception, match="power cut"):
        export_and_load(
            deals_df, crm.client(fail_mid_load, workers=1, wave_size=1), warehouse
        )
    assert (
        export_and_load(deals_df, crm.client(workers=1, wave_size=1), warehouse).count()
        == 4
    )
    assert (
        len({request["headers"]["Idempotency-Key"] for request in crm.requests()}) == 4
    )
