"""Tests for deleting duplicate deals from the CRM. All names are synthetic."""

from datetime import timedelta

import pytest

from dealflow.crm.client import DEALS_PATH, Response
from dealflow.crm.sandbox import accepting
from dealflow.plans.cleanup import delete_duplicate_deals
from dealflow.plans.syncing import upsert_deals
from dealflow.session import create_literal_df
from dealflow.sources.inputs import SCHEMAS
from tests.comparing import assert_same_rows
from tests.tables import MIDNIGHT


@pytest.fixture
def snapshot(spark):
    deals = [
        *((deal_id, 1, "Ash Ann", "won", 2, MIDNIGHT) for deal_id in (1, 2, 3)),
        (4, 1, "Ash Ann", "won", 2, MIDNIGHT - timedelta(days=1)),
        (5, 1, "Ash Ann", "lost", 2, MIDNIGHT),
        *((deal_id, None, "Ash Ann", "won", 2, MIDNIGHT) for deal_id in (6, 7)),
        (8, 2, "Ash Ann", "won", 2, MIDNIGHT),
    ]
    return create_literal_df(spark, deals, SCHEMAS["crm_deals"])


def get_deleted_ids(crm):
    targets = (
        request["target"] for request in crm.requests() if request["method"] == "DELETE"
    )
    return sorted(int(target.removeprefix(f"{DEALS_PATH}/")) for target in targets)


def test_deletes_only_exact_duplicates_and_retries_only_failed_deletes(
    snapshot, warehouse, crm
):
    def handle_request(request):
        return Response({"1": 204, "2": 404, "3": 500}[request.target[-1]], "")

    plan_df = delete_duplicate_deals(snapshot, crm.client(handle_request), warehouse)
    expected = [(1, 4, "delete"), (2, 4, "delete"), (3, 4, "delete"), (5, 4, "review")]
    assert_same_rows(plan_df.select("deal_id", "kept_deal_id", "action"), expected)
    assert get_deleted_ids(crm) == [1, 2, 3]
    delete_duplicate_deals(snapshot, crm.client(), warehouse)
    assert get_deleted_ids(crm) == [1, 2, 3, 3]
    delete_duplicate_deals(snapshot, crm.client(), warehouse, also_differing=True)
    assert get_deleted_ids(crm) == [1, 2, 3, 3, 5]
    assert {request["body"] for request in crm.requests()} == {None}


def test_duplicate_updated_after_snapshot_is_not_deleted(
    spark, snapshot, warehouse, crm
):
    deals_df = create_literal_df(
        spark,
        [(1, "Ash Ann", "won", 9)],
        "order_id bigint, title string, status string, value int",
    )
    upsert_deals(deals_df, snapshot, crm.client(accepting), warehouse)
    delete_duplicate_deals(snapshot, crm.client(), warehouse)
    assert get_deleted_ids(crm) == [2, 3]


def test_interrupted_cleanup_resumes_with_same_idempotency_keys(
    snapshot, warehouse, crm
):
    def fail_on_second_request(request):
        if len(crm.requests()) == 2:
            raise RuntimeError("power cut")
        return accepting(request)

    with pytest.raises(Exception, match="power cut"):
        delete_duplicate_deals(
            snapshot,
            crm.client(fail_on_second_request, workers=1, wave_size=1),
            warehouse,
        )
    delete_duplicate_deals(snapshot, crm.client(workers=1, wave_size=1), warehouse)
    assert set(get_deleted_ids(crm)) == {1, 2, 3}
    assert len(crm.requests()) == 4
    assert (
        len({request["headers"]["Idempotency-Key"] for request in crm.requests()}) == 3
    )
