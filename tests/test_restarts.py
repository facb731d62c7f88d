"""Test that each deal keeps exactly one idempotency key across restarts. All names and tokens are synthetic."""

import json
from dataclasses import replace
from urllib.parse import parse_qsl

import pytest

from dealflow.crm.client import Response
from dealflow.crm.datasource import write_deals
from dealflow.crm.delivery import Delivery
from dealflow.crm.sandbox import validating
from dealflow.crm.tokens import OAuthApp, OAuthTokens, for_long_tasks
from dealflow.plans import daily, loading, syncing
from dealflow.plans.mart_steps import build_export_records
from dealflow.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.tables import MIDNIGHT, write_tables

DEAL_IDS = range(1, 7)


def sink(spark, data_dir, client, warehouse):
    write_deals(
        build_export_records(spark, data_dir), client, Warehouse(spark, warehouse)
    )


def file_load(spark, data_dir, client, warehouse):
    return loading.load_files(
        f"{data_dir}/deals.csv", client, Warehouse(spark, warehouse)
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    (tmp_path / "deals.csv").write_text("Ash Ann,won,2\n" * len(DEAL_IDS))
    return write_tables(
        tmp_path,
        stg_customers=[(1, "Ann", "Ash")],
        stg_orders=[(n, 1, None, "completed") for n in DEAL_IDS],
        stg_payments=[(n, n, "coupon", 1, None, MIDNIGHT.date()) for n in DEAL_IDS],
        deal_lines=[
            (n, "deals.csv", MIDNIGHT.date(), MIDNIGHT, "Ash Ann,won,2")
            for n in DEAL_IDS
        ],
        publish_log=[],
    )


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_sync_gate,
        loading.load_deal_files_in_order,
        loading.resume_deal_load,
        loading.publish_lines,
        syncing.publish_valid_deals,
        file_load,
        sink,
    ],
)
def test_job_restarted_next_day_reuses_idempotency_keys(
    spark, data_dir, warehouse, crm, monkeypatch, job
):
    def failing_handler(request):
        if len(crm.requests()) == 4:
            raise RuntimeError("power cut")
        return validating(request)

    with pytest.raises(Exception, match="power cut"):
        job(
            spark,
            data_dir,
            crm.client(failing_handler, workers=1, wave_size=2),
            warehouse.root,
        )
    monkeypatch.setattr(daily, "_today", lambda: "2999-01-01")
    result = job(spark, data_dir, crm.client(), warehouse.root)
    assert len(
        {request["headers"]["Idempotency-Key"] for request in crm.requests()}
    ) == len(DEAL_IDS)
    assert job is sink or (len(crm.requests()), result.count()) == (8, 6)


def test_different_input_does_not_resume_interrupted_delivery(spark, warehouse, crm):
    def make_deals(value):
        return spark.range(2).selectExpr(
            "'a' AS title", "'won' AS status", f"{value} AS value"
        )

    delivery = Delivery(warehouse, "test", crm.client())
    delivery.enqueue(make_deals(1), "stopped")
    assert_same_rows(delivery.send(make_deals(2)).select("value"), [(2,), (2,)])
    assert delivery.interrupted() == ["stopped"]
    assert_same_rows(delivery.send(make_deals(1)).select("value"), [(1,), (1,)])
    assert delivery.interrupted() == []


def test_refresh_token_rotates_once_per_expiry_and_persists_across_waves(
    spark, warehouse, crm
):
    saved_tokens = []

    def token_endpoint(request):
        if (
            dict(parse_qsl(request.body))["refresh_token"]
            != f"refresh-{len(saved_tokens)}"
        ):
            return Response(400)
        payload = {
            "access_token": f"access-{len(saved_tokens) + 1}",
            "refresh_token": f"refresh-{len(saved_tokens) + 1}",
        }
        return Response(200, json.dumps(payload))

    def crm_handler(request):
        valid_token = "access-1" if len(crm.requests()) <= 18 else "access-2"
        return (
            validating(request)
            if request.headers["Authorization"] == f"Bearer {valid_token}"
            else Response(401)
        )

    app = OAuthApp(token_endpoint, "shop", "made-up")
    tokens = OAuthTokens(
        app,
        "refresh-0",
        "expired",
        keep=lambda refreshed: saved_tokens.append(refreshed.refresh_token),
    )
    client = replace(crm.client(crm_handler, workers=3, wave_size=2), tokens=tokens)
    deals = spark.range(1, 25, numPartitions=1).selectExpr(
        "'a' AS title", "'won' AS status", "id AS value"
    )
    delivery = Delivery(warehouse, "test", client)
    outcomes = delivery.send(deals, label="monday")
    assert_same_rows(
        outcomes.groupBy("attempts", "ok").count(), [(1, True, 12), (2, True, 12)]
    )
    assert saved_tokens == ["refresh-1", "refresh-2"]
    wave_dirs = delivery.outbox.partition_folders("monday")
    assert [spark.read.parquet(wave_dirs[wave]).count() for wave in range(4)] == [6] * 4
    assert for_long_tasks(client).tokens("access-3") == "access-3"
