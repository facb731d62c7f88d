"""Tests for erasing the names of lapsed customers. All names are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealflow.crm.client import Response
from dealflow.crm.sandbox import accepting
from dealflow.plans.erasure import ERASED, erase_lapsed_customers
from dealflow.plans.marts import customers_mart, deal_mart
from dealflow.sources.inputs import read_table
from dealflow.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.tables import MIDNIGHT, write_tables

CUTOFF, EVE = date(2024, 1, 1), date(2023, 12, 31)


@pytest.fixture
def erase(spark, tmp_path, warehouse):
    """Build the marts and return a function that runs the erasure.

    Customers 1 and 9 have lapsed, and 9 has no customer record. Customer 2 ordered on the cutoff date,
    3 has only an order with a null date, and 4 has no orders.
    """
    customers = [
        (1, "Gone", "Ash"),
        (1, None, None),
        *((n, "Ann", "Ash") for n in (2, 3, 4, None)),
    ]
    orders = [
        (1, 1, EVE),
        (2, 1, None),
        (3, 2, EVE),
        (4, 2, CUTOFF),
        (5, 3, None),
        (6, 9, EVE),
        (7, None, EVE),
    ]
    crm_deals = [
        (1, 1, "Ash Gone"),
        (2, 2, None),
        (3, 3, "Ash Ann"),
        (4, None, "Ash Gone"),
        (5, 6, "x"),
        (6, 1, ERASED),
    ]
    input_dir = write_tables(
        tmp_path,
        stg_customers=customers,
        stg_orders=[(*order, "returned") for order in orders],
        stg_payments=[(1, 1, "coupon", 10, None, EVE)],
        crm_deals=[(*deal, "won", 2, MIDNIGHT) for deal in crm_deals],
    )
    customers_mart(spark, input_dir, warehouse.root)
    deal_mart(spark, input_dir, warehouse.root)
    input_dfs = [
        read_table(spark, input_dir, name) for name in ("stg_orders", "crm_deals")
    ]
    return lambda client, target=warehouse: erase_lapsed_customers(
        *input_dfs, CUTOFF, client, target
    )


def test_erases_names_from_all_files_and_preserves_other_columns(erase, warehouse, crm):
    mart = warehouse.table("deal_mart")
    schema = mart.read().schema
    expected_rows = mart.read().drop("deal_title").toArrow()
    assert erase(crm.client()) == []
    assert mart.read().schema == schema
    assert_same_rows(mart.read().drop("deal_title"), expected_rows)
    assert_same_rows(
        mart.read().filter(f"deal_title = '{ERASED}'").select("order_id"),
        [(1,), (1,), (2,), (2,), (6,)],
    )
    names_df = (
        warehouse.table("customers_mart")
        .read()
        .select("customer_id", "first_name", "last_name")
    )
    assert_same_rows(
        names_df,
        [(1, ERASED, ERASED)] * 2 + [(n, "Ann", "Ash") for n in (2, 3, 4, None)],
    )
    assert not any(
        "Gone" in str(pq.read_table(file).to_pylist())
        for file in Path(warehouse.root).rglob("*.parquet")
    )
    sent_requests = sorted(
        (request["method"], request["target"][-1], request["body"])
        for request in crm.requests()
    )
    assert sent_requests == [
        ("PATCH", deal_id, '{"title":"erased"}') for deal_id in "125"
    ]


def test_rerun_retries_only_failed_updates(erase, warehouse, crm):
    erase(
        crm.client(
            lambda request: (
                Response(500) if request.target.endswith("2") else accepting(request)
            )
        )
    )
    version_dirs = warehouse.table("deal_mart").folders()
    for _ in range(2):
        erase(crm.client())
        assert sorted(request["target"][-1] for request in crm.requests()) == [
            "1",
            "2",
            "2",
            "5",
        ]
    assert warehouse.table("deal_mart").folders() == version_dirs


def test_versions_from_other_runs_are_reported_but_not_deleted(
    spark, erase, warehouse, crm, tmp_path
):
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    existing_dirs = [
        path
        for name in ("customers_mart", "deal_mart")
        for path in warehouse_copy.table(name).folders()
    ]
    assert erase(crm.client(), warehouse_copy) == existing_dirs
    assert all(Path(path).exists() for path in existing_dirs)
