from datetime import date
from decimal import Decimal

import pytest

from dealflow.functions.deals import DealRules
from dealflow.operators.checks import AcceptedValues, Field, Model, Unique, check_report
from dealflow.plans import marts
from dealflow.plans.quality import build_and_check
from dealflow.session import create_literal_df
from dealflow.sources.inputs import Staging, read_staging
from dealflow.sources.shop_files import FILE_SCHEMAS
from tests.comparing import assert_same_rows

CUSTOMERS = [
    (1, "Ann", "Ash"),
    (2, "Bob", None),
    (3, "Cy", "Cole, Jr."),
    (4, "Di", "Dunn"),
]
ORDERS = [
    (1, 1, date(2024, 8, 29), "completed"),
    (2, 1, date(2024, 8, 30), "placed"),
    (3, 2, date(2024, 8, 30), "shipped"),
    (4, 3, date(2024, 8, 31), "returned"),
    (5, 1, date(2024, 8, 31), "return_pending"),
    (6, 99, date(2024, 9, 1), "on_hold"),
    (7, None, date(2024, 9, 1), None),
    (8, 1, date(2024, 9, 2), "completed"),
]
PAYMENTS = [
    (1, "credit_card", Decimal("10.00")),
    (1, "coupon", Decimal("5.25")),
    (2, "gift_card", Decimal("1.00")),
    (2, "gift_card", Decimal("0.25")),
    (3, "bank_transfer", Decimal("7.00")),
    (3, "voucher", Decimal("3.00")),
    (4, "credit_card", Decimal("-1.25")),
    (6, "coupon", None),
    (7, None, Decimal("4.00")),
    (8, "credit_card", Decimal("15.25")),
    (42, "credit_card", Decimal("9.00")),
]


def build_staging(
    spark, customers=CUSTOMERS, orders=ORDERS, payments=PAYMENTS
) -> Staging:
    tables = zip((customers, orders, payments), FILE_SCHEMAS.values(), strict=True)
    return Staging(*(create_literal_df(spark, rows, schema) for rows, schema in tables))


def test_deal_mart_doubles_only_total_and_defaults_unused_methods_to_zero(spark):
    mart_df = marts.build_deal_mart(build_staging(spark)).drop(
        "customer_id", "order_date", "status"
    )
    assert_same_rows(
        mart_df,
        [
            (1, "won", "Ash Ann", 30.5, 10, 5.25, 0, 0, 30.5),
            (2, "open", "Ash Ann", 2.5, 0, 0, 0, 1.25, 2.5),
            (3, "open", None, 20, 0, 0, 7, 0, 20),
            (4, "deleted", "Cole, Jr. Cy", -2.5, -1.25, 0, 0, 0, -2.5),
            (5, "open", "Ash Ann", None, None, None, None, None, None),
            (6, None, None, None, 0, None, 0, 0, None),
            (7, None, None, 8, 0, 0, 0, 0, 8),
            (8, "won", "Ash Ann", 30.5, 15.25, 0, 0, 0, 30.5),
        ],
    )


def test_deal_values_round_half_away_from_zero(spark):
    deals_df = marts.to_deals(marts.build_deal_mart(build_staging(spark))).orderBy(
        "order_id"
    )
    assert [deal.value for deal in deals_df.collect()] == [
        31,
        3,
        20,
        -3,
        None,
        None,
        8,
        31,
    ]


def test_max_amount_preserves_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    staging = build_staging(
        spark,
        payments=[
            (1, "coupon", max_amount),
            (1, "coupon", max_amount),
            (1, "coupon", -max_amount),
        ],
    )
    order = (
        marts.build_orders_mart(staging.orders, staging.payments)
        .filter("order_id = 1")
        .first()
    )
    assert (order.amount, order.coupon_amount) == (max_amount, max_amount)


def test_customers_mart_includes_customers_without_orders(spark):
    assert_same_rows(
        marts.build_customers_mart(build_staging(spark)).drop(
            "first_name", "last_name"
        ),
        [
            (1, date(2024, 8, 29), date(2024, 9, 2), 4, 31.75),
            (2, date(2024, 8, 30), date(2024, 8, 30), 1, 10),
            (3, date(2024, 8, 31), date(2024, 8, 31), 1, -1.25),
            (4, None, None, 0, None),
        ],
    )


def test_methods_statuses_and_multiplier_are_configurable(spark):
    rules = DealRules(
        methods=["voucher"], statuses={"shipped": "lost"}, multiplier=Decimal("1.5")
    )
    mart_df = marts.build_deal_mart(build_staging(spark), rules).filter(
        "order_id IN (1, 3)"
    )
    assert_same_rows(
        mart_df.drop("customer_id", "order_date", "status", "deal_title"),
        [(1, None, Decimal("22.88"), 0, Decimal("22.88")), (3, "lost", 15, 3, 15)],
    )


def test_mart_write_overwrites_previous_data_and_preserves_column_metadata(
    spark, sample_dir, warehouse
):
    first_run_df = marts.customers_mart(spark, sample_dir, warehouse.root)
    marts.customers_mart(spark, sample_dir, warehouse.root)
    stored_df = warehouse.table("customers_mart").read()
    assert_same_rows(stored_df, first_run_df)
    assert all(field.metadata["comment"] for field in stored_df.schema)
    assert [
        field.name for field in stored_df.schema if field.metadata["personal_data"]
    ] == ["first_name", "last_name"]


def test_failed_checks_are_stored_and_reported_to_caller(spark, warehouse):
    result = build_and_check(build_staging(spark), warehouse)
    report_df = warehouse.table("check_report").read()
    assert not result.passed
    assert report_df.count() == 25
    assert_same_rows(
        report_df.filter("model = 'deal_mart' AND NOT passed").select(
            "column_name", "check_name", "failures"
        ),
        [
            ("customer_id", "not_null", 1),
            ("customer_id", "relationships", 1),
            ("status", "accepted_values", 1),
            ("deal_status", "not_null", 2),
            ("deal_title", "not_null", 3),
            ("deal_value", "not_null", 2),
            ("amount", "not_null", 2),
            ("credit_card_amount", "not_null", 1),
            ("coupon_amount", "not_null", 2),
            ("bank_transfer_amount", "not_null", 1),
            ("gift_card_amount", "not_null", 1),
        ],
    )


def test_checks_can_be_declared_for_any_table(spark):
    model = Model(
        "sizes",
        [Field("size", "A shirt size.", [Unique(), AcceptedValues(["S", "M"])])],
    )
    sizes_df = create_literal_df(
        spark, [("S",), ("S",), ("s",), ("XL",), (None,), (None,)], "size string"
    )
    assert_same_rows(
        check_report([model], {"sizes": sizes_df}),
        [
            ("sizes", "size", "unique", 1, False),
            ("sizes", "size", "accepted_values", 2, False),
        ],
    )


@pytest.mark.parametrize("model", ["customers_mart", "orders_mart", "deal_mart"])
def test_mart_scans_payments_once_with_column_pruning_and_no_python_udfs(
    spark, sample_dir, capsys, model
):
    marts.build_models(read_staging(spark, sample_dir))[model].explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("stg_payments.parquet") == 1
    assert not any(
        term in plan
        for term in ("paid_at", "payment_id", "Python", "Cartesian", "NestedLoop")
    )
