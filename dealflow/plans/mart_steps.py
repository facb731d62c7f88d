"""Intermediate mart transformations, for tracing a CRM value back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import (
    DEAL_FIELDS,
    MONEY,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    as_int32,
    deal_status,
    deal_title,
    deal_value,
    method_columns,
    round_to_int64,
)
from dealflow.plans.marts import (
    ORDER_COLUMNS,
    build_deal_mart,
    aggregate_order_history,
    aggregate_payments,
    build_deals_from_staging,
    with_customers,
    with_payments,
)
from dealflow.sources.deal_files import sort_for_export
from dealflow.sources.inputs import read_staging, read_table


def union_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged customers, orders and payments, with `entity` identifying the source table."""
    return read_staging(spark, data_dir).stacked()


def compute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order id across all payment methods."""
    totals = aggregate_payments(read_table(spark, data_dir, "stg_payments"))
    return totals.withColumn("amount", F.col("amount").cast(MONEY))


def compute_order_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order id for each method in `PAYMENT_METHODS`."""
    return aggregate_payments(
        read_table(spark, data_dir, "stg_payments"), PAYMENT_METHODS
    ).drop("amount")


def compute_order_deal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total and scaled deal value for each order id."""
    return compute_order_totals(spark, data_dir).withColumn(
        "deal_value", deal_value(F.col("amount")).cast(MONEY)
    )


def compute_order_rounded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal value and its rounded integer export value for each order id."""
    return compute_order_deal_values(spark, data_dir).withColumn(
        "value", as_int32(round_to_int64(F.col("deal_value")))
    )


def join_orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order row to its payment total, which is null for unpaid orders."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_payments")
    )
    return with_payments(orders, payments).select(
        *ORDER_COLUMNS, F.col("amount").cast(MONEY)
    )


def join_orders_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order row to all of its customer's titles, showing where the mart's join fans out."""
    orders, customers = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_customers")
    )
    return with_customers(orders, customers)


def flag_accepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order row has an accepted status. The flag is null if the status is null."""
    orders = read_table(spark, data_dir, "stg_orders")
    return orders.select(
        "order_id", "status", F.col("status").isin(*ORDER_STATUSES).alias("listed")
    )


def map_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order row's status to its CRM status."""
    orders = read_table(spark, data_dir, "stg_orders")
    return orders.select(
        "order_id", "status", deal_status(F.col("status")).alias("deal_status")
    )


def build_customers_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the deal title to each customer record."""
    return read_table(spark, data_dir, "stg_customers").withColumn(
        "deal_title", deal_title()
    )


def compute_customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest order dates and the order count for each customer id with orders."""
    return aggregate_order_history(join_orders_with_totals(spark, data_dir)).drop(
        "total_order_amount"
    )


def compute_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount paid for each customer id with orders."""
    history = aggregate_order_history(join_orders_with_totals(spark, data_dir))
    return history.select("customer_id", F.col("total_order_amount").cast(MONEY))


def select_mart_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the deal mart's order id and monetary columns, excluding customer identifiers."""
    mart = build_deal_mart(read_staging(spark, data_dir))
    return mart.select("order_id", "deal_value", *method_columns(), "amount")


def build_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the records an export would contain, unsorted."""
    return (
        build_deals_from_staging(spark, data_dir)
        .withColumn("value", as_int32(F.col("value")))
        .select(*DEAL_FIELDS)
    )


def build_sorted_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals in export order, including the order ids omitted from the exported files."""
    return sort_for_export(build_deals_from_staging(spark, data_dir))
