"""Build the customers, orders and deal marts.

The marts do no data cleaning: duplicate rows are counted, null join keys never match and unpaid orders
keep null amounts. This lets the data quality checks detect problems in the input. Payments are always
aggregated per order before being joined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import (
    DEFAULT_RULES,
    MONEY,
    DealRules,
    deal_status,
    deal_title,
    deal_value,
    method_sums,
    round_to_int64,
)
from dealflow.operators.skew import salted_join
from dealflow.plans.catalog import CUSTOMERS, deals_model, orders_model
from dealflow.session import run_concurrently
from dealflow.sources.inputs import Staging, read_staging, read_table
from dealflow.sources.warehouse import Warehouse

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status")


def aggregate_payments(payments: DataFrame, methods: Sequence[str] = ()) -> DataFrame:
    """Sum payments per order id into an overall `amount` and one column for each of `methods`."""
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("amount"), *method_sums(methods))
    )


def with_payments(
    orders: DataFrame, payments: DataFrame, methods: Sequence[str] = ()
) -> DataFrame:
    """Add the columns from `aggregate_payments` to each order row; they are null for unpaid orders."""
    return salted_join(orders, aggregate_payments(payments, methods), "order_id")


def with_customers(
    orders: DataFrame, customers: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add `deal_title` and `known_customer`. An order fans out to one row per matching customer record."""
    titles = customers.select(
        "customer_id",
        deal_title().alias("deal_title"),
        F.lit(True).alias("known_customer"),
    )
    joined = salted_join(
        orders, titles, "customer_id", skew_of=skew_of, right_repeats=True
    )
    return joined.withColumn("known_customer", F.col("known_customer").isNotNull())


def get_customer_titles(customers: DataFrame) -> DataFrame:
    """Return `customer_id` and `title` for each customer record where both are non-null."""
    return customers.select("customer_id", deal_title().alias("title")).dropna()


def get_deduplicated_titles(customers: DataFrame) -> DataFrame:
    """Return the minimum title per customer id, for joins that must not fan out."""
    return (
        get_customer_titles(customers)
        .groupBy("customer_id")
        .agg(F.min("title").alias("title"))
    )


def aggregate_order_history(orders_with_totals: DataFrame) -> DataFrame:
    """Compute first_order, most_recent_order, number_of_orders and total_order_amount per customer id."""
    return (
        orders_with_totals.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("most_recent_order"),
            F.count("*").alias("number_of_orders"),
            F.sum("amount").alias("total_order_amount"),
        )
    )


def build_orders_mart(
    orders: DataFrame, payments: DataFrame, rules: DealRules = DEFAULT_RULES
) -> DataFrame:
    """Return every order row with its payment total and amounts per payment method."""
    joined = with_payments(orders.select(*ORDER_COLUMNS), payments, rules.methods)
    return orders_model(rules).described(
        joined.withColumn("amount", F.col("amount").cast(MONEY))
    )


def build_customers_mart(
    staging: Staging, orders_with_totals: DataFrame | None = None
) -> DataFrame:
    """Return every customer record with its order date range, order count and total order amount."""
    if orders_with_totals is None:
        orders_with_totals = with_payments(
            staging.orders.select("order_id", "customer_id", "order_date"),
            staging.payments,
        )
    customers = staging.customers.select("customer_id", "first_name", "last_name")
    metrics = {
        "number_of_orders": F.zeroifnull("number_of_orders"),
        "total_order_amount": F.col("total_order_amount").cast(MONEY),
    }
    return CUSTOMERS.described(
        salted_join(
            customers, aggregate_order_history(orders_with_totals), "customer_id"
        ).withColumns(metrics)
    )


def build_deal_details(
    staging: Staging, rules: DealRules, orders_with_totals: DataFrame | None = None
) -> DataFrame:
    """Build the deal mart rows before they are projected and cast to the declared schema."""
    if orders_with_totals is None:
        orders_with_totals = with_payments(
            staging.orders.select(*ORDER_COLUMNS), staging.payments, rules.methods
        )
    return with_customers(
        orders_with_totals, staging.customers, skew_of=staging.orders
    ).withColumns(
        {
            "deal_status": deal_status(F.col("status"), rules.statuses),
            "deal_value": deal_value(F.col("amount"), rules),
        }
    )


def build_deal_mart(
    staging: Staging,
    rules: DealRules = DEFAULT_RULES,
    orders_with_totals: DataFrame | None = None,
) -> DataFrame:
    """Return every order with its CRM status, title, scaled total and amounts per payment method."""
    value = F.col("deal_value").cast(MONEY)
    details = build_deal_details(staging, rules, orders_with_totals).withColumns(
        {"deal_value": value, "amount": value}
    )
    return deals_model(rules).described(details)


def build_models(
    staging: Staging,
    rules: DealRules = DEFAULT_RULES,
    materialize: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> dict[str, DataFrame]:
    """Build the three marts, pass each through `materialize` and return the results keyed by name.

    The customers and deal marts reuse the materialized orders mart as `orders_with_totals`, so payments,
    the largest table, is read and shuffled only once.
    """
    orders = materialize(
        "orders_mart", build_orders_mart(staging.orders, staging.payments, rules)
    )
    customers, deals = run_concurrently(
        orders.sparkSession,
        lambda: materialize("customers_mart", build_customers_mart(staging, orders)),
        lambda: materialize("deal_mart", build_deal_mart(staging, rules, orders)),
    )
    return {"customers_mart": customers, "orders_mart": orders, "deal_mart": deals}


def to_deals(mart: DataFrame, *extra_cols: str) -> DataFrame:
    """Project mart rows to the CRM schema: order_id, title, status and rounded value, plus `extra_cols`."""
    return mart.select(
        "order_id",
        F.col("deal_title").alias("title"),
        F.col("deal_status").alias("status"),
        round_to_int64(F.col("deal_value")).alias("value"),
        *extra_cols,
    )


def build_deals_from_staging(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Build deals from the staging tables, including `extra_cols` from `build_deal_details`."""
    return to_deals(
        build_deal_details(read_staging(spark, data_dir), DealRules(methods=())),
        *extra_cols,
    )


def deal_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    rules: DealRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the deal mart and overwrite its warehouse table."""
    mart = build_deal_mart(read_staging(spark, data_dir), rules)
    return Warehouse(spark, warehouse).table("deal_mart").replace(mart)


def orders_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    rules: DealRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the orders mart and overwrite its warehouse table."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_payments")
    )
    return (
        Warehouse(spark, warehouse)
        .table("orders_mart")
        .replace(build_orders_mart(orders, payments, rules))
    )


def customers_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the customers mart and overwrite its warehouse table."""
    mart = build_customers_mart(read_staging(spark, data_dir))
    return Warehouse(spark, warehouse).table("customers_mart").replace(mart)
