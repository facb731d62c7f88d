"""Staging table audits for data quality issues that the declared checks miss."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import MONEY_TOTAL, PAYMENT_METHODS, deal_value
from dealflow.operators.quantiles import exact_percentiles
from dealflow.operators.skew import salted_join
from dealflow.sources.inputs import Staging, read_staging, read_table
from dealflow.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact counts of rows, nulls, distinct and duplicated values, and its top frequency.

    Each column is aggregated separately in its native type, so a task holds the values of one column however
    wide the table is. Each aggregation scans only its column; materialize expensive input first. An empty
    table yields zeros.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    row_count = F.zeroifnull(F.sum("count"))
    metrics = (
        row_count.alias("row_count"),
        (row_count - F.zeroifnull(F.sum(non_null_count))).alias("null_count"),
        F.count(non_null_count).alias("distinct_count"),
        F.count_if(non_null_count > 1).alias("repeated_values"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
    )
    profiles = (
        df.groupBy(F.col(name).alias("value"))
        .count()
        .agg(F.lit(name).alias("column_name"), *metrics)
        for name in df.columns
    )
    return reduce(DataFrame.unionByName, profiles)


def find_unlisted_method_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose per-method columns don't sum to the total because a payment method has no column."""
    is_listed = F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))
    totals = payments.groupBy("order_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.zeroifnull(F.sum(F.when(is_listed, F.col("amount"))))
        .cast(MONEY_TOTAL)
        .alias("listed_amount"),
        F.sum(F.when(~is_listed, F.col("amount")))
        .cast(MONEY_TOTAL)
        .alias("unlisted_amount"),
        F.count_if(~is_listed).alias("unlisted_payments"),
    )
    order_ids = orders.select("order_id").distinct()
    return totals.filter(F.col("unlisted_amount") != 0).join(order_ids, "order_id")


def find_amount_outliers(payments: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return payments more than `iqr_multiplier` interquartile ranges outside their method's quartiles."""
    amounts = payments.select(
        "payment_id", "order_id", "payment_method", "amount"
    ).dropna(subset="amount")
    deduplicated = amounts.drop("order_id").distinct()
    quartiles = exact_percentiles(
        deduplicated,
        ["payment_method"],
        "amount",
        {"q1": 25, "q3": 75},
        skew_of=amounts,
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    is_outlier = ~F.col("amount").between(F.col("q1") - margin, F.col("q3") + margin)
    # Materialize the quartiles so Spark knows their size. Deduplicate last, when few rows are left to shuffle.
    with_quartiles = salted_join(
        amounts, materialize(quartiles), "payment_method", "inner", null_safe=True
    )
    return with_quartiles.filter(is_outlier).distinct()


def summarize_payment_join_outcomes(staging: Staging) -> DataFrame:
    """Aggregate payments by method and deal mart join outcome: dropped, matched once or fanned out.

    Each order's fan-out is derived from row counts, without building the mart rows.
    """
    customer_counts = staging.customers.groupBy("customer_id").agg(
        F.count("*").alias("records")
    )
    orders = staging.orders.select("order_id", "customer_id").dropna(subset="order_id")
    weights = (
        salted_join(orders, customer_counts, "customer_id")
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("records", F.lit(1))).alias("weight"))
    )
    join_outcome = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("weight").isNull(), "orphan")
        .when(F.col("weight") == 1, "once")
        .otherwise("multiplied")
    )
    mart_amount = F.zeroifnull(F.sum(F.col("amount") * F.col("weight")))
    return (
        salted_join(
            staging.payments.select("order_id", "amount", "payment_method"),
            weights,
            "order_id",
        )
        .groupBy(join_outcome.alias("fate"), "payment_method")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
            F.zeroifnull(F.sum("amount")).cast(MONEY_TOTAL).alias("paid"),
            deal_value(mart_amount).cast(MONEY_TOTAL).alias("deal_value"),
        )
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column for nulls, distinct values and skew."""
    profiles = (
        profile_columns(df).select(F.lit(f"stg_{entity}").alias("table_name"), "*")
        for entity, df in read_staging(spark, data_dir)._asdict().items()
    )
    return reduce(DataFrame.unionByName, profiles)


def check_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose four payment method columns don't sum to their total."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_payments")
    )
    return find_unlisted_method_orders(orders, payments)


def check_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier amounts for each payment method, such as cents entered as dollars."""
    return find_amount_outliers(read_table(spark, data_dir, "stg_payments"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total amount paid with the total deal value."""
    return summarize_payment_join_outcomes(read_staging(spark, data_dir))
