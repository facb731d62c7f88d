"""Monthly sales reports. Window functions run over monthly aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.dates import month_number, month_start
from dealflow.functions.deals import MONEY_TOTAL, PAYMENT_METHODS, deal_value
from dealflow.operators.skew import salted_join
from dealflow.plans.marts import (
    get_deduplicated_titles,
    build_deals_from_staging,
    with_payments,
)
from dealflow.session import create_literal_df
from dealflow.sources.inputs import Staging, read_staging, read_table
from dealflow.sources.scratch import materialize


def compute_control_totals(deals: DataFrame) -> DataFrame:
    """Aggregate deal count and value by `order_date` month and status, including all subtotals."""
    measures = ("deals", "unvalued", "total_value")
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    monthly_totals = deals.groupBy(
        month_start("order_date").alias("order_month"), "status"
    ).agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("value").isNull()).alias("unvalued"),
        F.sum("value").alias("total_value"),
    )
    grain = F.get(
        F.lit(["month_status", "month", "status", "total"]), F.grouping_id().cast("int")
    )
    cube = monthly_totals.cube("order_month", "status").agg(
        grain.alias("grain"), *sum_exprs
    )
    # A cube over empty input returns no rows, so add one to guarantee a grand total.
    total_row = create_literal_df(deals.sparkSession, [("total",)], "grain string")
    return (
        cube.unionByName(total_row, allowMissingColumns=True)
        .groupBy("grain", "order_month", "status")
        .agg(*sum_exprs)
    )


def compute_method_shares(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each payment method's monthly amount, `share`, and share change from the previous calendar month."""
    method = F.when(
        F.col("payment_method").isin(*PAYMENT_METHODS), F.col("payment_method")
    ).otherwise("other")
    order_amounts = (
        payments.dropna(subset=["order_id", "amount"])
        .groupBy("order_id", method.alias("payment_method"))
        .agg(F.sum("amount").alias("amount"))
    )
    order_months = orders.select(
        "order_id", month_start("order_date").alias("order_month")
    ).dropna()
    monthly_amounts = (
        salted_join(order_months, order_amounts, "order_id", "inner")
        .groupBy("order_month", "payment_method")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("amount"))
    )
    month_total = F.sum("amount").over(Window.partitionBy("order_month"))
    prev_month_window = (
        Window.partitionBy("payment_method")
        .orderBy(month_number("order_month"))
        .rangeBetween(-1, -1)
    )
    shares = monthly_amounts.withColumn(
        "share",
        F.try_divide(F.col("amount").cast("double"), month_total.cast("double")),
    )
    return shares.withColumn(
        "share_change", F.col("share") - F.first("share").over(prev_month_window)
    )


def rank_top_customers(staging: Staging, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` customers by won deal value, breaking ties by lowest customer id."""
    won_orders = (
        staging.orders.filter(F.col("status") == "completed")
        .dropna(subset=["customer_id", "order_date"])
        .select(
            "order_id", "customer_id", month_start("order_date").alias("order_month")
        )
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle by month.
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("won_value"), "customer_id"
    )
    top_customers = materialize(
        with_payments(won_orders, staging.payments)
        .groupBy("order_month", "customer_id")
        .agg(
            F.count("*").alias("won_orders"),
            deal_value(F.zeroifnull(F.sum("amount")))
            .cast(MONEY_TOTAL)
            .alias("won_value"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    titles = get_deduplicated_titles(
        staging.customers.join(top_customers, "customer_id", "left_semi")
    )
    with_titles = top_customers.join(titles, "customer_id", "left")
    return with_titles.select(
        "order_month", "place", "customer_id", "title", "won_orders", "won_value"
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Group known customers into cohorts by first order month and compute each cohort's monthly retention."""
    monthly_activity = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("order_rows"))
        .join(customers.select("customer_id").distinct(), "customer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_later = month_number("month") - month_number("cohort_month")
    cohort_activity = monthly_activity.groupBy(
        "cohort_month", months_later.alias("months_later")
    ).agg(
        F.count("*").alias("active_customers"), F.sum("order_rows").alias("order_rows")
    )
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_later",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_rows",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def deal_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's control totals by order month and CRM status."""
    return compute_control_totals(
        build_deals_from_staging(spark, data_dir, "order_date")
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly order amounts by payment method."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_payments")
    )
    return compute_method_shares(orders, payments)


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten customers by won deal value."""
    return rank_top_customers(read_staging(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each month's new customers order again in later months."""
    orders, customers = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_customers")
    )
    return compute_cohort_retention(orders, customers)
