"""Backfill missed daily runs in a single job.

A deal can only change on a day when an update or payment for its order was loaded. Instead of replaying each
day, both feeds are aggregated to one row per order and load date, and cumulative windows give the deal's state
as of each date. An order therefore has at most two rows per day, regardless of its event volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.deals import (
    DEFAULT_RULES,
    DealRules,
    deal_status,
    deal_value,
    round_to_int64,
)
from dealflow.operators.skew import salted_join
from dealflow.plans.marts import get_deduplicated_titles
from dealflow.sources.inputs import UPDATE_ORDER, read_table
from dealflow.sources.warehouse import Warehouse


def compute_daily_changes(
    updates: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    rules: DealRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `action` the daily run would have taken per `run_date` and order: create, update or remove.

    Each date uses only the rows loaded by then, and a late-arriving update never overrides a newer one.
    Title, status and value are as of that date, and null for a removal.
    """
    daily_payments = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "loaded_on")
        .agg(F.sum("amount").alias("amount"))
    )
    # The range frame includes all rows of the current date, so a second row for that date shows no change.
    window = Window.partitionBy("order_id").orderBy("loaded_on")
    latest = F.col("latest")
    deal = F.col("deal")
    previous_deal = F.col("before")
    value = round_to_int64(deal_value(F.col("amount"), rules))
    fields = F.struct(
        latest["title"].alias("title"),
        latest["status"].alias("status"),
        value.alias("value"),
    )
    action = (
        F.when(previous_deal.isNull(), "create")
        .when(deal.isNull(), "remove")
        .otherwise("update")
    )
    return (
        _get_latest_updates_per_load(updates, customers, rules)
        .unionByName(daily_payments, allowMissingColumns=True)
        .withColumns(
            {
                "latest": F.max("latest").over(window),
                "amount": F.sum("amount").over(window),
            }
        )
        .filter(latest.isNotNull())
        .withColumn("deal", F.when(~latest["is_deleted"], fields))
        .withColumn("before", F.lag("deal").over(window))
        .filter(~deal.eqNullSafe(previous_deal))
        .select(
            F.col("loaded_on").alias("run_date"),
            "order_id",
            action.alias("action"),
            "deal.*",
        )
    )


def _get_latest_updates_per_load(
    updates: DataFrame, customers: DataFrame, rules: DealRules
) -> DataFrame:
    status = deal_status(F.col("status"), rules.statuses).alias("status")
    return (
        salted_join(updates, get_deduplicated_titles(customers), "customer_id")
        .groupBy("order_id", "loaded_on")
        .agg(
            F.max(F.struct(*UPDATE_ORDER, "is_deleted", "title", status)).alias(
                "latest"
            )
        )
    )


def backfill_daily_runs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the deals that each daily run would have created, updated or removed to `daily_deal_changes`."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("order_updates", "stg_customers", "stg_payments")
    )
    # Sort the files so that readers filtering on one date can skip the other row groups.
    changes = compute_daily_changes(*feeds).sortWithinPartitions("run_date")
    return Warehouse(spark, warehouse).table("daily_deal_changes").replace(changes)
