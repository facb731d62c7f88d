"""Streaming jobs for order updates, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import (
    ORDER_STATUSES,
    deal_status,
    deal_value,
    round_to_int64,
)
from dealflow.operators.skew import salted_join, with_match_flag
from dealflow.plans.incremental import get_latest_updates
from dealflow.plans.marts import aggregate_payments, get_deduplicated_titles
from dealflow.session import cached, run_concurrently
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse
from dealflow.streaming.copies import deduplicate_stream
from dealflow.streaming.runner import Flow, read_stream, run


def maintain_deals(
    updates: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Maintain one deal per non-deleted order in `current_deals`, enriched from static customers and payments.

    The state holds each order's latest update, including deletes, so stale updates have no effect.
    Titles and values are computed once at startup rather than for every micro-batch.
    """
    value = round_to_int64(deal_value(F.col("amount")))
    titles, values = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_deduplicated_titles(customers)),
        lambda: materialize(
            aggregate_payments(payments).select("order_id", value.alias("value"))
        ),
    )
    table = warehouse.keyed_table("current_deals", "order_id")

    def write_batch(batch: DataFrame, label: str) -> None:
        status = deal_status(F.col("status")).alias("status")
        with cached(
            batch.select("order_id", "update_id", "customer_id", status, "is_deleted")
        ) as latest:
            enriched = salted_join(latest, titles, "customer_id").join(
                values, "order_id", "left"
            )
            deals = enriched.select(
                "order_id", "update_id", "title", "status", "value", "is_deleted"
            )
            table.upsert(deals, label, delete_flag="is_deleted")

    run(
        warehouse,
        Flow(table.name, get_latest_updates(updates), [table], write_batch, "update"),
        every=every,
    )
    return table.read()


def with_failed_checks(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `failures` array with the column and check name of each failed check. Deletes always pass."""
    customer_id = F.col("customer_id")
    status = F.col("status")
    failure_conditions = {
        ("customer_id", "not_null"): customer_id.isNull(),
        ("customer_id", "relationships"): customer_id.isNotNull() & ~F.col("known"),
        ("status", "accepted_values"): ~status.isin(*ORDER_STATUSES),
        ("deal_status", "not_null"): deal_status(status).isNull(),
    }
    failures = (
        F.when(
            condition & ~F.col("is_deleted"),
            F.struct(
                F.lit(column).alias("column_name"), F.lit(check).alias("check_name")
            ),
        )
        for (column, check), condition in failure_conditions.items()
    )
    flagged = with_match_flag(updates, customers, "customer_id", "known")
    return flagged.withColumn("failures", F.array_compact(F.array(*failures))).drop(
        "known"
    )


def route_updates(
    updates: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Append new valid updates to `checked_updates` and failures to `update_quarantine`; return the quarantine."""
    valid_table = warehouse.table("checked_updates")
    quarantine = warehouse.table("update_quarantine")

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            checked = with_failed_checks(batch, customers)
            valid_table.append(
                checked.filter(F.size("failures") == 0).drop("failures"), label
            )
            quarantine.append(
                checked.select("update_id", "order_id", F.inline("failures")), label
            )

    deduplicated = deduplicate_stream(updates, "update_id")
    run(
        warehouse,
        Flow(valid_table.name, deduplicated, [valid_table, quarantine], write_batch),
        every=every,
    )
    return quarantine.read()


def stream_deal_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally apply new order updates to the current deals table."""
    customers, payments = (
        read_table(spark, data_dir, name) for name in ("stg_customers", "stg_payments")
    )
    updates = read_stream(spark, data_dir, "order_updates")
    return maintain_deals(
        updates, customers, payments, Warehouse(spark, warehouse), every
    )


def stream_order_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate new order updates and return all failures recorded so far."""
    updates = read_stream(spark, data_dir, "order_updates")
    customers = read_table(spark, data_dir, "stg_customers")
    return route_updates(updates, customers, Warehouse(spark, warehouse), every)
