"""Incrementally update the orders table and the deal mart by upserting only changed orders."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deals import DEFAULT_RULES, DealRules
from dealflow.operators.skew import salted_join
from dealflow.plans.marts import ORDER_COLUMNS, build_deal_mart
from dealflow.sources.inputs import UPDATE_ORDER, Staging
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order from a batch or stream, tolerating duplicate and out-of-order updates."""
    update = F.struct(
        *UPDATE_ORDER, "customer_id", "order_date", "status", "is_deleted"
    )
    return (
        updates.groupBy("order_id")
        .agg(F.max(update).alias("latest"))
        .select("order_id", "latest.*")
    )


def apply_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed: each order's latest update inserts it, deletes it or replaces all of its rows."""
    latest = get_latest_updates(updates)
    unchanged = salted_join(
        orders.select(*ORDER_COLUMNS),
        latest.select("order_id"),
        "order_id",
        "left_anti",
    )
    return unchanged.unionByName(
        latest.filter(~F.col("is_deleted")).select(*ORDER_COLUMNS)
    )


class OrdersTable:
    """The `orders` warehouse table, maintained by merging batches of the change feed.

    Each updated order stores its latest version, and deletes are kept as tombstones, so a late-arriving
    older update can neither overwrite nor restore it.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table("orders", "order_id")

    def create(self, orders: DataFrame) -> None:
        """Overwrite the table with a full snapshot of orders."""
        cdc_defaults = {
            "updated_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
        self.table.replace(orders.select(*ORDER_COLUMNS).withColumns(cdc_defaults))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored version. Merging a batch is idempotent."""
        version = F.struct(*UPDATE_ORDER)
        applied_versions = (
            self.table.read()
            .filter(F.isnotnull("update_id"))
            .select("order_id", version.alias("applied"))
        )
        joined = get_latest_updates(updates).join(applied_versions, "order_id", "left")
        self.table.upsert(
            joined.filter(F.isnull("applied") | (version > F.col("applied"))).drop(
                "applied"
            )
        )

    def read(self) -> DataFrame:
        """Return the non-deleted orders. `updated_at` is null for those that were never updated."""
        return (
            self.table.read()
            .filter(~F.col("is_deleted"))
            .select(*ORDER_COLUMNS, "updated_at")
        )


class IncrementalMart:
    """The deal mart stored in `live_deal_mart`. `refreshed` flags rows recomputed since the full build."""

    def __init__(self, warehouse: Warehouse, rules: DealRules = DEFAULT_RULES):
        self.table = warehouse.keyed_table("live_deal_mart", "order_id")
        self.rules = rules

    def create(self, staging: Staging) -> None:
        """Build the full mart."""
        self.table.replace(
            build_deal_mart(staging, self.rules).withColumn("refreshed", F.lit(False))
        )

    def refresh(
        self, staging: Staging, updates: DataFrame, *new_batches: DataFrame
    ) -> None:
        """Recompute the orders referenced by `new_batches` of payments or updates.

        `staging` and `updates` must contain all data so far, including the new batches. Each order is recomputed
        from all of its payments and updates, so late and replayed batches are safe.
        """
        order_ids = reduce(
            DataFrame.union, (df.select("order_id") for df in new_batches)
        )
        affected_ids = materialize(order_ids.dropna().distinct())
        orders, payments, affected_updates = (
            salted_join(df, affected_ids, "order_id", "left_semi")
            for df in (
                staging.orders.select(*ORDER_COLUMNS),
                staging.payments.select("order_id", "payment_method", "amount"),
                updates,
            )
        )
        current_orders = materialize(apply_updates(orders, affected_updates))
        recomputed = build_deal_mart(
            Staging(staging.customers, current_orders, payments), self.rules
        )
        delete_markers = affected_ids.withColumn("cleared", F.lit(True))
        upserts = recomputed.withColumns(
            {"refreshed": F.lit(True), "cleared": F.lit(False)}
        )
        self.table.upsert(
            upserts.unionByName(delete_markers, allowMissingColumns=True),
            delete_flag="cleared",
        )

    def read(self) -> DataFrame:
        """Return the mart as of the last completed refresh."""
        return self.table.read()
