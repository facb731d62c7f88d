"""Erase the names of lapsed customers while preserving all rows and metrics.

Customers are matched by id only, since names are not unique identifiers. The input tables are not
modified, so erasure must be rerun on any mart that is rebuilt from them.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery
from dealflow.functions.deals import build_payload
from dealflow.operators.skew import salted_join, with_match_flag
from dealflow.plans.syncing import fingerprint_snapshot
from dealflow.session import run_concurrently
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

ERASED = "erased"

# Columns that contain customer names, by materialized model.
NAME_COLUMNS = {
    "customers_mart": ("first_name", "last_name"),
    "deal_mart": ("deal_title",),
}


def find_lapsed_customers(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each `customer_id` whose latest order, of any status, precedes the cutoff. Null dates are ignored."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("latest"))
        .filter(F.col("latest") < cutoff)
        .select("customer_id")
    )


def erase_lapsed_customers(
    orders: DataFrame,
    snapshot: DataFrame,
    cutoff: date,
    client: CrmClient,
    warehouse: Warehouse,
) -> list[str]:
    """Erase the lapsed customers' names from the warehouse's marts and from the CRM deals in `snapshot`.

    Expires the marts' previous versions and deletes those written by this run. Returns the directories of the
    other expired versions, which are no longer read but still contain the names until they are deleted too.
    """
    lapsed = materialize(find_lapsed_customers(orders, cutoff))
    marts = {warehouse.table(name): columns for name, columns in NAME_COLUMNS.items()}
    run_concurrently(
        warehouse.spark,
        *(
            partial(erase_in_table, mart, columns, lapsed)
            for mart, columns in marts.items()
        )
    )
    remaining = [path for mart in marts for path in mart.expire()]
    if remaining:
        logger.warning(
            "%d expired folders of earlier runs, such as %s, may hold names",
            len(remaining),
            remaining[0],
        )
    erase_in_crm(
        salted_join(orders, lapsed, "customer_id", "left_semi"),
        snapshot,
        client,
        warehouse,
    )
    return remaining


def erase_in_table(table: Table, columns: Sequence[str], customers: DataFrame) -> None:
    """Mask `columns`, including null values, for the given customers. Skips the write if all are already masked."""
    df = table.read()
    flagged = with_match_flag(df, customers, "customer_id", "_erase")
    has_unmasked_value = F.exists(
        F.array(*columns), lambda value: ~value.eqNullSafe(ERASED)
    )
    if flagged.filter(F.col("_erase") & has_unmasked_value).isEmpty():
        return
    masked = {
        name: F.when(F.col("_erase"), ERASED).otherwise(F.col(name)) for name in columns
    }
    projection = (
        masked.get(f.name, F.col(f.name)).alias(f.name, metadata=f.metadata)
        for f in df.schema
    )
    table.replace(flagged.select(*projection))


def erase_in_crm(
    orders: DataFrame, snapshot: DataFrame, client: CrmClient, warehouse: Warehouse
) -> DataFrame:
    """Mask the CRM deal titles of the given orders, and return the outcomes appended to `erasure_outcomes`.

    Deals are queued by id, so the outbox contains no names. A rerun on the same snapshot sends only rejected updates.
    """
    delivery = Delivery(warehouse, "erasure", client)
    version = fingerprint_snapshot(snapshot)
    unmasked = snapshot.filter(
        F.col("order_id").isNotNull() & ~F.col("title").eqNullSafe(ERASED)
    )
    pending = salted_join(
        unmasked, orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    if delivery.outcomes.exists():
        erased = delivery.outcomes.read().filter(
            (F.col("snapshot") == version) & F.col("http_status").between(200, 299)
        )
        pending = pending.join(erased, "deal_id", "left_anti")
    updates = pending.select(
        "deal_id", F.lit(ERASED).alias("title"), F.lit(version).alias("snapshot")
    )
    return delivery.send(
        updates, body=build_payload(["title"]), update_id=F.col("deal_id")
    )
