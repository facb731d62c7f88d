"""Delete the duplicate deals that repeated loads created in the CRM.

Each order keeps its earliest deal. Deletion is irreversible, and a duplicate that differs from that deal may contain
manual edits. So one job deletes only exact duplicates and flags the rest for review, and another deletes them all.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery
from dealflow.plans.reconciliation import find_duplicate_deals
from dealflow.plans.syncing import RemoteState
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

# HTTP statuses the CRM returns for a deal that was already deleted, possibly by a failed task attempt.
_ALREADY_DELETED_STATUSES = (404, 410)


class RemoteDeletions(RemoteState):
    """Tracked CRM state for deletion jobs."""

    def __init__(self, snapshot: DataFrame, warehouse: Warehouse, client: CrmClient):
        super().__init__(
            snapshot, warehouse, Delivery(warehouse, "deletion", client), fields=()
        )

    def publish(self, deals: DataFrame) -> None:
        """Delete each `deal_id` from the CRM, and remove confirmed deletions from the tracked state."""
        outcomes = self._delivery.send(
            deals.select("deal_id"), label=self._label(), delete_id=F.col("deal_id")
        )
        status = F.col("http_status")
        deleted = outcomes.filter(
            status.between(200, 299) | status.isin(*_ALREADY_DELETED_STATUSES)
        ).select("deal_id")
        tombstones = self.read().limit(0).unionByName(deleted, allowMissingColumns=True)
        self._table.upsert(
            tombstones.withColumn("gone", F.lit(True)), delete_flag="gone"
        )


def delete_duplicate_deals(
    snapshot: DataFrame,
    client: CrmClient,
    warehouse: Warehouse,
    also_differing: bool = False,
) -> DataFrame:
    """Delete duplicates and return `deletion_plan`: `find_duplicate_deals` rows with a delete or review `action`.

    Deals are compared after applying the updates and deletions sent since the snapshot, so a rerun retries only
    the deletions that the CRM rejected. Deals created since then are deferred until the next snapshot.
    """
    remote = RemoteDeletions(snapshot, warehouse, client)
    current_deals = materialize(
        remote.read().join(snapshot.select("deal_id", "added_at"), "deal_id")
    )
    action = F.when(F.col("identical") | also_differing, "delete").otherwise("review")
    plan = warehouse.table("deletion_plan").replace(
        find_duplicate_deals(current_deals).withColumn("action", action)
    )
    remote.publish(plan.filter(F.col("action") == "delete"))
    return plan


def remove_exact_copies(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Delete exact duplicates of each order's earliest deal from the CRM, and flag those that differ for review."""
    return delete_duplicate_deals(
        read_table(spark, data_dir, "crm_deals"), client, Warehouse(spark, warehouse)
    )


def remove_duplicate_deals(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Delete all but the earliest deal of each order from the CRM, even if their fields differ."""
    snapshot = read_table(spark, data_dir, "crm_deals")
    return delete_duplicate_deals(
        snapshot, client, Warehouse(spark, warehouse), also_differing=True
    )
