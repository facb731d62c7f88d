"""Sync deals to the CRM based on its live state rather than a snapshot.

Each run plans from a fresh listing, so it picks up manual edits and interrupted runs without keeping its own state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery
from dealflow.crm.listing import list_all_deals
from dealflow.functions.deals import DEAL_FIELDS, build_payload
from dealflow.plans.syncing import plan_upserts
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

FULL_DEAL_SCHEMA = "deal_id bigint, order_id bigint, title string, status string, value bigint, added_at timestamp"

_SENT_FIELDS = ("order_id", *DEAL_FIELDS)


def sync_with_listing(
    deals: DataFrame,
    listings: DataFrame,
    client: CrmClient,
    warehouse: Warehouse,
    columns: str = FULL_DEAL_SCHEMA,
) -> DataFrame:
    """List the CRM's deals, upsert `deals` by order id, then list again to capture the result.

    Returns the second listing with each deal's `change`, as stored in `synced_deals`. Nothing is deleted, and
    nothing is sent if any of the initial `listings` is incomplete. `columns` is the DDL schema to fetch and must
    include deal_id, order_id, title, status and value; `client.pages` locates these fields and the cursor in a page.
    """
    before = list_all_deals(listings, client, warehouse, columns)
    upserts = plan_upserts(materialize(deals), before).filter(
        F.col("action").isin("create", "update")
    )
    delivery = Delivery(warehouse, "live_sync", client)
    if delivery.interrupted():
        # Materialize to compare with each interrupted delivery. Otherwise the rows are read only once, into the outbox.
        upserts = materialize(upserts)
    delivery.send(upserts, body=build_payload(_SENT_FIELDS), update_id=F.col("deal_id"))
    after = list_all_deals(listings, client, warehouse, columns)
    return warehouse.table("synced_deals").replace(with_change_type(after, before))


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add a `change` column marking each deal in `after` as created, updated or unchanged relative to `before`."""
    current = F.struct(*(name for name in after.columns if name != "deal_id"))
    previous = F.col("_earlier")
    change = (
        F.when(previous.isNull(), "created")
        .when(current.eqNullSafe(previous), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("deal_id", current.alias("_earlier")), "deal_id", "left"
    )
    return joined.select(*after.columns, change.alias("change"))
