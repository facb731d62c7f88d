"""Selective publishing of the mart to the CRM: only valid, missing or changed deals."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery, with_created_id
from dealflow.functions.deals import DEAL_FIELDS, build_payload
from dealflow.operators.checks import find_duplicate_values
from dealflow.operators.skew import (
    hot_key_threshold,
    repeat_rows,
    salted_join,
    with_match_flag,
)
from dealflow.plans.marts import build_deals_from_staging
from dealflow.plans.reconciliation import count_local_and_remote_deals
from dealflow.session import run_concurrently
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

_KEYED_FIELDS = ("order_id", *DEAL_FIELDS)


def with_rejection_reasons(deals: DataFrame) -> DataFrame:
    """Return each deal with its comma-separated rejection `reasons`, which are null for a valid deal.

    `deals` must include the mart's `customer_id` and `known_customer` columns.
    """
    flagged, _ = _flag_duplicate_order_ids(deals)
    rejection_rules = {
        "no_order_id": F.col("order_id").isNull(),
        "repeated_order_id": F.col("repeated"),
        "no_customer_id": F.col("customer_id").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("known_customer"),
        "no_status": F.col("status").isNull(),
        "no_title": F.col("title").isNull(),
        "no_value": F.col("value").isNull(),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    return flagged.select(*_KEYED_FIELDS, F.nullif(reasons, F.lit("")).alias("reasons"))


def publish_valid(
    deals: DataFrame, client: CrmClient, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Send valid deals, write rejected ones to `deal_quarantine`, and return the union of both."""
    validated = with_rejection_reasons(materialize(deals))
    is_valid = F.col("reasons").isNull()
    quarantined, sent = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("deal_quarantine").replace(validated.filter(~is_valid)),
        lambda: Delivery(warehouse, "valid_deals", client).send(
            validated.filter(is_valid).drop("reasons"), label=run_id
        ),
    )
    return quarantined.unionByName(
        sent.select(*_KEYED_FIELDS, "http_status"), allowMissingColumns=True
    )


def fingerprint_snapshot(snapshot: DataFrame) -> str:
    """Return a short hash that identifies a CRM snapshot regardless of row order."""
    return snapshot.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*snapshot.columns))))
    ).first()[0]


class RemoteState:
    """The `remote_deals` table: a CRM snapshot plus the changes sent since it was taken.

    Passing the same snapshot again keeps those changes and first resumes any interrupted publish.
    A different snapshot replaces the whole state, so it must be newer than the last publish.
    """

    def __init__(
        self,
        snapshot: DataFrame,
        warehouse: Warehouse,
        delivery: Delivery,
        fields: Sequence[str],
    ):
        self._table = warehouse.keyed_table("remote_deals", "deal_id")
        self._delivery = delivery
        self._fields = fields
        snapshot = snapshot.select("deal_id", *_KEYED_FIELDS).withColumn(
            "value", F.col("value").cast("bigint")
        )
        fingerprint = fingerprint_snapshot(snapshot)
        if fingerprint not in (version.label for version in self._table.versions()):
            self._table.replace(snapshot, label=fingerprint)
        if delivery.outbox.has(self._label()):
            self.publish(delivery.outbox.read_labelled(self._label()))

    def read(self) -> DataFrame:
        """Return the last known CRM state: deal_id, order_id, title, status and value."""
        return self._table.read()

    def publish(self, deals: DataFrame) -> None:
        """Update deals that have a `deal_id`, create the rest, and record the changes the CRM accepted.

        Any 2xx response means the CRM changed. A new deal with no readable id in its response gets a negative id.
        """
        sent = self._delivery.send(
            deals,
            label=self._label(),
            body=build_payload(self._fields),
            update_id=F.col("deal_id"),
        )
        accepted = with_created_id(
            sent.filter(F.col("http_status").between(200, 299)), "created_id"
        )
        placeholder_id = F.xxhash64("delivery_id", "request_no").bitwiseOR(
            F.lit(-(2**63))
        )
        deal_id = F.coalesce("deal_id", "created_id", placeholder_id)
        self._table.upsert(accepted.select(deal_id.alias("deal_id"), *_KEYED_FIELDS))

    def _label(self) -> str:
        """Return the label for a publish, derived from the table version it starts from."""
        return f"from-version-{self._table.versions()[-1].number}"


def publish_missing(
    deals: DataFrame, snapshot: DataFrame, client: CrmClient, warehouse: Warehouse
) -> DataFrame:
    """Create as many copies of each (title, status, value) as the CRM is missing, and return the counts.

    Remote deals are never updated or deleted. Once the CRM has accepted the new deals, a rerun sends nothing.
    """
    remote_state = RemoteState(
        snapshot, warehouse, Delivery(warehouse, "missing_deals", client), DEAL_FIELDS
    )
    counts = count_local_and_remote_deals(deals, remote_state.read(), DEAL_FIELDS)
    missing_counts = counts.withColumn(
        "created", F.col("local_deals") - F.col("remote_deals")
    ).filter("created > 0")
    missing_deals = warehouse.table("missing_deals").replace(missing_counts)
    null_id = F.lit(None).cast("bigint")
    deals_to_create = repeat_rows(missing_deals, F.col("created")).select(*DEAL_FIELDS)
    remote_state.publish(
        deals_to_create.withColumns({"deal_id": null_id, "order_id": null_id})
    )
    return missing_deals


def plan_upserts(deals: DataFrame, remote_deals: DataFrame) -> DataFrame:
    """Return each deal with the `action` needed to sync it to the CRM and the `deal_id` to keep or update.

    Deals with a null field or a duplicate order id are skipped. If an order has several remote deals,
    the one with the lowest id is matched.
    """
    deduplicated_remote = (
        remote_deals.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("deal_id").alias("deal_id"),
            F.min_by(F.struct(*DEAL_FIELDS), "deal_id").alias("held"),
        )
    )
    flagged, skew_source = _flag_duplicate_order_ids(deals)
    should_skip = reduce(or_, map(F.isnull, _KEYED_FIELDS), F.col("repeated"))
    action = (
        F.when(should_skip, "skip")
        .when(F.col("deal_id").isNull(), "create")
        .when(F.struct(*DEAL_FIELDS) == F.col("held"), "keep")
        .otherwise("update")
    )
    return salted_join(
        flagged, deduplicated_remote, "order_id", skew_of=skew_source
    ).select(
        *_KEYED_FIELDS,
        action.alias("action"),
        F.when(~should_skip, F.col("deal_id")).alias("deal_id"),
    )


def upsert_deals(
    deals: DataFrame, snapshot: DataFrame, client: CrmClient, warehouse: Warehouse
) -> DataFrame:
    """Upsert remote deals by order id and return the plan stored in `upsert_plan`."""
    remote_state = RemoteState(
        snapshot, warehouse, Delivery(warehouse, "upsert", client), _KEYED_FIELDS
    )
    plan = warehouse.table("upsert_plan").replace(
        plan_upserts(materialize(deals), remote_state.read())
    )
    remote_state.publish(plan.filter(F.col("action").isin("create", "update")))
    return plan


def _flag_duplicate_order_ids(deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deals with duplicate order ids flagged, and the DataFrame to sample for hot keys when joining them.

    Materializing the duplicate ids gives Spark their size, so a small set is joined without shuffling the deals.
    Their counts also show whether any id, including null, can be hot. Only then are the deals rescanned for a sample.
    """
    observation = Observation()
    is_hot_key = F.col("occurrences") >= hot_key_threshold(deals.sparkSession)
    counts = find_duplicate_values(deals, "order_id", with_null=True)
    duplicate_ids = materialize(
        counts.observe(observation, F.count_if(is_hot_key).alias("frequent_ids"))
    )
    skew_source = (
        deals if observation.get["frequent_ids"] else duplicate_ids.filter(is_hot_key)
    )
    return (
        with_match_flag(
            deals, duplicate_ids, "order_id", "repeated", skew_of=skew_source
        ),
        skew_source,
    )


def publish_valid_deals(
    spark: SparkSession,
    data_dir: str,
    client: CrmClient,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish valid deals and quarantine the rest with rejection reasons, instead of blocking the whole batch."""
    deals = build_deals_from_staging(spark, data_dir, "customer_id", "known_customer")
    return publish_valid(deals, client, Warehouse(spark, warehouse), run_id)


def publish_missing_deals(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Create only the deals missing from the CRM, making the daily reload idempotent without an order key."""
    deals = build_deals_from_staging(spark, data_dir)
    snapshot = read_table(spark, data_dir, "crm_deals")
    return publish_missing(deals, snapshot, client, Warehouse(spark, warehouse))


def upsert_remote_deals(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Sync the CRM by order id, creating missing deals and updating changed ones."""
    deals = build_deals_from_staging(spark, data_dir)
    snapshot = read_table(spark, data_dir, "crm_deals")
    return upsert_deals(deals, snapshot, client, Warehouse(spark, warehouse))
