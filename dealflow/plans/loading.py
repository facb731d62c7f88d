"""Load deal file lines into the CRM. Identical lines represent different orders, so they are not deduplicated.

An interrupted load resumes with its original idempotency keys when restarted on the same lines.
"""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery, delivery_tables, outcome_schema
from dealflow.functions.deals import DEAL_FIELDS
from dealflow.functions.text import is_blank
from dealflow.operators.sequences import OrderedGroups
from dealflow.operators.skew import salted_join
from dealflow.plans.marts import build_deals_from_staging
from dealflow.session import cached, run_concurrently
from dealflow.sources.csv_lines import read_lines
from dealflow.sources.deal_files import (
    DealExport,
    get_malformed_lines,
    parse_deal_lines,
    get_well_formed_deals,
)
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse


def load_lines(
    lines: DataFrame,
    client: CrmClient,
    warehouse: Warehouse,
    name: str = "load",
    label: str | None = None,
) -> DataFrame:
    """Create a deal from each well-formed line and return the outcomes appended to `{name}_outcomes`.

    Malformed lines are appended to `{name}_quarantine` and blank lines are skipped. Without a `label`, rerunning
    a completed load resends its lines. Resuming an interrupted load does not append duplicates.
    """
    delivery = Delivery(warehouse, name, client)
    with cached(parse_deal_lines(lines.filter(~is_blank("line")))) as parsed:
        deals = parsed.filter("well_formed").drop("line", "well_formed")
        malformed = parsed.filter("NOT well_formed")
        label = label or delivery.label_for(deals)
        _, outcomes = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(f"{name}_quarantine").append(
                malformed.select(*lines.columns), label
            ),
            lambda: delivery.send(deals, label=label),
        )
    return outcomes


def load_files(
    path: str, client: CrmClient, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Load a deal file, or all files under a directory, and return the outcome for each deal.

    If `path` is a warehouse's `deal_export`, this loads the current export, preserving line breaks in titles.
    """
    export = DealExport.at(warehouse.spark, path)
    if export.was_begun():
        delivery = Delivery(warehouse, "load", client)
        records = export.read()
        # Re-exporting changes the file names, so identify an interrupted load by its deals only.
        label = label or delivery.label_for(records)
        outcomes = delivery.send(
            records.select("_metadata.file_name", *DEAL_FIELDS), label=label
        )
    else:
        outcomes = load_lines(
            read_lines(warehouse.spark, path), client, warehouse, label=label
        )
    return outcomes.select("file_name", *DEAL_FIELDS, "http_status", "ok", "response")


def export_and_load(
    deals: DataFrame, client: CrmClient, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Overwrite the export at the fixed path `deal_export` with `deals`, then load it into the CRM."""
    export = DealExport(warehouse)
    export.write(deals)
    return load_files(export.path, client, warehouse, run_id).select(
        *DEAL_FIELDS, "http_status", "ok"
    )


def load_by_export_date(
    lines: DataFrame, client_factory: Callable[[], CrmClient], warehouse: Warehouse
) -> DataFrame:
    """Send the well-formed lines in one load per `export_date`, oldest first. Returns all of `daily_load_outcomes`.

    Each load gets a new client from `client_factory`, which should read the token store (see `load_token_provider`).
    Interrupted loads resume first. Lines with an outcome are skipped; late-arriving lines for the same date are sent.
    """
    name = "daily_load"
    outbox, outcomes = delivery_tables(warehouse, name)
    for label in sorted(outbox.labels() - outcomes.labels()):
        Delivery(warehouse, name, client_factory()).send(
            outbox.read_labelled(label), label=label
        )
    lines = lines.select("line_id", "export_date", "line")
    if outcomes.exists():
        lines = lines.join(outcomes.read(), "line_id", "left_anti")
    pending = materialize(get_well_formed_deals(lines), partition_by="export_date")
    for (day,) in (
        pending.select("export_date").distinct().orderBy("export_date").collect()
    ):
        batch = pending.filter(F.col("export_date").eqNullSafe(day))
        Delivery(warehouse, name, client_factory()).send(
            batch, label=f"{day}-{uuid4().hex}"
        )
    return (
        outcomes.read()
        if outcomes.exists()
        else warehouse.spark.createDataFrame([], outcome_schema(pending.schema))
    )


def load_fail_fast(
    lines: DataFrame, client: CrmClient, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Send each file's lines in `line_id` order, stopping at that file's first malformed line.

    Every line gets a `state` in `strict_load_lines`: loaded, failed, blank, malformed or not_reached.
    A parallel scan finds each file's first malformed line, so only the requests within a file are sequential.
    """
    lines = lines.select("line_id", "file_name", "line")
    first_malformed = materialize(
        get_malformed_lines(lines)
        .groupBy("file_name")
        .agg(F.min("line_id").alias("stop"))
    )
    skip_reason = (
        F.when(F.col("line_id") == F.col("stop"), "malformed")
        .when(F.col("line_id") > F.col("stop"), "not_reached")
        .when(is_blank("line"), "blank")
    )
    classified = salted_join(lines, first_malformed, "file_name").withColumn(
        "state", skip_reason
    )
    pending = get_well_formed_deals(
        classified.filter(F.col("state").isNull()).select(*lines.columns)
    )
    pending = OrderedGroups(lines, ["file_name"], ["line_id"]).numbered(
        pending, "send_no"
    )
    sent = Delivery(warehouse, "strict_load", client).send(
        pending, label=run_id, in_order=("file_name", "send_no")
    )
    states = sent.select(
        "line_id",
        "file_name",
        F.when(F.col("ok"), "loaded").otherwise("failed").alias("state"),
        "send_no",
    )
    skipped = classified.filter(F.col("state").isNotNull()).select(
        "line_id", "file_name", "state"
    )
    return warehouse.table("strict_load_lines").append(
        states.unionByName(skipped, allowMissingColumns=True), run_id
    )


def resume_load(
    lines: DataFrame, request_log: DataFrame, client: CrmClient, warehouse: Warehouse
) -> DataFrame:
    """Send the well-formed lines not recorded as loaded in the request log or by a previous resumed load.

    Any resumed load that was itself interrupted is completed first, and its lines are not retried again in this call.
    """
    delivery = Delivery(warehouse, "resumed_load", client)
    recovered = [
        delivery.send(delivery.outbox.read_labelled(label), label=label)
        for label in delivery.interrupted()
    ]
    request_counts = request_log.groupBy("line_id").agg(
        F.count_distinct("request_id").alias("earlier_requests"),
        F.count_if(F.col("http_status").isin(*client.success_codes)).alias("successes"),
    )
    pending = (
        lines.select("line_id", "line")
        .join(request_counts, "line_id", "left")
        .filter(F.zeroifnull("successes") == 0)
        .select(
            "line_id",
            "line",
            F.zeroifnull("earlier_requests").alias("earlier_requests"),
        )
    )
    if delivery.outcomes.exists():
        pending = pending.join(
            delivery.outcomes.read().filter("ok"), "line_id", "left_anti"
        )
    for outcomes in recovered:
        pending = pending.join(outcomes, "line_id", "left_anti")
    outcomes = reduce(
        DataFrame.unionByName, recovered, delivery.send(get_well_formed_deals(pending))
    )
    return outcomes.select(
        "line_id", *DEAL_FIELDS, "earlier_requests", "http_status", "ok"
    )


def load_deal_files_in_order(
    spark: SparkSession,
    data_dir: str,
    client: CrmClient,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the deal files in fail-fast mode. Deals before a file's first malformed line remain published."""
    return load_fail_fast(
        read_table(spark, data_dir, "deal_lines"),
        client,
        Warehouse(spark, warehouse),
        run_id,
    )


def resume_deal_load(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Resume interrupted or partially failed loads without resending lines that already loaded."""
    lines, request_log = (
        read_table(spark, data_dir, name) for name in ("deal_lines", "publish_log")
    )
    return resume_load(lines, request_log, client, Warehouse(spark, warehouse))


def publish_latest_export(
    spark: SparkSession,
    data_dir: str,
    client: CrmClient,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export the deals and publish only that export's files, preserving line breaks in titles."""
    return export_and_load(
        build_deals_from_staging(spark, data_dir),
        client,
        Warehouse(spark, warehouse),
        run_id,
    )


def publish_lines(
    spark: SparkSession,
    data_dir: str,
    client: CrmClient,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish deal lines within the client's rate limit, handling token expiry and throttling, and count attempts."""
    deals = get_well_formed_deals(
        read_table(spark, data_dir, "deal_lines").select("line_id", "line")
    )
    outcomes = Delivery(Warehouse(spark, warehouse), "line_load", client).send(
        deals, label=run_id
    )
    return outcomes.select("line_id", "attempts", "http_status", "ok")
