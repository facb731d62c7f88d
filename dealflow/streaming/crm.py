"""CRM streaming jobs that process incoming hand-off files, the request log and listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.functions.deals import DEAL_FIELDS
from dealflow.plans.loading import load_lines
from dealflow.sources.listing_pages import parse_pages, extract_deal_observations
from dealflow.sources.warehouse import Warehouse
from dealflow.streaming.copies import deduplicate_stream
from dealflow.streaming.runner import Flow, read_stream, run, read_line_stream


def publish_landed_files(
    path: str, client: CrmClient, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Publish hand-off files in `path` not completed by an earlier run, and return per-file totals for all runs.

    Each line's outcome is appended to `landing_outcomes`, and malformed lines to `landing_quarantine`.
    """

    def write_batch(lines: DataFrame, label: str) -> None:
        load_lines(lines, client, warehouse, "landing", label)

    outcomes = warehouse.table("landing_outcomes")
    quarantine = warehouse.table("landing_quarantine")
    line_stream = read_line_stream(warehouse.spark, path)
    run(
        warehouse,
        Flow("landing", line_stream, [outcomes, quarantine], write_batch),
        every=every,
    )
    return (
        outcomes.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("ok").alias("loaded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.count_if(F.col("ok").isNull()).alias("malformed"),
            F.zeroifnull(F.sum(F.when(F.col("ok"), F.col("value")))).alias(
                "loaded_value"
            ),
        )
    )


def monitor_errors(
    request_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Upsert request and failure counts into `error_spans`, using five-minute windows that slide every minute.

    Requests are deduplicated and windowed by event time (`sent_at`), so late rows update stored windows.
    """
    status = F.col("http_status")
    window_metrics = (
        deduplicate_stream(
            request_log.select("request_id", "sent_at", "http_status"), "request_id"
        )
        .groupBy(
            F.window("sent_at", "5 minutes", "1 minute")["start"].alias("span_start")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~status.eqNullSafe(200)).alias("failed"),
            F.count_if(status == 401).alias("unauthorised"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.isNull()).alias("timeouts"),
        )
        .withColumn("error_rate", F.col("failed") / F.col("requests"))
    )
    table = warehouse.keyed_table("error_spans", "span_start")
    run(warehouse, Flow.upserting(window_metrics, table), every=every)
    return table.read()


def maintain_mirror(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Upsert each deal's latest observation into `deal_mirror`, and append invalid pages to `page_quarantine`."""
    deals = (
        extract_deal_observations(pages)
        .groupBy("deal_id")
        .agg(
            F.max_by(
                F.struct(*DEAL_FIELDS), F.struct("fetched_at", "page_id", "deal_no")
            ).alias("newest"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("sightings"),
        )
        .select("deal_id", "newest.*", "first_seen_at", "last_seen_at", "sightings")
    )
    invalid_pages = (
        parse_pages(pages)
        .filter(F.col("problem").isNotNull())
        .select(*pages.columns, "problem")
    )
    mirror = warehouse.keyed_table("deal_mirror", "deal_id")
    quarantine = warehouse.table("page_quarantine")
    run(
        warehouse,
        Flow.upserting(deals, mirror),
        Flow.appending(invalid_pages, quarantine),
        every=every,
    )
    return mirror.read()


def stream_publish_errors(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the error rates of running loads from new publish log rows."""
    return monitor_errors(
        read_stream(spark, data_dir, "publish_log"), Warehouse(spark, warehouse), every
    )


def stream_remote_deal_mirror(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the local mirror of CRM deals from new listing pages."""
    return maintain_mirror(
        read_stream(spark, data_dir, "deal_pages"), Warehouse(spark, warehouse), every
    )
