"""Reports built from recorded responses to CRM deal listing requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.chains import traverse_chains
from dealflow.operators.sequences import OrderedGroups
from dealflow.sources.inputs import read_table
from dealflow.sources.listing_pages import (
    parse_pages,
    explode_page_deals,
    extract_deal_observations,
)
from dealflow.sources.scratch import materialize

# Cursors are prefixed with a marker, reserving the empty key for the first page, which has no cursor.
_FIRST_PAGE = ""
_CURSOR_MARKER = "@"


def extract_deals_and_errors(pages: DataFrame) -> DataFrame:
    """Return one row per deal on each valid page, and one row with the `problem` for each invalid page."""
    parsed = parse_pages(pages).filter(
        F.col("problem").isNotNull() | (F.size("deals") > 0)
    )
    exploded = explode_page_deals(parsed, "page_id", "problem", outer=True)
    return exploded.select(*exploded.drop("problem").columns, "problem")


def summarize_pagination(pages: DataFrame) -> DataFrame:
    """Report how each listing's cursor chain ends, with counts of reachable and unreachable pages.

    `ending` is complete, loop, failed (the next page was requested but had no valid response) or missing (it
    was never requested). If a cursor has multiple valid responses, the first is used.
    """
    valid_page_id = F.when(F.col("problem").isNull(), F.col("page_id"))
    cursor_key = F.coalesce(
        F.concat(F.lit(_CURSOR_MARKER), "request_cursor"), F.lit(_FIRST_PAGE)
    )
    links = materialize(
        parse_pages(pages)
        .groupBy(F.col("listing_id").alias("chain"), cursor_key.alias("key"))
        .agg(
            F.min(valid_page_id).alias("page_id"),
            F.min_by(
                F.concat(F.lit(_CURSOR_MARKER), "next_cursor"), valid_page_id
            ).alias("next_key"),
        )
    )
    end_status = (
        F.when(F.col("page_id").isNull(), "failed")
        .when(F.col("next_key").isNull(), "complete")
        .otherwise("loop")
    )
    chain_summaries = (
        traverse_chains(links, _FIRST_PAGE)
        .join(links.withColumn("ending", end_status), ["chain", "key"], "left")
        .groupBy("chain")
        .agg(
            F.coalesce(F.max_by("ending", "step"), F.lit("missing")).alias("ending"),
            F.count("page_id").alias("pages_reached"),
            F.max_by(
                "page_id", F.when(F.col("page_id").isNotNull(), F.col("step"))
            ).alias("last_page_id"),
        )
    )
    page_counts = links.groupBy("chain").agg(F.count("page_id").alias("pages"))
    return (
        chain_summaries.join(page_counts, "chain")
        .withColumn("pages_unreached", F.col("pages") - F.col("pages_reached"))
        .withColumnRenamed("chain", "listing_id")
        .drop("pages")
    )


def detect_deal_changes(pages: DataFrame) -> DataFrame:
    """Return each observation of a deal whose status or value differs from the previous observation."""
    sort_cols = ["fetched_at", "page_id", "deal_no"]
    observations = materialize(
        extract_deal_observations(pages).select(
            "deal_id", *sort_cols, F.struct("status", "value").alias("new")
        )
    )
    by_deal = OrderedGroups(observations, ["deal_id"], sort_cols)
    changes = by_deal.annotate(observations, previous={"old": F.col("new")}).filter(
        F.col("old") != F.col("new")
    )
    return by_deal.numbered(changes, "change_no").select(
        "deal_id",
        F.col("change_no").cast("int"),
        F.col("fetched_at").alias("seen_at"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )


def parse_deal_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded listing responses into typed deals, flagging HTTP errors and malformed bodies."""
    return extract_deals_and_errors(read_table(spark, data_dir, "deal_pages"))


def audit_listing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recorded listing is complete and, if not, where pagination stopped."""
    return summarize_pagination(read_table(spark, data_dir, "deal_pages"))


def remote_deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect what changed in the CRM between the recorded listings."""
    return detect_deal_changes(read_table(spark, data_dir, "deal_pages"))
