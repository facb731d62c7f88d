"""Reconcile the mart against a CRM snapshot. This module makes no API requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import DEAL_FIELDS
from dealflow.operators.skew import salted_join, with_match_flag
from dealflow.plans.marts import build_deals_from_staging
from dealflow.sources.inputs import read_table


def count_local_and_remote_deals(
    deals: DataFrame, remote: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count `local_deals` and `remote_deals` per combination of `fields`, treating nulls as equal.

    Aggregating a union needs only one shuffle, and partial aggregation reduces hot keys before that shuffle.
    """
    local = deals.select(*fields, F.lit(True).alias("is_local"))
    combined = local.unionByName(remote.select(*fields, F.lit(False).alias("is_local")))
    return combined.groupBy(*fields).agg(
        F.count_if("is_local").alias("local_deals"),
        F.count_if(~F.col("is_local")).alias("remote_deals"),
    )


def flag_remote_matches(
    deals: DataFrame, remote: DataFrame, fields: Sequence[str] = DEAL_FIELDS
) -> DataFrame:
    """Add a `found` flag that is true if any remote deal matches on all `fields`, using null-safe equality."""
    return with_match_flag(
        deals, remote, fields, "found", null_safe=True, costly_left=True
    )


def reconcile_by_order(deals: DataFrame, remote: DataFrame) -> DataFrame:
    """Return local and remote deal counts and values per order id, classifying differences in `finding`."""
    deal_counts = count_local_and_remote_deals(
        deals, remote, ("order_id", *DEAL_FIELDS)
    ).filter(F.isnotnull("order_id"))
    local_count = F.col("local_deals")
    remote_count = F.col("remote_deals")
    orders = deal_counts.groupBy("order_id").agg(
        F.sum(local_count).alias("local_deals"),
        F.sum(remote_count).alias("remote_deals"),
        F.sum(F.col("value") * F.nullifzero(local_count)).alias("local_value"),
        F.sum(F.col("value") * F.nullifzero(remote_count)).alias("remote_value"),
        F.bool_or(local_count != remote_count).alias("drifted"),
    )
    finding = (
        F.when(remote_count == 0, "unpublished")
        .when(local_count == 0, "orphan")
        .when(local_count != remote_count, "count_differs")
        .when(F.col("drifted"), "content_differs")
        .otherwise("in_step")
    )
    return orders.withColumn("finding", finding).drop("drifted")


def find_duplicate_deals(remote: DataFrame) -> DataFrame:
    """Return all but the earliest remote deal per order, with the retained deal's id and an `identical` flag.

    Deals without an order id never count as duplicates, since different orders can have the same field values.
    """
    deals_with_order_id = remote.filter(F.col("order_id").isNotNull())
    content = F.struct(*DEAL_FIELDS)
    duplicate_groups = (
        deals_with_order_id.groupBy("order_id")
        .agg(
            F.min(F.struct("added_at", "deal_id", content.alias("content"))).alias(
                "kept"
            ),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        salted_join(deals_with_order_id, duplicate_groups, "order_id", "inner")
        .filter(F.col("deal_id") != F.col("kept.deal_id"))
        .select(
            "deal_id",
            "order_id",
            F.col("kept.deal_id").alias("kept_deal_id"),
            "copies",
            (content == F.col("kept.content")).alias("identical"),
        )
    )


def deal_lookup(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = DEAL_FIELDS
) -> DataFrame:
    """Flag whether each deal already has a match in the CRM."""
    return flag_remote_matches(
        build_deals_from_staging(spark, data_dir),
        read_table(spark, data_dir, "crm_deals"),
        fields,
    )


def reconcile_remote_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CRM by order for unpublished orders, orphan deals, duplicates and content drift."""
    return reconcile_by_order(
        build_deals_from_staging(spark, data_dir),
        read_table(spark, data_dir, "crm_deals"),
    )


def duplicate_remote_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate CRM deals created by repeated loads."""
    return find_duplicate_deals(read_table(spark, data_dir, "crm_deals"))
