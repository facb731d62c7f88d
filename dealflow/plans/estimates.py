"""Approximate metrics based on sketches, which shuffle a fixed-size summary per task instead of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.dates import month_start
from dealflow.plans.marts import build_deals_from_staging
from dealflow.sources.inputs import read_table

# A theta sketch of 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond that.
_THETA_SIZE_LOG2 = 14
_RANK_ACCURACY = 10_000
_TRACKED_ITEMS_MULTIPLIER = 20
_TASKS_PER_MERGE = 256


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Return the order row count and approximate distinct customer count per month, per year and overall.

    Only monthly sketches are built from the rows; longer periods are unions of them. A theta sketch depends
    only on the set of values, so duplicates and row order don't affect the estimate.
    """
    partial_sketches = (
        orders.dropna(subset=["customer_id", "order_date"])
        .withColumn("merge_group", _merge_group())
        .groupBy(month_start("order_date").alias("period_start"), "merge_group")
        .agg(
            F.count("*").alias("order_rows"),
            F.theta_sketch_agg("customer_id", _THETA_SIZE_LOG2).alias("sketch"),
        )
    )
    merge_aggs = [
        F.zeroifnull(F.sum("order_rows")).alias("order_rows"),
        F.theta_union_agg("sketch", _THETA_SIZE_LOG2).alias("sketch"),
    ]
    monthly = partial_sketches.groupBy("period_start").agg(*merge_aggs)
    yearly = monthly.groupBy(F.trunc("period_start", "year").alias("period_start")).agg(
        *merge_aggs
    )
    return (
        monthly.withColumn("grain", F.lit("month"))
        .unionByName(yearly.withColumn("grain", F.lit("year")))
        .unionByName(
            monthly.agg(*merge_aggs).withColumn("grain", F.lit("total")),
            allowMissingColumns=True,
        )
        .select(
            "grain",
            "period_start",
            "order_rows",
            F.theta_sketch_estimate("sketch").alias("customers"),
        )
    )


def estimate_value_percentiles(
    deals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate deal value percentiles per status, with at most 0.01% rank error. Null values are ignored."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        deals.filter(F.col("value").isNotNull())
        .groupBy("status")
        .agg(
            F.count("*").alias("deals"),
            F.percentile_approx("value", fractions, _RANK_ACCURACY).alias("values"),
        )
        .select("status", "deals", F.posexplode("values").alias("place", "estimate"))
        .select(
            "status",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "deals",
            "estimate",
        )
    )


def estimate_frequent_titles(
    crm_deals: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return titles used by at least 1 / `support_denominator` of all deals, with an estimated `deals` count.

    The frequent-items sketch never undercounts, and overcounts by less than a fifth of the
    threshold, so no frequent title is missed and no rare title is reported.
    """
    max_tracked_items = F.lit(support_denominator * _TRACKED_ITEMS_MULTIPLIER)
    partial_sketches = (
        crm_deals.filter(F.col("title").isNotNull())
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("deals"),
            F.call_function(
                "approx_top_k_accumulate", F.col("title"), max_tracked_items
            ).alias("sketch"),
        )
    )
    sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked_items)
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * support_denominator)
    )
    # Unlike a global `agg`, grouping by a constant returns no row for empty input, which avoids an empty sketch.
    return (
        partial_sketches.groupBy(F.lit(True).alias("any_rows"))
        .agg(F.sum("deals").alias("all_deals"), sketch.alias("sketch"))
        .select(F.inline(top_k).alias("title", "deals"), "all_deals")
        .filter(F.col("deals") * support_denominator >= F.col("all_deals"))
    )


def flag_maybe_published_orders(orders: DataFrame, crm_deals: DataFrame) -> DataFrame:
    """Return each order id with `maybe_published`, which is false only if the order is definitely not in the CRM.

    Deduplicating the order ids requires a shuffle anyway. Including the CRM's ids in that shuffle is cheaper
    than building and joining a sketch of them, and is exact.
    """
    local_bit, crm_bit = 1, 2
    ids = orders.select("order_id", F.lit(local_bit).alias("side")).union(
        crm_deals.select("order_id", F.lit(crm_bit))
    )
    masks = ids.dropna().groupBy("order_id").agg(F.bit_or("side").alias("sides"))
    return masks.filter(F.col("sides") != crm_bit).select(
        "order_id", (F.col("sides") != local_bit).alias("maybe_published")
    )


def _merge_group() -> Column:
    """Group partitions for a two-stage sketch merge, so that no reducer receives a sketch from every task."""
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct customers ordered in each month, each year and overall."""
    return estimate_active_customers(read_table(spark, data_dir, "stg_orders"))


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of the deal value for each CRM status."""
    return estimate_value_percentiles(build_deals_from_staging(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent deal titles in the CRM."""
    return estimate_frequent_titles(read_table(spark, data_dir, "crm_deals"))


def approx_deal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each order as definitely absent from the CRM or probably present."""
    orders, crm_deals = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "crm_deals")
    )
    return flag_maybe_published_orders(orders, crm_deals)
