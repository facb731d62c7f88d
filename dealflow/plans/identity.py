"""Customer identity resolution by name, the only customer attribute on a CRM deal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import deal_title
from dealflow.functions.text import normalize_text, is_blank
from dealflow.operators.checks import find_duplicate_values
from dealflow.operators.components import connected_components
from dealflow.operators.near_matches import find_one_edit_pairs
from dealflow.operators.skew import salted_join, with_match_flag
from dealflow.plans.marts import get_customer_titles
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize


def find_shared_titles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the titles shared by multiple customer ids, with the order row count for each."""
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_rows"))
    return (
        salted_join(
            get_customer_titles(customers).distinct(),
            order_counts,
            "customer_id",
            skew_of=customers,
        )
        .groupBy("title")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
            F.zeroifnull(F.sum("order_rows")).alias("order_rows"),
        )
        .filter(F.col("customers") > 1)
    )


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers linked by shared names, returning each id with its group's minimum id and size.

    Each customer is linked only to the minimum id with the same name, so common names don't cause a pairwise blowup.
    """
    accounts = customers.filter(F.col("customer_id").isNotNull())
    names = accounts.filter(~is_blank("last_name") & ~is_blank("first_name")).select(
        F.col("customer_id").alias("b"), normalize_text(deal_title()).alias("name")
    )
    shared_names = (
        names.groupBy("name")
        .agg(F.min("b").alias("a"), F.max("b").alias("highest"))
        .filter("a < highest")
    )
    components = connected_components(salted_join(names, shared_names, "name", "inner"))

    customer_ids = accounts.select("customer_id").distinct()
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_members = salted_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customer_ids.join(group_members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def fuzzy_match_customers(crm_deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each deal without an order id to the customers with the closest title, within edit distance 1.

    Case and spacing are normalized. Matching runs once per distinct title, and only titles without an
    exact match are fuzzy matched.
    """
    deals = crm_deals.filter(F.col("order_id").isNull()).select(
        "deal_id", normalize_text("title").alias("typed")
    )
    title_groups = materialize(_group_customers_by_title(customers))
    agg_exprs = [
        F.min("customer_id").alias("customer_id"),
        F.sum("customers").alias("customers"),
    ]
    customer_titles = title_groups.groupBy("title").agg(*agg_exprs)
    deal_titles = deals.select("typed").filter(F.col("typed") != "").distinct()
    joined = materialize(
        deal_titles.join(
            customer_titles.withColumnRenamed("title", "typed"), "typed", "left"
        )
    )

    exact_matches = joined.filter(F.col("customers").isNotNull()).withColumn(
        "distance", F.lit(0)
    )
    unmatched = joined.filter(F.col("customers").isNull()).select("typed")
    fuzzy_matches = (
        salted_join(
            title_groups,
            find_one_edit_pairs(unmatched, customer_titles.select("title")),
            "title",
            "inner",
        )
        .select("typed", "customer_id", "customers")
        .distinct()
        .groupBy("typed")
        .agg(*agg_exprs)
        .withColumn("distance", F.lit(1))
    )
    return salted_join(deals, exact_matches.unionByName(fuzzy_matches), "typed").select(
        "deal_id",
        "customer_id",
        "distance",
        F.zeroifnull("customers").alias("customers"),
    )


def _group_customers_by_title(customers: DataFrame) -> DataFrame:
    """Aggregate customers by normalized title into a minimum `customer_id` and a `customers` count.

    Customers with a single title collapse to one row per title, so common names don't fan out later joins.
    The rest keep their own rows, so a customer matched through two titles can be deduplicated.
    """
    titles = (
        get_customer_titles(customers)
        .withColumn("title", normalize_text("title"))
        .filter("title != ''")
        .distinct()
    )
    multi_title_ids = find_duplicate_values(titles, "customer_id")
    return (
        with_match_flag(
            titles, multi_title_ids, "customer_id", "has_several", skew_of=customers
        )
        .groupBy(
            "title", F.when(F.col("has_several"), F.col("customer_id")).alias("alone")
        )
        .agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("customers"))
        .drop("alone")
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles shared by different customers, whose deals are indistinguishable in the CRM."""
    customers, orders = (
        read_table(spark, data_dir, name) for name in ("stg_customers", "stg_orders")
    )
    return find_shared_titles(customers, orders)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared names, for review."""
    return build_identity_groups(read_table(spark, data_dir, "stg_customers"))


def match_deals_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match CRM deals that have no order id to customers by title."""
    crm_deals, customers = (
        read_table(spark, data_dir, name) for name in ("crm_deals", "stg_customers")
    )
    return fuzzy_match_customers(crm_deals, customers)
