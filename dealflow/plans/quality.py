"""Run the declared data quality checks and list their violations."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import DEFAULT_RULES, DealRules
from dealflow.operators.checks import (
    AcceptedValues,
    Relationship,
    Tables,
    Unique,
    check_report,
    find_null_violations,
)
from dealflow.plans.catalog import all_models
from dealflow.plans.marts import build_models, with_customers
from dealflow.sources.inputs import Staging, read_staging, read_table
from dealflow.sources.warehouse import Warehouse


class CheckResult(NamedTuple):
    """The stored check report and the number of failed checks."""

    report: DataFrame
    failed: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed, allowing the models to be exported."""
        return self.failed == 0


def check_models(
    tables: Tables, warehouse: Warehouse, rules: DealRules = DEFAULT_RULES
) -> CheckResult:
    """Run every declared check and write the results to the `check_report` table, even if checks fail."""
    report = warehouse.table("check_report").replace(
        check_report(all_models(rules), tables).coalesce(1)
    )
    return CheckResult(report, report.filter(~F.col("passed")).count())


def build_and_check(
    staging: Staging, warehouse: Warehouse, rules: DealRules = DEFAULT_RULES
) -> CheckResult:
    """Build and overwrite the three mart tables, then run the checks on the stored data."""
    marts = build_models(
        staging, rules, lambda name, df: warehouse.table(name).replace(df)
    )
    return check_models(marts, warehouse, rules)


def offenders(tables: Tables, check_type: type) -> Iterator[tuple[str, DataFrame]]:
    """Yield the column name and violations, tagged with `model`, for each declared check of `check_type`."""
    for model in all_models():
        for column, check in model.checks(check_type):
            violations = check.offenders(tables[model.name], column, tables)
            yield column, violations.withColumn("model", F.lit(model.name))


def _build_models_without_amounts(spark: SparkSession, data_dir: str) -> Tables:
    """Build the three marts for checks that don't use amounts. The payments join never adds or drops rows."""
    customers, orders = (
        read_table(spark, data_dir, name) for name in ("stg_customers", "stg_orders")
    )
    return {
        "customers_mart": customers,
        "orders_mart": orders,
        "deal_mart": with_customers(orders, customers),
    }


def build_and_check_models(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the three marts and report the failure count for each declared check."""
    return build_and_check(
        read_staging(spark, data_dir), Warehouse(spark, warehouse)
    ).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List not-null violations, one for each null required column in each mart row."""
    tables = build_models(read_staging(spark, data_dir))
    tables["customers_mart"] = tables["customers_mart"].withColumn(
        "order_id", F.lit(None).cast("bigint")
    )
    null_violations = (
        find_null_violations(model, tables[model.name]).select(
            F.lit(model.name).alias("model"), "column_name", "order_id", "customer_id"
        )
        for model in all_models()
    )
    return reduce(DataFrame.unionByName, null_violations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate key values in each mart."""
    duplicate_keys = (
        violations.select(
            "model",
            F.lit(column).alias("column_name"),
            F.col(column).alias("key_value"),
            "occurrences",
        )
        for column, violations in offenders(
            _build_models_without_amounts(spark, data_dir), Unique
        )
    )
    return reduce(DataFrame.unionByName, duplicate_keys)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order statuses outside the accepted values, with their occurrence counts per mart."""
    invalid_statuses = (
        violations.select("model", "status", "occurrences")
        for _, violations in offenders(
            _build_models_without_amounts(spark, data_dir), AcceptedValues
        )
    )
    return reduce(DataFrame.unionByName, invalid_statuses)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mart rows that reference a nonexistent customer."""
    orphans = (
        violations.select("model", "order_id", "customer_id", "order_date")
        for _, violations in offenders(
            _build_models_without_amounts(spark, data_dir), Relationship
        )
    )
    return reduce(DataFrame.unionByName, orphans)
