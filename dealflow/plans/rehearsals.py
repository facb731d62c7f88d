"""Dry runs of the jobs that write to the CRM, to preview what they would do with the input tables.

A sandbox client stands in for the CRM. Each dry run uses a temporary warehouse, so its results can never cause
a real run to skip a deal.
"""

from pyspark.sql import DataFrame, SparkSession

from dealflow.crm.sandbox import accepting, sandbox_client
from dealflow.plans import cleanup, daily, loading, syncing


def dry_run_daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which stage the daily sync would reach on the staging tables."""
    return daily.daily_sync_gate(spark, data_dir, sandbox_client())


def dry_run_fail_fast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which lines a fail-fast load would send, and in what order."""
    return loading.load_deal_files_in_order(spark, data_dir, sandbox_client())


def dry_run_resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which lines a resumed load would send."""
    return loading.resume_deal_load(spark, data_dir, sandbox_client())


def dry_run_publish_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which deals would be published and which quarantined."""
    return syncing.publish_valid_deals(spark, data_dir, sandbox_client())


def dry_run_publish_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many copies of each deal would be created."""
    return syncing.publish_missing_deals(spark, data_dir, sandbox_client(accepting))


def dry_run_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which deals would be created, updated, left unchanged or skipped."""
    return syncing.upsert_remote_deals(spark, data_dir, sandbox_client(accepting))


def dry_run_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which duplicate deals would be deleted and which left for review."""
    return cleanup.remove_exact_copies(spark, data_dir, sandbox_client())
