"""DuckDB reference query for the cleanup action taken on each duplicate deal."""

from dealflow.plans.reconciliation_sql import DUPLICATE_DEALS_SQL

DELETION_PLAN_SQL = f"SELECT *, if(identical, 'delete', 'review') AS action FROM ({DUPLICATE_DEALS_SQL})"
