"""Batch equivalents of the payment streaming jobs in DuckDB SQL."""

from dealflow.plans.marts_sql import METHOD_SUMS_SQL

DISTINCT_PAYMENT_TOTALS_SQL = f"""
SELECT order_id, count(*) AS payments, {METHOD_SUMS_SQL}, (2 * sum(amount))::DECIMAL(18,2) AS deal_value
FROM (SELECT DISTINCT * FROM stg_payments) WHERE order_id IS NOT NULL GROUP BY order_id
"""

PLACEMENT_MATCHES_SQL = """
SELECT update_id, u.order_id, updated_at AS placed_at, payment_id, paid_at, amount
FROM (SELECT DISTINCT * FROM order_updates WHERE NOT is_deleted AND status = 'placed') u
LEFT JOIN (SELECT DISTINCT * FROM stg_payments) p ON u.order_id = p.order_id
    AND paid_at BETWEEN updated_at - INTERVAL 1 HOUR AND updated_at + INTERVAL 24 HOUR
"""
