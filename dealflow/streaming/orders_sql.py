"""Batch equivalents of the order update streaming jobs in DuckDB SQL."""

from dealflow.plans.marts_sql import (
    ACCEPTED_STATUSES_SQL,
    CUSTOMER_TITLES_SQL,
    DEAL_STATUS_SQL,
    PAYMENT_TOTALS_SQL,
)

CURRENT_DEALS_SQL = f"""
SELECT order_id, update_id,
    (SELECT min(title) FROM ({CUSTOMER_TITLES_SQL}) c WHERE c.customer_id = u.customer_id) AS title,
    {DEAL_STATUS_SQL} AS status, round(2 * paid)::BIGINT AS value
FROM (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
) u
LEFT JOIN ({PAYMENT_TOTALS_SQL}) USING (order_id) WHERE NOT is_deleted
"""

FAILED_UPDATE_CHECKS_SQL = f"""
WITH live AS (SELECT DISTINCT * FROM order_updates WHERE NOT is_deleted)
SELECT update_id, order_id, 'customer_id' AS column_name, 'not_null' AS check_name
FROM live WHERE customer_id IS NULL
UNION ALL SELECT update_id, order_id, 'customer_id', 'relationships'
FROM live ANTI JOIN stg_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL SELECT update_id, order_id, 'status', 'accepted_values'
FROM live WHERE status NOT IN {ACCEPTED_STATUSES_SQL}
UNION ALL SELECT update_id, order_id, 'deal_status', 'not_null' FROM live WHERE {DEAL_STATUS_SQL} IS NULL
"""
