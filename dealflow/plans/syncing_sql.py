"""DuckDB SQL for the expected results of selective publishing to the sandbox."""

from dealflow.crm.sandbox_sql import VALIDATING_STATUS_SQL
from dealflow.plans.marts_sql import DEALS_SQL

VALID_AND_REJECTED_DEALS_SQL = f"""
SELECT *, CASE WHEN reasons IS NULL THEN {VALIDATING_STATUS_SQL} END AS http_status
FROM (
    SELECT order_id, title, status, value, nullif(concat_ws(',',
        if(order_id IS NULL, 'no_order_id', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'repeated_order_id', NULL),
        if(customer_id IS NULL, 'no_customer_id', NULL),
        if(customer_id IS NOT NULL AND NOT EXISTS (FROM stg_customers c WHERE c.customer_id = d.customer_id),
            'unknown_customer', NULL),
        if(status IS NULL, 'no_status', NULL),
        if(title IS NULL, 'no_title', NULL),
        if(value IS NULL, 'no_value', NULL)), '') AS reasons
    FROM ({DEALS_SQL}) d
)
"""

MISSING_COPIES_SQL = f"""
SELECT l.*, coalesce(r.held, 0) AS remote_deals, local_deals - remote_deals AS created
FROM (SELECT title, status, value, count(*) AS local_deals FROM ({DEALS_SQL}) GROUP BY ALL) l
LEFT JOIN (SELECT title, status, value, count(*) AS held FROM crm_deals GROUP BY ALL) r
    ON l.title IS NOT DISTINCT FROM r.title AND l.status IS NOT DISTINCT FROM r.status
    AND l.value IS NOT DISTINCT FROM r.value
WHERE created > 0
"""

UPSERT_PLAN_SQL = f"""
SELECT d.order_id, d.title, d.status, d.value,
    CASE WHEN d.order_id IS NULL OR d.title IS NULL OR d.status IS NULL OR d.value IS NULL
            OR count(*) OVER (PARTITION BY d.order_id) > 1 THEN 'skip'
        WHEN r.deal_id IS NULL THEN 'create'
        WHEN d.title = r.title AND d.status = r.status AND d.value = r.value THEN 'keep'
        ELSE 'update' END AS action,
    CASE WHEN action IN ('keep', 'update') THEN r.deal_id END AS deal_id
FROM ({DEALS_SQL}) d
LEFT JOIN (FROM crm_deals QUALIFY deal_id = min(deal_id) OVER (PARTITION BY order_id)) r
    ON d.order_id = r.order_id
"""
