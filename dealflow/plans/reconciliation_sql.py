"""DuckDB SQL equivalents of the mart-to-CRM reconciliation queries."""

from dealflow.plans.marts_sql import DEALS_SQL

REMOTE_MATCHES_SQL = f"""
SELECT order_id, title, status, value, EXISTS (
    FROM crm_deals r WHERE r.title IS NOT DISTINCT FROM d.title AND r.status IS NOT DISTINCT FROM d.status
        AND r.value IS NOT DISTINCT FROM d.value) AS found
FROM ({DEALS_SQL}) d
"""

_ORDER_AGGREGATES = """order_id, count(*) AS deals, sum(value)::BIGINT AS total,
    list_sort(list(json_array(title, status, value)::VARCHAR)) AS content"""

ORDER_RECONCILIATION_SQL = f"""
SELECT order_id, coalesce(l.deals, 0) AS local_deals, coalesce(r.deals, 0) AS remote_deals,
    l.total AS local_value, r.total AS remote_value,
    CASE WHEN r.deals IS NULL THEN 'unpublished' WHEN l.deals IS NULL THEN 'orphan'
        WHEN l.deals <> r.deals THEN 'count_differs' WHEN l.content <> r.content THEN 'content_differs'
        ELSE 'in_step' END AS finding
FROM (SELECT {_ORDER_AGGREGATES} FROM ({DEALS_SQL}) GROUP BY 1) l
FULL JOIN (SELECT {_ORDER_AGGREGATES} FROM crm_deals GROUP BY 1) r USING (order_id)
WHERE order_id IS NOT NULL
"""

DUPLICATE_DEALS_SQL = """
SELECT deal_id, order_id, first_value(deal_id) OVER by_age AS kept_deal_id,
    count(*) OVER (PARTITION BY order_id) AS copies,
    content = first_value(content) OVER by_age AS identical
FROM (SELECT *, json_array(title, status, value)::VARCHAR AS content FROM crm_deals WHERE order_id IS NOT NULL)
WINDOW by_age AS (PARTITION BY order_id ORDER BY added_at, deal_id)
QUALIFY deal_id <> kept_deal_id
"""
