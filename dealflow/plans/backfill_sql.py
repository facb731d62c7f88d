"""DuckDB reference query for the daily changes, recomputing each deal from all rows loaded by each run date."""

from dealflow.plans.marts_sql import CUSTOMER_TITLES_SQL, DEAL_STATUS_SQL

DAILY_CHANGES_SQL = f"""
WITH days AS (
    SELECT order_id, loaded_on AS run_date FROM order_updates UNION SELECT order_id, loaded_on FROM stg_payments
), latest AS (
    SELECT d.order_id, run_date, customer_id, NOT is_deleted AS live, {DEAL_STATUS_SQL} AS status
    FROM days d JOIN order_updates u ON d.order_id = u.order_id AND loaded_on <= run_date
    QUALIFY row_number() OVER (PARTITION BY d.order_id, run_date ORDER BY updated_at DESC, update_id DESC) = 1
), paid AS (
    SELECT d.order_id, run_date, round(2 * sum(amount))::BIGINT AS value
    FROM days d JOIN stg_payments p ON d.order_id = p.order_id AND loaded_on <= run_date GROUP BY ALL
), deals AS (
    SELECT *, if(live, json_array(title, status, value)::VARCHAR, NULL) AS deal,
        lag(deal) OVER (PARTITION BY order_id ORDER BY run_date) AS earlier
    FROM latest LEFT JOIN paid USING (order_id, run_date)
    LEFT JOIN (SELECT customer_id, min(title) AS title FROM ({CUSTOMER_TITLES_SQL}) GROUP BY ALL) USING (customer_id)
)
SELECT run_date, order_id,
    CASE WHEN earlier IS NULL THEN 'create' WHEN deal IS NULL THEN 'remove' ELSE 'update' END AS action,
    if(live, title, NULL) AS title, if(live, status, NULL) AS status, if(live, value, NULL) AS value
FROM deals WHERE deal IS DISTINCT FROM earlier
"""
