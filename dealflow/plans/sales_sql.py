"""DuckDB SQL equivalents of the sales reports."""

from dealflow.plans.marts_sql import CUSTOMER_TITLES_SQL, DEALS_SQL, ORDERS_MART_SQL

_MONTH = "date_trunc('month', order_date)::DATE"

CONTROL_TOTALS_SQL = f"""
SELECT ['month_status', 'month', 'status', 'total'][grouping(order_month, status) + 1] AS grain,
    order_month, status, count(*) AS deals, count(*) - count(value) AS unvalued,
    coalesce(sum(value), 0)::BIGINT AS total_value
FROM (SELECT *, {_MONTH} AS order_month FROM ({DEALS_SQL})) GROUP BY CUBE (order_month, status)
"""

METHOD_SHARES_SQL = f"""
WITH months AS (
    SELECT {_MONTH} AS order_month,
        if(payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card'), payment_method, 'other')
            AS payment_method,
        sum(amount) AS amount
    FROM stg_orders JOIN stg_payments USING (order_id)
    WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
), shares AS (
    SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY order_month), 0) AS share FROM months
)
SELECT s.*, s.share - earlier.share AS share_change
FROM shares s LEFT JOIN shares earlier
    ON s.payment_method = earlier.payment_method AND s.order_month = earlier.order_month + INTERVAL 1 MONTH
"""

TOP_CUSTOMERS_SQL = f"""
SELECT order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY won_value DESC, customer_id))::INT AS place,
    customer_id, (SELECT min(title) FROM ({CUSTOMER_TITLES_SQL}) c WHERE c.customer_id = w.customer_id) AS title,
    won_orders, won_value
FROM (
    SELECT {_MONTH} AS order_month, customer_id, count(*) AS won_orders,
        coalesce(sum(2 * amount), 0) AS won_value
    FROM ({ORDERS_MART_SQL})
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
) w
QUALIFY place <= 10
"""

COHORT_RETENTION_SQL = f"""
WITH dated AS (
    SELECT customer_id, {_MONTH} AS order_month, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM stg_orders SEMI JOIN stg_customers USING (customer_id) WHERE order_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_later, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_rows,
    active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, 3
"""
