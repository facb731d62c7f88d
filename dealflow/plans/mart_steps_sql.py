"""DuckDB SQL equivalents of the intermediate mart transformations."""

from dealflow.plans.marts_sql import (
    ACCEPTED_STATUSES_SQL,
    DEAL_MART_SQL,
    DEAL_STATUS_SQL,
    DEALS_SQL,
    ORDER_HISTORY_SQL,
    ORDERS_MART_SQL,
    PAYMENT_TOTALS_SQL,
)

STAGED_ROWS_SQL = """
SELECT 'customers' AS entity, * FROM stg_customers
UNION ALL BY NAME SELECT 'orders' AS entity, * FROM stg_orders
UNION ALL BY NAME SELECT 'payments' AS entity, * FROM stg_payments
"""

ORDER_TOTALS_SQL = f"SELECT order_id, paid AS amount FROM ({PAYMENT_TOTALS_SQL})"

ORDER_METHOD_TOTALS_SQL = f"SELECT * EXCLUDE (paid) FROM ({PAYMENT_TOTALS_SQL})"

ORDER_DEAL_VALUES_SQL = (
    f"SELECT *, (2 * amount)::DECIMAL(18,2) AS deal_value FROM ({ORDER_TOTALS_SQL})"
)

ORDER_ROUNDED_VALUES_SQL = (
    f"SELECT *, round(deal_value)::INT AS value FROM ({ORDER_DEAL_VALUES_SQL})"
)

ORDERS_WITH_TOTALS_SQL = f"""
SELECT order_id, customer_id, order_date, status, amount FROM ({ORDERS_MART_SQL})
"""

ORDERS_WITH_TITLES_SQL = """
SELECT o.*, last_name || ' ' || first_name AS deal_title, c.customer_id IS NOT NULL AS known_customer
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
"""

ACCEPTED_STATUS_FLAGS_SQL = f"SELECT order_id, status, status IN {ACCEPTED_STATUSES_SQL} AS listed FROM stg_orders"

MAPPED_STATUSES_SQL = (
    f"SELECT order_id, status, {DEAL_STATUS_SQL} AS deal_status FROM stg_orders"
)

CUSTOMERS_WITH_TITLES_SQL = (
    "SELECT *, last_name || ' ' || first_name AS deal_title FROM stg_customers"
)

CUSTOMER_ORDER_STATS_SQL = (
    f"SELECT * EXCLUDE (total_order_amount) FROM ({ORDER_HISTORY_SQL})"
)

CUSTOMER_TOTALS_SQL = (
    f"SELECT customer_id, total_order_amount FROM ({ORDER_HISTORY_SQL})"
)

MART_AMOUNTS_SQL = (
    f"SELECT order_id, deal_value, COLUMNS('amount') FROM ({DEAL_MART_SQL})"
)

EXPORT_RECORDS_SQL = f"SELECT title, status, value::INT AS value FROM ({DEALS_SQL})"

SORTED_DEALS_SQL = (
    f"SELECT order_id, title, status, value FROM ({DEALS_SQL}) ORDER BY ALL NULLS LAST"
)
