"""DuckDB SQL equivalents of the marts."""

ACCEPTED_STATUSES_SQL = (
    "('placed', 'shipped', 'completed', 'return_pending', 'returned')"
)

DEAL_STATUS_SQL = """CASE status WHEN 'placed' THEN 'open' WHEN 'shipped' THEN 'open' WHEN 'completed' THEN 'won'
    WHEN 'return_pending' THEN 'open' WHEN 'returned' THEN 'deleted' END"""

METHOD_SUMS_SQL = """
    sum(if(payment_method = 'credit_card', amount, 0))::DECIMAL(18,2) AS credit_card_amount,
    sum(if(payment_method = 'coupon', amount, 0))::DECIMAL(18,2) AS coupon_amount,
    sum(if(payment_method = 'bank_transfer', amount, 0))::DECIMAL(18,2) AS bank_transfer_amount,
    sum(if(payment_method = 'gift_card', amount, 0))::DECIMAL(18,2) AS gift_card_amount
"""

PAYMENT_TOTALS_SQL = f"""
SELECT order_id, sum(amount)::DECIMAL(18,2) AS paid, {METHOD_SUMS_SQL}
FROM stg_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""

CUSTOMER_TITLES_SQL = """
SELECT DISTINCT customer_id, last_name || ' ' || first_name AS title
FROM stg_customers WHERE customer_id IS NOT NULL AND title IS NOT NULL
"""

ORDERS_MART_SQL = f"""
SELECT o.*, p.paid AS amount, p.* EXCLUDE (order_id, paid)
FROM stg_orders o LEFT JOIN ({PAYMENT_TOTALS_SQL}) p ON o.order_id = p.order_id
"""

DEAL_MART_SQL = f"""
SELECT order_id, o.customer_id, order_date, status, {DEAL_STATUS_SQL} AS deal_status,
    last_name || ' ' || first_name AS deal_title, (2 * o.amount)::DECIMAL(18,2) AS deal_value,
    credit_card_amount, coupon_amount, bank_transfer_amount, gift_card_amount, deal_value AS amount
FROM ({ORDERS_MART_SQL}) o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
"""

ORDER_HISTORY_SQL = f"""
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
    count(*) AS number_of_orders, sum(amount)::DECIMAL(18,2) AS total_order_amount
FROM ({ORDERS_MART_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMERS_MART_SQL = f"""
SELECT c.*, first_order, most_recent_order, coalesce(number_of_orders, 0) AS number_of_orders,
    total_order_amount
FROM stg_customers c LEFT JOIN ({ORDER_HISTORY_SQL}) h ON c.customer_id = h.customer_id
"""

DEALS_SQL = f"""
SELECT order_id, deal_title AS title, deal_status AS status, round(deal_value)::BIGINT AS value,
    customer_id, order_date
FROM ({DEAL_MART_SQL})
"""
