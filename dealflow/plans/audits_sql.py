"""DuckDB reference queries for the staging audits."""

from dealflow.plans.marts_sql import DEAL_MART_SQL

_STAGING_COLUMNS = {
    "stg_customers": ("customer_id", "first_name", "last_name"),
    "stg_orders": ("order_id", "customer_id", "order_date", "status"),
    "stg_payments": (
        "payment_id",
        "order_id",
        "payment_method",
        "amount",
        "paid_at",
        "loaded_on",
    ),
}

STAGING_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
        count(v) FILTER (n > 1) AS repeated_values, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)
    """ for table, columns in _STAGING_COLUMNS.items() for column in columns)

UNLISTED_METHOD_ORDERS_SQL = """
SELECT order_id, sum(amount) AS total_amount, coalesce(sum(amount) FILTER (listed), 0) AS listed_amount,
    sum(amount) FILTER (NOT listed) AS unlisted_amount, count(*) FILTER (NOT listed) AS unlisted_payments
FROM (
    SELECT *, coalesce(payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card'), false) AS listed
    FROM stg_payments SEMI JOIN stg_orders USING (order_id)
)
GROUP BY order_id HAVING unlisted_amount <> 0
"""

AMOUNT_OUTLIERS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_method ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY payment_method) AS n
    FROM (SELECT DISTINCT * FROM stg_payments WHERE amount IS NOT NULL)
)
SELECT payment_id, order_id, payment_method, amount,
    max(amount) FILTER (place = ceil(n / 4)) OVER (PARTITION BY payment_method) AS q1,
    max(amount) FILTER (place = ceil(3 * n / 4)) OVER (PARTITION BY payment_method) AS q3
FROM ranked QUALIFY amount > q3 + 3 * (q3 - q1) OR amount < q1 - 3 * (q3 - q1)
"""

PAYMENT_JOIN_OUTCOMES_SQL = f"""
SELECT CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN weight IS NULL THEN 'orphan'
        WHEN weight = 1 THEN 'once' ELSE 'multiplied' END AS fate,
    payment_method, count(*) AS payments, count(*) - count(amount) AS null_amounts,
    coalesce(sum(amount), 0) AS paid, coalesce(sum(2 * amount * weight), 0) AS deal_value
FROM stg_payments
LEFT JOIN (SELECT order_id, count(*) AS weight FROM ({DEAL_MART_SQL}) GROUP BY 1) USING (order_id)
GROUP BY ALL
"""
