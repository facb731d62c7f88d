"""DuckDB SQL equivalents of the declared data quality checks."""

from dealflow.plans.marts_sql import (
    ACCEPTED_STATUSES_SQL,
    DEAL_MART_SQL,
    ORDERS_MART_SQL,
)

_ORDER_MODELS = f"""
SELECT 'orders_mart' AS model, * FROM ({ORDERS_MART_SQL})
UNION ALL BY NAME SELECT 'deal_mart' AS model, * FROM ({DEAL_MART_SQL})
"""

_REQUIRED_CELLS = f"""
SELECT 'customers_mart' AS model, 'customer_id' AS column_name, NULL::BIGINT AS order_id, customer_id,
    customer_id IS NULL AS missing
FROM stg_customers
UNION ALL
SELECT model, column_name, row_order, row_customer, missing
FROM (
    SELECT model, order_id AS row_order, customer_id AS row_customer, COLUMNS('_id$|amount$|^deal_') IS NULL
    FROM ({_ORDER_MODELS})
) UNPIVOT (missing FOR column_name IN (COLUMNS('_id$|amount$|^deal_')))
WHERE model = 'deal_mart' OR column_name NOT LIKE 'deal%'
"""

NULL_CELLS_SQL = f"SELECT * EXCLUDE (missing) FROM ({_REQUIRED_CELLS}) WHERE missing"

DUPLICATE_KEYS_SQL = f"""
SELECT model, column_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'customers_mart' AS model, 'customer_id' AS column_name, customer_id AS key_value FROM stg_customers
    UNION ALL SELECT model, 'order_id', order_id FROM ({_ORDER_MODELS})
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

UNACCEPTED_STATUSES_SQL = f"""
SELECT model, status, count(*) AS occurrences
FROM ({_ORDER_MODELS}) WHERE status NOT IN {ACCEPTED_STATUSES_SQL} GROUP BY ALL
"""

UNKNOWN_CUSTOMERS_SQL = f"""
SELECT model, order_id, customer_id, order_date
FROM ({_ORDER_MODELS}) ANTI JOIN stg_customers USING (customer_id) WHERE customer_id IS NOT NULL
"""

CHECK_REPORT_SQL = f"""
WITH on_both (column_name, check_name) AS (
    VALUES ('order_id', 'unique'), ('order_id', 'not_null'), ('customer_id', 'not_null'),
        ('customer_id', 'relationships'), ('status', 'accepted_values'), ('amount', 'not_null'),
        ('credit_card_amount', 'not_null'), ('coupon_amount', 'not_null'),
        ('bank_transfer_amount', 'not_null'), ('gift_card_amount', 'not_null')
), declared (model, column_name, check_name) AS (
    SELECT unnest(['orders_mart', 'deal_mart']), * FROM on_both
    UNION ALL SELECT 'customers_mart', 'customer_id', unnest(['unique', 'not_null'])
    UNION ALL SELECT 'deal_mart', unnest(['deal_status', 'deal_title', 'deal_value']), 'not_null'
), failed (model, column_name, check_name) AS (
    SELECT model, column_name, 'not_null' FROM ({NULL_CELLS_SQL})
    UNION ALL SELECT model, column_name, 'unique' FROM ({DUPLICATE_KEYS_SQL})
    UNION ALL SELECT model, 'status', 'accepted_values' FROM ({UNACCEPTED_STATUSES_SQL})
    UNION ALL SELECT model, 'customer_id', 'relationships' FROM ({UNKNOWN_CUSTOMERS_SQL})
)
SELECT declared.*, count(failed.model) AS failures, count(failed.model) = 0 AS passed
FROM declared LEFT JOIN failed USING (model, column_name, check_name) GROUP BY ALL
"""
