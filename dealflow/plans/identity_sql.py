"""Brute-force DuckDB SQL equivalents of the customer identity resolution plans."""

from dealflow.plans.marts_sql import CUSTOMER_TITLES_SQL

_NORMALIZED_TITLE = "trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ')"

SHARED_TITLES_SQL = f"""
SELECT title, count(*) AS customers, min(customer_id) AS first_customer_id,
    sum((SELECT count(*) FROM stg_orders o WHERE o.customer_id = c.customer_id))::BIGINT AS order_rows
FROM ({CUSTOMER_TITLES_SQL}) c GROUP BY title HAVING count(*) > 1
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT customer_id, {_NORMALIZED_TITLE} AS name
    FROM (SELECT *, last_name || ' ' || first_name AS title FROM stg_customers)
    WHERE customer_id IS NOT NULL AND trim(last_name, ' ') <> '' AND trim(first_name, ' ') <> ''
), linked (customer_id, other) AS (
    SELECT customer_id, customer_id FROM stg_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT l.customer_id, b.customer_id
    FROM linked l JOIN names a ON a.customer_id = l.other JOIN names b ON a.name = b.name
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM linked GROUP BY 1
"""

# DuckDB's edit distance counts bytes, so enumerate single-character edits by position instead.
FUZZY_MATCHED_CUSTOMERS_SQL = f"""
WITH deals AS (SELECT deal_id, nullif({_NORMALIZED_TITLE}, '') AS text FROM crm_deals WHERE order_id IS NULL),
known AS (SELECT customer_id, nullif({_NORMALIZED_TITLE}, '') AS text FROM ({CUSTOMER_TITLES_SQL})),
gaps AS (
    SELECT text, left(text, place) AS head, substr(text, place + 1 + width) AS tail
    FROM (
        SELECT *, unnest([0, 1]) AS width
        FROM (SELECT text, unnest(range(length(text) + 1)) AS place
              FROM (SELECT text FROM deals UNION SELECT text FROM known))
    )
), nearest AS (
    SELECT deal_id, customer_id, (deals.text <> known.text)::INT AS distance
    FROM (SELECT DISTINCT a.text AS typed, b.text AS meant FROM gaps a JOIN gaps b USING (head, tail))
    JOIN deals ON deals.text = typed JOIN known ON known.text = meant
    QUALIFY distance = min(distance) OVER (PARTITION BY deal_id)
)
SELECT deal_id, min(customer_id) AS customer_id, min(distance) AS distance,
    count(DISTINCT customer_id) AS customers
FROM deals LEFT JOIN nearest USING (deal_id) GROUP BY deal_id
"""
