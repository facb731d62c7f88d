"""Batch equivalents of the CRM streaming jobs in DuckDB SQL."""

from dealflow.sources.listing_pages_sql import PAGE_DEALS_SQL

ERROR_SPANS_SQL = """
SELECT span_start, count(*) AS requests, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 401) AS unauthorised, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts, failed / requests AS error_rate
FROM (
    SELECT date_trunc('minute', sent_at) - to_minutes(unnest(range(5))) AS span_start, http_status
    FROM (SELECT DISTINCT * FROM publish_log)
)
GROUP BY span_start
"""

DEAL_MIRROR_SQL = f"""
SELECT deal_id, title, status, value, min(fetched_at) OVER deal AS first_seen_at,
    max(fetched_at) OVER deal AS last_seen_at, count(*) OVER deal AS sightings
FROM ({PAGE_DEALS_SQL}) WHERE deal_id IS NOT NULL
WINDOW deal AS (PARTITION BY deal_id)
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY fetched_at DESC, page_id DESC, deal_no DESC) = 1
"""
