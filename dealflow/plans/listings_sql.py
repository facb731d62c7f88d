"""DuckDB SQL equivalents of the reports on recorded listings."""

from dealflow.sources.listing_pages_sql import PARSED_PAGES_SQL, PAGE_DEALS_SQL

DEALS_AND_ERRORS_SQL = f"""
SELECT * EXCLUDE (fetched_at), NULL::VARCHAR AS problem FROM ({PAGE_DEALS_SQL})
UNION ALL BY NAME
SELECT page_id, 0 AS deal_no, if(http_status = 200, 'unreadable', 'http_error') AS problem
FROM ({PARSED_PAGES_SQL}) WHERE content IS NULL
"""

PAGINATION_SUMMARY_SQL = f"""
WITH RECURSIVE pages AS (
    FROM ({PARSED_PAGES_SQL}) WHERE content IS NOT NULL
    QUALIFY page_id = min(page_id) OVER (PARTITION BY listing_id, request_cursor)
), walk (listing_id, visited, wanted) AS (
    SELECT DISTINCT listing_id, []::BIGINT[], NULL::VARCHAR FROM deal_pages
    UNION ALL
    SELECT w.listing_id, list_append(visited, page_id), next_cursor
    FROM walk w JOIN pages p ON w.listing_id = p.listing_id AND wanted IS NOT DISTINCT FROM request_cursor
    WHERE NOT list_contains(visited, page_id)
), ends AS (FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY listing_id))
SELECT listing_id,
    CASE WHEN wanted IS NULL AND len(visited) > 0 THEN 'complete'
        WHEN EXISTS (FROM pages p WHERE p.listing_id = e.listing_id AND request_cursor = wanted) THEN 'loop'
        WHEN EXISTS (FROM deal_pages p
            WHERE p.listing_id = e.listing_id AND request_cursor IS NOT DISTINCT FROM wanted) THEN 'failed'
        ELSE 'missing' END AS ending,
    len(visited) AS pages_reached, visited[-1] AS last_page_id,
    (SELECT count(*) FROM pages p WHERE p.listing_id = e.listing_id) - len(visited) AS pages_unreached
FROM ends e
"""

DEAL_CHANGES_SQL = f"""
WITH changes AS (
    SELECT *, row_number() OVER seen AS sighting_no,
        lag(status) OVER seen AS old_status, lag(value) OVER seen AS old_value
    FROM ({PAGE_DEALS_SQL}) WHERE deal_id IS NOT NULL
    WINDOW seen AS (PARTITION BY deal_id ORDER BY fetched_at, page_id, deal_no)
    QUALIFY sighting_no > 1 AND (status IS DISTINCT FROM old_status OR value IS DISTINCT FROM old_value)
)
SELECT deal_id, (row_number() OVER (PARTITION BY deal_id ORDER BY sighting_no))::INT AS change_no,
    fetched_at AS seen_at, old_status, status AS new_status, old_value, value AS new_value
FROM changes
"""
