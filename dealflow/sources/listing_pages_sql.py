"""DuckDB SQL for parsing deal listing pages."""

PARSED_PAGES_SQL = """
SELECT *, CASE WHEN json_type(content, '$.next_cursor') = 'VARCHAR' THEN content ->> '$.next_cursor' END
    AS next_cursor
FROM (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{]')
        THEN body END AS content
    FROM deal_pages
)
"""

PAGE_DEALS_SQL = f"""
WITH lists AS (
    SELECT page_id, fetched_at,
        [item FOR item IN json_extract(content, '$.data[*]') IF json_type(item) = 'OBJECT'] AS deals
    FROM ({PARSED_PAGES_SQL})
), deals AS (
    SELECT page_id, fetched_at, generate_subscripts(deals, 1)::INT AS deal_no, unnest(deals) AS deal FROM lists
)
SELECT page_id, fetched_at, deal_no,
    CASE WHEN json_type(deal, '$.id') LIKE '%BIGINT' THEN try_cast(deal ->> '$.id' AS BIGINT) END AS deal_id,
    CASE WHEN json_type(deal, '$.title') = 'VARCHAR' THEN deal ->> '$.title' END AS title,
    CASE WHEN json_type(deal, '$.status') = 'VARCHAR' THEN deal ->> '$.status' END AS status,
    CASE WHEN json_type(deal, '$.value') LIKE '%BIGINT' THEN try_cast(deal ->> '$.value' AS INT) END AS value
FROM deals
"""
